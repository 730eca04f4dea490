"""Salted digests for experiment assignment and layout-independent randomness.

Both helpers are pure functions of the row's key, so results do not depend
on partitioning, task order or retries, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32


def md5_mod(text: Column, n: int) -> Column:
    """MD5 of ``text`` read as an unsigned 128-bit big-endian integer, modulo n.

    Spark has no 128-bit integer, so the 32 hex digits are folded as four
    32-bit limbs: ``acc = (acc * 2^32 + limb) mod n``. Using ``2^32 mod n``
    keeps every intermediate below 2^62 for n <= 2^31.
    """
    if not 1 <= n <= (1 << 31):
        raise ValueError("n must lie in 1..2^31")
    h = F.md5(text)
    mult = F.lit(_TWO_32 % n).cast("long")
    nn = F.lit(n).cast("long")
    acc = F.lit(0).cast("long")
    for i in range(4):
        limb = F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("long")
        acc = F.pmod(acc * mult + F.pmod(limb, nn), nn)
    return acc.cast("int")


def salted_bucket(key: str | Column, salt: str, n: int) -> Column:
    """Bucket 0..n-1 of ``'<key>-<salt>'``; integer keys are written in decimal."""
    k = F.col(key) if isinstance(key, str) else key
    return md5_mod(F.concat(k.cast("string"), F.lit(f"-{salt}")), n)


def keyed_uniform(seed: str | int, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) fixed by the seed and the row's key columns.

    The first 13 hex digits (52 bits) of ``md5('<seed>-<key>-...')`` give an
    integer h, and ``u = (h + 0.5) / 2^52``.
    """
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    h = F.conv(F.substring(F.md5(F.concat_ws("-", *parts)), 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
