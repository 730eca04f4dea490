"""Exact Jaccard similarity join over word shingles, reported as groups of linked documents.

A size-aware join: small sets enumerate subsets of the fixed size that a partner
must share, large sets post their segments to inverted lists, and the size at
which one gives way to the other is the one where enumeration would cost more.
Documents that meet in a list are only candidates, and passages that many
documents quote chain candidates into very large families. So the members of a
family first compare short parity signatures, whose differing bits never exceed
the differing shingles; what these connect is a family of its own. Within it, the
inverted lists of single shingles are scanned for the exact overlaps.

Links are never written out pair by pair: each list and each family reports a
spanning forest, so a group of n near copies costs n rows, not n squared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.graphs import connected_components
from cadence.llm.rows import matched, without
from cadence.operators.timeseries import bounded_broadcast
from cadence.session import ensure_small_batches, materialize

#: Postings that a scanned list is expected to hold, in the cost of a scan.
POSTINGS_PER_LIST = 8
#: Shingles that one verification task holds at a time; larger families are split into blocks.
BLOCK_SHINGLES = 400_000
#: Bytes of signatures that one comparing task holds at a time, with a fixed charge per signature.
BLOCK_SIGNATURES, SIGNATURE_CHARGE = 8 << 20, 1024
#: Documents whose join keys are held at a time, and words whose hashes are remembered.
KEYED_DOCUMENTS, KNOWN_WORDS = 1_000, 100_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    """Word to 64-bit hash, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(27))


def shingle_hashes(text: str | None, width: int, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    A-Z count as a-z and words end at ASCII white space. A text of fewer words
    is one shingle; no words give an empty array.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(width, len(words))
    rolled = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        rolled = _mix(rolled * _ODD + h[i : i + len(rolled)])
    return np.unique(rolled)


class SizeAwareKeys:
    """Join keys such that any two sets with Jaccard similarity of ``percent`` or more share one."""

    def __init__(self, percent: int, postings_per_list: int = POSTINGS_PER_LIST):
        self.percent = percent
        self._starts = [1]  # first set size of each size class; similar sets lie in the same or the next class
        self.boundary = 1
        while sum(math.comb(self.boundary, c) for c in self._shared(self.boundary)) <= 2 * self.segments(
            self.size_class(self.boundary) + 1
        )[0] * postings_per_list:
            self.boundary += 1
        self._shared = lru_cache(None)(self._shared)

    def size_class(self, size: int) -> int:
        while self._starts[-1] <= size:
            self._starts.append(self._starts[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self._starts, size, "right")) - 1

    def _shared(self, size: int, below: int | None = None) -> list[int]:
        """The overlaps that partners of at most ``below`` elements must reach with a set of ``size``."""
        p = self.percent
        partners = range(-(-p * size // 100), min(below or size * 100 // p, size * 100 // p) + 1)
        return sorted({-(-p * (size + m) // (100 + p)) for m in partners})

    @lru_cache(None)
    def segments(self, scheme: int) -> tuple[int, int]:
        """Number of segments for pairs whose smaller set is in class ``scheme - 1``, and how many can differ."""
        self.size_class(self._starts[-1] if scheme < len(self._starts) else self._starts[-1] * 4)
        while len(self._starts) <= scheme + 1:
            self.size_class(self._starts[-1])
        lowest, small = self._starts[scheme - 1], self._starts[scheme] - 1
        large = small * 100 // self.percent
        differ = (100 - self.percent) * (small + large) // (100 + self.percent)
        empty = (differ + 1) * math.exp(-lowest / (differ + 1))
        return differ + 1 + math.ceil(empty + 3 * math.sqrt(empty)), differ

    def keys(self, items: np.ndarray) -> np.ndarray:
        """Distinct keys of one sorted array of shingle hashes."""
        size, out = len(items), []
        if size < self.boundary:
            total = items.sum(dtype=np.uint64)
            for shared in self._shared(size, self.boundary - 1):
                left_out = combinations(items, size - shared)
                sums = total - np.array([np.array(x, np.uint64).sum(dtype=np.uint64) for x in left_out], np.uint64)
                out.append(_mix(sums * _ODD + np.uint64(shared)))
        if size * 100 // self.percent >= self.boundary:
            own = self.size_class(size)
            for scheme in (own, own + 1) if own else (1,):
                count, differ = self.segments(scheme)
                segment = ((items >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.diff(segment, prepend=-1))
                sums, filled = np.add.reduceat(items, first), segment[first]
                if count - len(filled) >= count - differ:  # then all segments in common may be empty ones
                    sums = np.concatenate([sums, np.zeros(count - len(filled), np.uint64)])
                    filled = np.concatenate([filled, np.setdiff1d(np.arange(count), filled)])
                out.append(_mix(_mix(sums) + filled.astype(np.uint64) * _ODD + np.uint64(scheme << 32)))
        return np.unique(np.concatenate(out))


def signature(items: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of ``items`` hash to it; at least one bit per item, as 64-bit words."""
    bits = max(64, 1 << (len(items) - 1).bit_length())
    odd = np.bincount((items & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def _keyed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size, set hash, size class, signature and join keys per document.

    Among ``KEYED_DOCUMENTS`` documents a key is passed on once; later sets with
    that key name the first one in ``peers`` instead. A key that very many
    documents share thus reaches the shuffle once for all of these.
    """
    hashes, keying = _WordHashes(), SizeAwareKeys(percent)
    for batch in (whole.slice(start, KEYED_DOCUMENTS) for whole in batches for start in range(0, len(whole), KEYED_DOCUMENTS)):
        sizes, nodes, classes, signatures, keys, seen = [], [], [], [], [], set()
        for text in batch.column(1):
            items = shingle_hashes(text.as_py(), width, hashes)
            node = int(_signed(_mix(np.array([items.sum(dtype=np.uint64)]) + np.uint64(len(items))))[0])
            sizes.append(len(items))
            nodes.append(node if len(items) else None)
            classes.append(keying.size_class(len(items)) if len(items) else None)
            signatures.append(signature(items).tobytes() if len(items) else None)
            keys.append(keying.keys(items) if len(items) and node not in seen else np.empty(0, np.uint64))
            seen.add(node)
        flat = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        _, first, inverse = np.unique(flat, return_index=True, return_inverse=True)
        is_first = np.zeros(len(flat), bool)
        is_first[first] = True
        pairs = np.unique(np.stack([owner, owner[first][inverse]])[:, ~is_first], axis=1)
        known = np.array([n or 0 for n in nodes], np.int64)
        ends = np.arange(len(keys) + 1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array(classes, pa.int32()),
                pa.array(signatures, pa.binary()),
                _lists(np.searchsorted(owner[is_first], ends), _signed(flat[is_first])),
                _lists(np.searchsorted(pairs[0], ends), known[pairs[1]]),
                batch.column(2),
            ],
            ["doc_id", "n_shingles", "node", "size_class", "signature", "keys", "peers", "text_key"],
        )


def spanning_forest(sets: int, search_among: Callable[[np.ndarray], Callable[[int], np.ndarray]]) -> list[tuple[int, int]]:
    """Links that connect all sets which any links connect, found by searching outwards from set after set.

    ``search_among(left)`` prepares a search among the sets ``left`` and returns
    a function from a set to those of them that it is linked with. Sets once
    reached need not be found again, so the search is prepared anew whenever half
    of them are: among near copies, where the first finds nearly all others, the
    cost is that of a few searches and not of all pairs.
    """
    reached, links = np.zeros(sets, bool), []
    left = np.arange(sets)
    unreached, linked = sets, search_among(left)
    for start in range(sets):
        if reached[start]:
            continue
        reached[start] = True
        unreached -= 1
        todo = [start]
        while todo and unreached:
            if 2 * unreached <= len(left):
                left = np.flatnonzero(~reached)
                linked = search_among(left)
            i = todo.pop()
            found = linked(i)
            found = found[~reached[found]]
            reached[found] = True
            unreached -= len(found)
            todo += found.tolist()
            links += [(i, j) for j in found.tolist()]
    return links


def alike_signatures(sizes: np.ndarray, signatures: list[np.ndarray], firsts: int, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs whose signatures allow a similarity of ``percent``.

    Sets come by ascending size; pairs among those from ``firsts`` on are left out.
    """
    words = min(map(len, signatures))
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, words), axis=0) for s in signatures], axis=1)

    def search_among(left: np.ndarray) -> Callable[[int], np.ndarray]:
        theirs, size, among_firsts = folded[:, left], sizes[left], np.searchsorted(left, firsts)

        def linked(i: int) -> np.ndarray:
            low, high = np.searchsorted(size * 100, sizes[i] * percent), np.searchsorted(size * percent, sizes[i] * 100, "right")
            if i >= firsts:
                high = min(high, among_firsts)
            if low >= high:
                return left[:0]
            differing = np.bitwise_count(theirs[:, low:high] ^ folded[:, i : i + 1]).sum(axis=0, dtype=np.int64)
            return left[low:high][differing * (100 + percent) <= (100 - percent) * (size[low:high] + sizes[i])]

        return linked

    return spanning_forest(len(sizes), search_among)


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs with alike signatures in each block of a family; rows come sorted by block and set size."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, scheme, _), members in groupby(rows, key=lambda r: r[:3]):
        _, _, _, sizes, nodes, classes, signatures = zip(*members)
        pairs = alike_signatures(
            np.array(sizes), [np.frombuffer(s, np.uint64) for s in signatures], sum(c < scheme for c in classes), percent)
        yield _edges(nodes, pairs)


def _edges(nodes: Sequence[int], pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([nodes[i] for i, _ in pairs], pa.int64()), pa.array([nodes[j] for _, j in pairs], pa.int64())], ["u", "v"])


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets``, found by scanning the inverted lists of their elements."""
    sizes = np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    ends, by_element = np.cumsum(sizes), np.argsort(element, kind="stable")
    owners, elements = np.repeat(np.arange(len(sets)), sizes)[by_element], element[by_element]

    def search_among(left: np.ndarray) -> Callable[[int], np.ndarray]:
        wanted = np.zeros(len(sets), bool)
        wanted[left] = True
        posted = wanted[owners]
        postings = owners[posted]
        start = np.concatenate([[0], np.cumsum(np.bincount(elements[posted], minlength=elements[-1] + 1))])

        def linked(i: int) -> np.ndarray:
            own = element[ends[i] - sizes[i] : ends[i]]
            low, count = start[own], start[own + 1] - start[own]
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap = np.bincount(postings[at], minlength=len(sets))
            return np.flatnonzero(overlap * (100 + percent) >= percent * (sizes + sizes[i]))

        return linked

    return spanning_forest(len(sets), search_among)


def _verified(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each block of a family; rows come sorted by block."""
    hashes = _WordHashes()

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns[:3]), batch.column(3))

    for _, members in groupby(rows(), key=lambda r: r[:2]):
        found: dict[int, np.ndarray] = {}
        for _, _, node, text in members:
            if node not in found:
                items = shingle_hashes(text.as_py(), width, hashes)
                if int(_signed(_mix(np.array([items.sum(dtype=np.uint64)]) + np.uint64(len(items))))[0]) == node:
                    found[node] = items
        if len(found) > 1:
            yield _edges(list(found), linked_sets(list(found.values()), percent))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are linked.

    Two documents are linked when their sets have a Jaccard similarity of at
    least ``percent`` / 100. Returns one row per row of ``docs(doc_id, text)``:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links lead to, itself included.

    NULL and blank texts have no shingles and no links. Repeated rows appear
    as often as they are in the input. A NULL ``doc_id`` takes part but never
    names a component that has another id. Other columns are ignored.
    """
    grouped = _grouped(docs, width, percent)
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def _in_blocks(members: DataFrame, family: list[str], weight: Column, most: int) -> DataFrame:
    """Repeat each member for every ``block`` that it takes part in.

    A family is cut into parts of about ``most`` in ``weight``, and every two
    parts meet in one block; a family of one part is a block of its own.
    """
    parts = members.groupBy(*family).agg(F.ceil(F.sum(weight) / F.lit(most)).cast("int").alias("parts"))
    met = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.expr("transform(filter(sequence(0, parts - 1), x -> x <> own), x -> least(x, own) * parts + greatest(x, own))")
    )
    own = F.pmod(F.col("node"), F.col("parts")).cast("int")
    return members.join(parts, family).withColumn("own", own).withColumn("block", F.explode(met)).drop("own", "parts")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, group)`` per row; ``text_key`` is a hash of the text."""
    ensure_small_batches(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    keyed = materialize(
        rows.mapInArrow(
            lambda batches: _keyed(batches, width, percent),
            "doc_id long, n_shingles long, node long, size_class int, signature binary, keys array<long>, peers array<long>, text_key long",
        )
    )
    lists = keyed.select("node", F.explode("keys").alias("key"))
    first = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    near = (
        lists.select("node", first.alias("peer"))
        .unionByName(keyed.select("node", F.explode("peers").alias("peer")))
        .where("node <> peer")
        .select(F.col("node").alias("u"), F.col("peer").alias("v"))
    )
    sets = keyed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"), F.max("size_class").alias("size_class"),
        F.first("signature").alias("signature"))
    # Similar sets lie in the same size class or in the next, so each class is compared with itself and the next.
    candidates = sets.join(connected_components(near), "node").withColumn(
        "scheme", F.explode(F.array("size_class", F.col("size_class") + 1)))
    alike = (
        _in_blocks(candidates, ["component", "scheme"], F.length("signature") + SIGNATURE_CHARGE, BLOCK_SIGNATURES)
        .select("component", "scheme", "block", "n", "node", "size_class", "signature")
        .repartition("component", "scheme", "block")
        .sortWithinPartitions("component", "scheme", "block", "n")
        .mapInArrow(lambda batches: _compared(batches, percent), "u long, v long")
    )
    members = sets.drop("signature").join(connected_components(alike), "node")
    wanted = bounded_broadcast(
        _in_blocks(members, ["component"], F.col("n"), BLOCK_SHINGLES).select("id", "node", "component", "block"))
    texts = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("component", "block", "node", "text")
    links = (
        texts.repartition("component", "block")
        .sortWithinPartitions("component", "block")
        .mapInArrow(lambda batches: _verified(batches, width, percent), "u long, v long")
    )
    labels = connected_components(links)
    return keyed.select("doc_id", "text_key", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "node").alias("group"))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group in ``docs``: that with the smallest ``doc_id``.

    Of rows that repeat the same ``doc_id`` and text, one stays; different texts
    under one ``doc_id`` are different documents. Rows without an id or without
    words stay as they are. All columns stay, whatever their names.
    """
    groups = materialize(
        _grouped(docs, width, percent).where("doc_id IS NOT NULL AND group IS NOT NULL")
        .groupBy("group", F.struct("doc_id", "text_key").alias("own")).agg(F.count("*").alias("n")))
    kept = groups.groupBy("group").agg(F.min("own").alias("kept"))
    dropped = groups.join(kept, "group").where("own <> kept").select("own.*")
    # Only rows that occur more than once have to meet, to leave one of them.
    repeated = groups.join(kept, "group").where("own = kept AND n > 1").select("own.*")
    one_of_each = matched(docs, repeated, "inner").dropDuplicates(["doc_id", "text_key"]).select("row.*")
    return without(docs, dropped.unionByName(repeated)).unionByName(one_of_each)


def word_similar_groups(spark, tables_dir: str) -> DataFrame:
    """Documents that share at least 90 % of their three-word shingles, for the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=3, percent=90)
