"""Drop lines that many documents repeat: menus, footers, boilerplate and quoted passages.

Lines are exploded and hashed, each hash counts its documents, and lines whose
hash is too common go from every document but the last one that holds them. The
rest of each text is put together again by position. Only hashes and positions
are grouped; a text itself moves once, to meet the list of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import materialize

#: White space that does not count at either end of a line.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line is common if it makes up more than this part of all lines, so there are fewer common lines than that.
COMMON_PARTS = 10_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, text_key, at, a, b)``: position and 128-bit hash of every normalised line that is long enough."""
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    return (
        docs.select("doc_id", _text_key(), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "text_key", "at", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_key", "at", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """``lines`` that ``min_docs`` documents or more hold, with ``keeper``, the largest ``doc_id`` among these.

    The most common lines are few and meet their occurrences by broadcast; the
    occurrences of any other line are few enough for one task.
    """
    counted = materialize(
        lines.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs))
    limit = lines.count() // COMMON_PARTS
    common = counted.where(F.col("n_docs") > limit).drop("n_docs")
    others = counted.where(F.col("n_docs") <= limit).drop("n_docs")
    met = lines.join(F.broadcast(common), ["a", "b"], "left")
    return met.where("keeper IS NOT NULL").unionByName(
        met.where("keeper IS NULL").drop("keeper").join(others, ["a", "b"]))


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove lines of ``min_chars`` characters or more that ``min_docs`` documents or more hold.

    Lines count as equal if they differ only in white space at their ends and in
    the case of A-Z. The document with the largest ``doc_id`` keeps all its
    copies of a line. Returns one row per row of ``docs(doc_id, text)``:
    ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, the other lines joined
    by line feeds. Further columns are ignored.

    A NULL or empty text is one empty line. Repeated rows count as one document
    and give equal rows. Rows without a ``doc_id`` do not count as documents and
    keep no repeated line.
    """
    lines = materialize(_long_lines(docs, min_chars))
    dropped = (
        repeated_lines(lines, min_docs).where("doc_id IS NULL OR doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key")).agg(F.collect_set("at").alias("dropped"))
    )
    rows = docs.select("doc_id", _text_key(), "text").join(
        dropped.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left")
    n_lines = F.size(_lines(F.col("text")))
    # One array of lines serves all positions of a text.
    kept = F.transform(F.array(_lines(F.col("text"))), lambda own: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "dropped"), lambda at: F.get(own, at)), "\n"))[0]
    return rows.select(
        "doc_id", n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text"))


def deduplicated_lines(spark, tables_dir: str) -> DataFrame:
    """Line counts and a digest of what stays, for every row of ``documents``."""
    return without_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
