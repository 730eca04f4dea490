"""Benchmark decontamination: find passages of benchmark items inside documents.

Winnowing picks few fingerprints per text: of every window of neighbouring
k-gram hashes it keeps the smallest. A span shared by a document and an item
that covers such a window has the same smallest hash on both sides, so every
shared span of ``window`` words meets in a join of the fingerprints, and each
meeting is then extended to the exact windows around it.

Everything runs as DataFrame expressions in one pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.rows import without
from cadence.operators.timeseries import bounded_broadcast

#: All that separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KGRAM = 5
#: Positions take the low 31 bits of a ranked hash.
LAST = 2**31 - 1


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words, with A-Z read as a-z; NULL has none."""
    plain = F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")
    # lower() also changes letters beyond A-Z, so it serves ASCII words only.
    return F.transform(plain, lambda w: F.xxhash64(
        F.when(F.length(w) == F.octet_length(w), F.lower(w)).otherwise(F.translate(w, UPPER, LOWER))))


def _grams(hashes: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position that has so many."""
    return F.when(F.size(hashes) >= size, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - size),
        lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(size)]),
    )).otherwise(F.array().cast("array<bigint>"))


def fingerprints(hashes: Column, window: int) -> Column:
    """Winnowed fingerprints: ``(hash, at, around)`` for each selected k-gram.

    ``around`` holds the hashes of the ``window``-word windows that contain the
    k-gram, from the one that ends with it to the one that starts with it; NULL
    where the text has no such window.
    """
    k = min(KGRAM, window)
    reach = window - k + 1  # k-grams in a window

    def selected(grams: Column, windows: Column) -> Column:
        # Hash above, position below: one comparison finds the smallest hash and, of equal ones, the last.
        ranked = F.transform(grams, lambda g, i: F.shiftleft(g, 31).bitwiseOR(F.lit(LAST).cast("long") - i))

        def smallest(ranks: Column) -> Column:
            return F.array_distinct(F.transform(windows, lambda _, i: (
                F.least(*[F.get(ranks, i + j) for j in range(reach)]) if reach > 1 else F.get(ranks, i))))

        def placed(rank: Column) -> Column:
            at = (F.lit(LAST) - rank.bitwiseAND(F.lit(LAST).cast("long"))).cast("int")
            return _let(at, lambda x: F.struct(
                F.shiftright(rank, 31).alias("hash"),
                x.alias("at"),
                F.array(*[F.get(windows, x - j) for j in reversed(range(reach))]).alias("around"),
            ))

        return F.transform(_let(ranked, smallest), placed)

    return _let(hashes, lambda h: _let(_grams(h, k), lambda grams: _let(
        _grams(h, window), lambda windows: selected(grams, windows))))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of ``items(item_id, text)``; an
    item of fewer words is one passage as a whole, and one without words is
    none. Returns one row per row of ``docs(doc_id, text)``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a passage),
    ``n_items``, ``items_sha256`` (digest of the sorted item ids, joined by
    commas), ``contaminated`` and ``text_key``, a hash of the text.

    NULL and wordless texts have no words and no hits. Repeated documents give
    equal rows; repeated items count once.
    """
    source = docs.select(
        F.col("doc_id"),
        F.xxhash64("text").alias("text_key"),
        word_hashes(F.col("text")).alias("words"),
    )
    passages = items.select(F.col("item_id").cast("string").alias("item_id"), word_hashes(F.col("text")).alias("words")).where(
        "size(words) > 0").distinct()
    short = [r[0] for r in passages.where(F.size("words") < window).select(F.size("words")).distinct().collect()]
    hits = None
    for span in sorted({window, *short}):  # at most ``window`` different lengths
        of_span = passages.where(F.size("words") >= window if span == window else F.size("words") == span)
        known = bounded_broadcast(
            of_span.select("item_id", F.explode(fingerprints(F.col("words"), span)).alias("print"))
            .select("item_id", F.col("print.hash").alias("hash"), F.col("print.around").alias("item_around"))
            .distinct()
        )
        met = (
            source.select("doc_id", "text_key", F.explode(fingerprints(F.col("words"), span)).alias("print"))
            .select("doc_id", "text_key", F.col("print.hash").alias("hash"), F.col("print.at").alias("at"), F.col("print.around").alias("around"))
            .join(known, "hash")
        )
        reach = span - min(KGRAM, span) + 1
        extended = met.select(
            "doc_id", "text_key", "item_id",
            F.explode(F.filter(
                F.transform("around", lambda w, i: F.when(
                    w == F.get(F.col("item_around"), i), F.struct((F.col("at") - (reach - 1) + i).alias("from"),
                                                                   (F.col("at") - (reach - 1) + i + span).alias("to")))),
                lambda x: x.isNotNull())).alias("run"),
        )
        hits = extended if hits is None else hits.unionByName(extended)
    found = hits.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set("run")).alias("runs"), F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda s, r: F.struct(
            (s["hit"] + F.greatest(r["to"] - F.greatest(r["from"], s["end"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], r["to"]).alias("end")),
    )["hit"]
    found = found.select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    rows = source.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    return rows.join(
        found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left",
    ).select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        "text_key",
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of a benchmark item, with all their columns."""
    return without(docs, contamination(docs, items, window).where("contaminated"))


def benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """Ten-word passages of ``benchmark`` items in every document of ``documents``."""
    return contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("text_key")
