"""Text quality by language model: a Kneser-Ney n-gram model of trusted text scores every document.

The model is an interpolated modified Kneser-Ney model over characters, so it
judges spelling, markup debris, shouting and symbol noise in any language
without a word list. Counts and probabilities are joins and aggregates over
n-grams. The finished model is looked up by the 64-bit hash of each n-gram, in
as many tables as its n-grams fill: what a task holds is bounded, and no n-gram
is dropped or merged with another, however much trusted text there is.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.rows import without
from cadence.session import ensure_small_batches, materialize

ORDER = 5
#: Entries of the model that one table holds; a larger model has several.
TABLE_ENTRIES = 4_000_000
#: Characters that one step of counting or scoring holds.
STEP_CHARS = 250_000

_K = np.uint64(0x9E3779B97F4A7C15)


def _codes(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each after ``order - 1`` line feeds, and where each text's own begin."""
    lead = "\n" * (order - 1)
    joined = np.frombuffer("".join(lead + t for t in texts).encode("utf-32-le"), np.uint32)
    return joined, np.cumsum([0] + [len(t) + order - 1 for t in texts])[:-1] + order - 1


def _gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters that end at each position; the first positions wrap around."""
    out = np.full(len(codes), size, np.uint64)
    for back in range(size - 1, -1, -1):
        out = (out ^ np.roll(codes, back)) * _K
        out ^= out >> np.uint64(29)
    return out


def _steps(texts: list[str | None]) -> Iterator[list[str]]:
    """Runs of texts that hold about STEP_CHARS characters; a longer text is a step of its own."""
    step, held = [], 0
    for text in texts:
        text = text or ""
        if step and held + len(text) > STEP_CHARS:
            yield step
            step, held = [], 0
        step.append(text)
        held += len(text)
    if step:
        yield step


def _counted(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in _steps(batch.column(0).to_pylist()):
            codes, starts = _codes(texts, order)
            own = np.ones(len(codes), bool)
            for back in range(1, order):
                own[starts - back] = False
            at = np.flatnonzero(own)
            _, first, counts = np.unique(_gram_hashes(codes, order)[at], return_index=True, return_counts=True)
            grams = codes[at[first][:, None] + np.arange(1 - order, 1)] if len(at) else np.empty((0, order), np.uint32)
            whole = grams.tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array([whole[i : i + order] for i in range(0, len(whole), order)], pa.string()), pa.array(counts, pa.int64())],
                ["gram", "n"])


def kneser_ney(trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """Interpolated modified Kneser-Ney probabilities of the n-grams in ``trusted(text)``.

    Returns ``(size, gram, p, backoff)``. ``p`` is the probability of a gram's
    last character after the others; ``backoff`` is the weight that a gram
    leaves to shorter contexts when it is itself a context. The highest order
    counts occurrences, the lower ones distinct left neighbours.
    """
    grams = materialize(trusted.select("text").mapInArrow(lambda b: _counted(b, order), "gram string, n long")
                        .groupBy("gram").agg(F.sum("n").alias("n")))
    levels = {order: grams}
    for size in range(order - 1, 0, -1):
        levels[size] = materialize(levels[size + 1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")))
    lower, out = None, []
    for size in range(1, order + 1):
        level = levels[size]
        n1, n2, n3, n4 = (float(v or 0) for v in level.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        d1, d2, d3 = (min(max(i - (i + 1) * y * above / here, 0.1), i - 0.1) if here and above else i * 0.5
                      for i, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        rows = level.withColumn("context", F.substring("gram", 1, size - 1))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("backoff"))
        rows = rows.join(contexts, "context")
        if lower is None:
            below = 1.0 / 1_114_112  # any code point
            rows = rows.select("gram", ((F.col("n") - cut) / F.col("total") + F.col("backoff") * below).alias("p"))
        else:
            rows = rows.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")),
                             F.substring("gram", 2, size - 1) == F.col("suffix"))
            rows = rows.select("gram", ((F.col("n") - cut) / F.col("total") + F.col("backoff") * F.col("below")).alias("p"))
        lower = materialize(rows)
        out.append(lower.select(F.lit(size).alias("size"), "gram", "p", F.lit(None).cast("double").alias("backoff")))
        out.append(contexts.select(F.lit(size - 1).alias("size"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("p"), "backoff"))
    whole = out[0]
    for part in out[1:]:
        whole = whole.unionByName(part)
    return whole


def _keyed(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    """Each entry by the hash of its n-gram, with the table it belongs to; -1 stands for all tables.

    Scoring a character takes n-grams that end with it and contexts that end
    before it. All but the shortest hold the two characters before it, so these
    choose the table, and one table is enough for any character.
    """
    for batch in batches:
        size, grams = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        is_context = np.isnan(batch.column(2).to_numpy(zero_copy_only=False))
        key, table = np.zeros(len(size), np.uint64), np.full(len(size), -1)
        for own in np.unique(size[size > 0]):
            mine = np.flatnonzero(size == own)
            codes = np.frombuffer("".join(grams[i] for i in mine).encode("utf-32-le"), np.uint32)
            key[mine] = _gram_hashes(codes, int(own))[own - 1 :: own]
            if own > 1:
                pairs = (_gram_hashes(codes, 2) % np.uint64(tables)).astype(int)
                before = pairs[own - 2 :: own] if own > 2 else -1
                table[mine] = np.where(is_context[mine], pairs[own - 1 :: own], before)
        yield pa.RecordBatch.from_arrays(
            [pa.array(table, pa.int32()), pa.array(key.view(np.int64)), *batch.columns[2:]], ["table", "key", "p", "backoff"])


def _packed(entries: DataFrame) -> bytes:
    """Keys and logarithms of the entries of one table; 0 marks what an n-gram does not have."""
    rows = entries.groupBy("key").agg(F.max("p").alias("p"), F.max("backoff").alias("backoff")).select(
        "key", *[F.coalesce(F.log(F.least(c, F.lit(0.999999))), F.lit(0.0)).cast("float").alias(c) for c in ("p", "backoff")]).toArrow()
    out = io.BytesIO()
    np.savez(out, **{name: rows.column(name).to_numpy() for name in rows.column_names})
    return out.getvalue()


class GramTable:
    """Logarithms of probability and back-off weight by n-gram hash, in open addressing with the whole hash as key."""

    def __init__(self, key: np.ndarray, p: np.ndarray, backoff: np.ndarray):
        self.root = float(backoff[key == 0].sum())  # of the empty context
        key, p, backoff = key.view(np.uint64)[key != 0], p[key != 0], backoff[key != 0]
        bits = max(4 * len(key), 16).bit_length() - 1
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.key, self.p, self.backoff = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.float32), np.zeros(1 << bits, np.float32)
        left, at = np.arange(len(key)), (key >> self.shift).astype(np.int64)
        while len(left):
            free = np.flatnonzero(self.key[at] == 0)
            placed = free[np.unique(at[free], return_index=True)[1]]
            for values, into in ((key, self.key), (p, self.p), (backoff, self.backoff)):
                into[at[placed]] = values[left[placed]]
            left, at = np.delete(left, placed), (np.delete(at, placed) + 1) & self.last

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash; an empty one for those that are not in the table."""
        at = (hashes >> self.shift).astype(np.int64)
        there = self.key[at]
        other = np.flatnonzero((there != hashes) & (there != 0))
        while len(other):
            at[other] = (at[other] + 1) & self.last
            there = self.key[at[other]]
            other = other[(there != hashes[other]) & (there != 0)]
        return at


def _scored(batches: Iterator[pa.RecordBatch], packed, order: int, table: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Score the characters that belong to one of the tables."""
    # Kept by the task only: Spark reuses its Python processes, and later work needs their memory.
    model = GramTable(**np.load(io.BytesIO(packed.value)))
    for batch in batches:
        means, sizes = [], []
        for texts in _steps(batch.column(3).to_pylist()):
            codes, starts = _codes(texts, order)
            at = model.find(_gram_hashes(codes, 1))
            found = model.p[at]
            found = np.where(found == 0, np.float32(model.root - np.log(1_114_112)), found)
            for size in range(2, order + 1):
                left = np.roll(model.backoff[at], 1)
                at = model.find(_gram_hashes(codes, size))
                exact = model.p[at]
                found = np.where(exact == 0, found + left, exact)
            if tables > 1:
                found = np.where(np.roll(_gram_hashes(codes, 2), 1) % np.uint64(tables) == table, found, 0)
            sums = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
            lengths = np.array([len(t) for t in texts])
            sizes.append(lengths)
            means.append((sums[starts] - sums[starts + lengths]) / np.maximum(lengths, 1))
        if means:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.concatenate(sizes)), pa.array(np.concatenate(means))],
                ["doc_id", "text_key", "lang", "n_chars", "log_perplexity"])


def log_perplexities(docs: DataFrame, trusted: DataFrame, order: int = ORDER, table_entries: int = TABLE_ENTRIES) -> DataFrame:
    """``(doc_id, text_key, lang, n_chars, log_perplexity)`` per row of ``docs``; an empty text has 0 in both."""
    ensure_small_batches(docs.sparkSession)
    model = materialize(kneser_ney(trusted, order))
    tables = max(1, -(-model.count() // table_entries))
    entries = model.mapInArrow(lambda b: _keyed(b, tables), "table int, key long, p double, backoff double")
    entries = materialize(entries) if tables > 1 else entries
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "lang", F.col("text").cast("string").alias("text"))

    def scored(table: int) -> DataFrame:
        packed = docs.sparkSession.sparkContext.broadcast(_packed(entries.where(F.col("table").isin(-1, table))))
        return rows.mapInArrow(lambda b: _scored(b, packed, order, table, tables),
                               "doc_id long, text_key long, lang string, n_chars long, log_perplexity double")

    parts = [scored(table) for table in range(tables)]
    if tables == 1:
        return parts[0]
    # Repeated rows add up to a multiple and are then repeated again.
    copies = (F.col("parts") / tables).cast("int")
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_key", "lang", "n_chars").agg(
        F.sum("log_perplexity").alias("total"), F.count("*").alias("parts")).select(
        "doc_id", "text_key", "lang", "n_chars", (F.col("total") / copies).alias("log_perplexity"),
        F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).drop("copy")


def quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, prior_chars: int = 200) -> DataFrame:
    """Judge ``docs(doc_id, text, lang)`` by a model of the documents that ``labels(doc_id, quality)`` trusts.

    Returns per row ``doc_id``, ``text_key`` (a hash of the text), ``lang``,
    ``perplexity``, ``threshold`` and ``accepted``. A few characters say little,
    so each text is scored as if ``prior_chars`` average characters of its
    language followed. One half of the trusted texts trains the model, the other
    gives each language its threshold, the ``quantile`` of their perplexities;
    a language without any takes that of all.

    NULL and empty texts are average and so accepted; without trusted documents
    every row is. Repeated rows give equal rows.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select(
        F.col("doc_id").alias("good_id"))
    # Text that trained the model looks better to it than new text, so thresholds come from the other half.
    held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 1
    # One plan at every size: labels grow with the documents, so neither side is broadcast.
    trusted = docs.select("doc_id", "text").where(~held_out).join(
        good.hint("shuffle_hash"), F.col("doc_id") == F.col("good_id"), "left_semi")
    scored = materialize(
        log_perplexities(docs, trusted).join(good, F.col("doc_id") == F.col("good_id"), "left")
        .withColumn("held_out", F.col("good_id").isNotNull() & (F.pmod("text_key", F.lit(2)) == 1)).drop("good_id"))
    def with_own(rows: DataFrame, measure, name: str) -> DataFrame:
        """Add the measure of each row's language, or of all languages where that is missing."""
        own = known_rows(rows).groupBy(F.col("lang").alias("of")).agg(measure.alias("own"))
        overall = known_rows(rows).agg(measure).first()[0]
        return rows.join(own, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn(
            name, F.coalesce("own", F.lit(overall).cast("double"))).drop("of", "own")

    def known_rows(rows: DataFrame) -> DataFrame:
        return rows.where("held_out AND n_chars > 0")

    centred = with_own(scored, F.sum(F.col("log_perplexity") * F.col("n_chars")) / F.sum("n_chars"), "average").withColumn(
        "perplexity", F.exp((F.col("log_perplexity") * F.col("n_chars") + F.col("average") * prior_chars) / (F.col("n_chars") + prior_chars)))
    return with_own(centred, F.percentile_approx("perplexity", quantile, 10_000), "threshold").select(
        "doc_id", "text_key", "lang", "perplexity", "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("accepted"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns, whatever their names."""
    return without(docs, quality(docs, labels).where("NOT accepted"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Perplexity and verdict for every row of ``documents``."""
    return quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
