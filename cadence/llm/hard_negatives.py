"""Hard negatives: rows that score close to an anchor's positives but carry another label.

Anchors are tied into spanning trees. If ``p`` is the parent of ``c``, the score
of a candidate ``x`` with ``c`` differs from its score with ``p`` by at most
``|c - p| * |x|``. Going down a tree, these bounds tell which candidates can lie
in the window that an anchor looks for, and only those are scored.

Candidates are dealt into chunks of bounded size, and the anchors of all trees
pass by each chunk one block after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.top_k_search import quantized
from cadence.session import materialize

#: Candidates in a chunk, on average, and how many of them are scored at a time.
CHUNK, STEP = 16_384, 4_096
#: Anchors in a tree.
BLOCK = 256
ANCHOR = "block long, place int, parent int, edge double, id long, label long, v array<double>"


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shortest spanning tree: the order in which rows join it, and for each in that order its parent's place and distance."""
    norms = (vectors * vectors).sum(axis=1)

    def distances(i: int) -> np.ndarray:
        return norms + norms[i] - 2 * (vectors @ vectors[i])

    order, parent, edge = [0], [-1], [0.0]
    nearest, through = distances(0), np.zeros(len(vectors), np.int64)
    nearest[0] = np.inf
    for place in range(1, len(vectors)):
        i = int(np.argmin(nearest))
        order.append(i)
        parent.append(int(through[i]))
        edge.append(float(np.sqrt(max(nearest[i], 0))))
        there = distances(i)
        closer = (there < nearest) & (nearest < np.inf)
        nearest[closer], through[closer] = there[closer], place
        nearest[i] = np.inf
    return np.array(order), np.array(parent), np.array(edge)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie neighbouring anchors of one dimension into trees of up to BLOCK."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        cuts = np.flatnonzero(np.diff(dims, prepend=-1)).tolist() + [len(dims)]
        for start, end in zip(cuts, cuts[1:]):
            for at in range(start, end, BLOCK):
                part = batch.slice(at, min(BLOCK, end - at))
                order, parent, edge = spanning_tree(_matrix(part.column("v")))
                rows = part.take(pa.array(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(order), number)), pa.array(np.arange(len(order)), pa.int32()), pa.array(parent, pa.int32()),
                     pa.array(edge), rows.column("id"), rows.column("label"), rows.column("v")],
                    [field.split()[0] for field in ANCHOR.split(", ")])
                number += 1


def bounded_scores(
    anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, vectors: np.ndarray,
    wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor, the positions and exact scores of the candidates that it wants.

    ``wanted(anchor, low, high)`` marks candidates by the bounds of their scores.
    """
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    low, high = np.empty((len(anchors), len(vectors))), np.empty((len(anchors), len(vectors)))
    for i, anchor in enumerate(anchors):
        if parent[i] < 0:
            low[i] = high[i] = vectors @ anchor
        else:
            reach = edge[i] * norms * (1 + 1e-9) + 1e-3  # never too short for rounding
            low[i], high[i] = low[parent[i]] - reach, high[parent[i]] + reach
        at = np.flatnonzero(wanted(i, low[i], high[i]))
        # Picking out most of the rows costs more than scoring all.
        scores = vectors[at] @ anchor if 4 * len(at) < len(vectors) else (vectors @ anchor)[at]
        low[i, at] = high[i, at] = scores
        yield i, at, scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """Rows that are sorted by chunk and block, gathered by these."""
    held, of = [], None
    for batch in batches:
        chunk, block = batch.column("chunk").to_numpy(), batch.column("block").to_numpy()
        cuts = np.flatnonzero((np.diff(chunk, prepend=-2) != 0) | (np.diff(block, prepend=-2) != 0)).tolist() + [len(chunk)]
        for start, end in zip(cuts, cuts[1:]):
            key = int(chunk[start]), int(block[start])
            if key != of and held:
                yield *of, pa.Table.from_batches(held)
                held = []
            of = key
            held.append(batch.slice(start, end - start))
    if held:
        yield *of, pa.Table.from_batches(held)


def _candidates(rows: pa.Table) -> list[tuple]:
    """``(ids, labels, vectors)`` of one dimension and at most STEP rows each."""
    rows = rows.combine_chunks()
    dims = np.diff(rows.column("v").chunk(0).offsets.to_numpy())
    out = []
    for dim in np.unique(dims):
        own = rows.take(pa.array(np.flatnonzero(dims == dim))).combine_chunks()
        ids, labels, vectors = own.column("id").to_numpy(), own.column("label").to_numpy(), _matrix(own.column("v").chunk(0))
        out += [(ids[i : i + STEP], labels[i : i + STEP], vectors[i : i + STEP]) for i in range(0, len(ids), STEP)]
    return out


def _searched(batches: Iterator[pa.RecordBatch], k: int, low_percent: int, high_percent: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best candidates of each chunk per anchor, or per positive score that an anchor brings along.

    Without positive scores the candidates have the anchor's own label,
    otherwise another one and a score in the window below that positive.
    """
    candidates = []
    for _, block, rows in _runs(batches):
        if block < 0:
            candidates = _candidates(rows)
            continue
        rows = rows.combine_chunks()
        anchors, places = _matrix(rows.column("v").chunk(0)), rows.column("place").to_numpy()
        parent, edge = rows.column("parent").to_numpy(), rows.column("edge").to_numpy()
        own_ids, own_labels, positives = rows.column("id").to_numpy(), rows.column("label").to_numpy(), rows.column("positives").to_pylist()
        found = []
        for ids, labels, vectors in candidates:
            if vectors.shape[1] != anchors.shape[1]:
                continue

            def same_label(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                mine = (labels == own_labels[i]) & (ids != own_ids[i])
                lows = low[mine]
                return mine & (high >= np.partition(lows, -k)[-k]) if len(lows) > k else mine

            def in_window(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                if not positives[i]:
                    return np.zeros(len(ids), bool)
                return (labels != own_labels[i]) & (100 * high >= low_percent * min(positives[i])) & (100 * low <= high_percent * max(positives[i]))

            near = positives[0] is None
            for i, at, scores in bounded_scores(anchors, parent, edge, vectors, same_label if near else in_window):
                for turn, positive in enumerate([None] if near else positives[i]):
                    inside = at if near else at[(100 * scores >= low_percent * positive) & (100 * scores <= high_percent * positive)]
                    score = scores if near else scores[(100 * scores >= low_percent * positive) & (100 * scores <= high_percent * positive)]
                    best = _best(ids[inside], score, k)
                    found += [(block, int(places[i]), turn, int(ids[inside[b]]), int(score[b])) for b in best]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                ["block", "place", "turn", "found_id", "score"])


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    low_percent: int = 50, high_percent: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a window below the positive's score.

    ``rows(vec_id, label, embedding)`` are scaled and rounded down first, so that
    their inner products, the scores, are exact; ties go to the smaller id. An
    anchor's positives are the ``positives`` best other rows of its label. Of the
    rows with other labels it gets the best ``negatives`` whose score lies
    between ``low_percent`` and ``high_percent`` of the positive's. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; fewer rows where there are fewer.

    Rows with a NULL id or label, or a vector that is NULL, empty or holds NULL
    or non-finite components, take no part. Repeated rows count once; different
    rows under one id are different rows, but never each other's positives. Only
    vectors of equal length are compared. Further columns are ignored.
    """
    valid = materialize(
        rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    quantized(F.col("embedding"), scale).alias("v"), is_anchor.alias("is_anchor"))
        .where("id IS NOT NULL AND label IS NOT NULL AND size(v) > 0").distinct())
    # Anchors of one label lie close to each other, which keeps the bounds narrow.
    order = ["dim", "label", "id"]
    anchors = materialize(
        valid.where("is_anchor").select(F.size("v").alias("dim"), "id", "label", "v")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_trees, ANCHOR))
    chunks = max(1, -(-valid.count() // CHUNK))
    stored = valid.select(
        F.pmod(F.xxhash64("id", "label", "v"), F.lit(chunks)).alias("chunk"), F.lit(-1).cast("long").alias("block"), "id", "label", "v")

    def best(asked: DataFrame, k: int) -> DataFrame:
        visits = asked.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
        met = visits.unionByName(stored, allowMissingColumns=True).repartition("chunk").sortWithinPartitions("chunk", "block", "place")
        found = met.mapInArrow(lambda b: _searched(b, k, low_percent, high_percent),
                               "block long, place int, turn int, found_id long, score long")
        first = Window.partitionBy("block", "place", "turn").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)

    near = materialize(best(anchors.withColumn("positives", F.lit(None).cast("array<long>")), positives).select(
        "block", "place", (F.col("rank") - 1).alias("turn"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = near.groupBy("block", "place").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("turn", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    asked = anchors.join(scores, ["block", "place"], "left").withColumn("positives", F.coalesce("positives", F.array().cast("array<long>")))
    return (
        best(asked, negatives).join(near, ["block", "place", "turn"])
        .join(anchors.select("block", "place", F.col("id").alias("anchor_id")), ["block", "place"])
        .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
