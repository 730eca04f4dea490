"""Exact top-k search by inner product, with pruning of whole blocks of vectors.

Candidates are stored by ranges of their ids in blocks, and each block knows
the largest and smallest value of every component. From these follows the best
score that a block could give a query. Blocks are scored in the order of that
bound, and none is scored whose bound lies below the k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import materialize

CHUNK, BLOCK, QUERIES = 8192, 256, 1024


def quantized(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; NULL if the vector or a component is NULL or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``size`` vectors of one dimension, as bytes."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        widths = np.diff(vectors.offsets.to_numpy())
        flat, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
        rows = []
        for dim in np.unique(widths):
            own = np.flatnonzero(widths == dim)
            for at in range(0, len(own), size):
                part = own[at : at + size]
                matrix = flat[starts[part][:, None] + np.arange(dim)]
                rows.append((int(dim), number, ids[part].astype(np.int64).tobytes(), matrix.tobytes()))
                number += 1
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
            ["dim", "chunk", "ids", "vectors"])


def best_in_chunk(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, block: int = BLOCK):
    """The ``k`` best candidates of each query: arrays of query position, candidate id and score."""
    starts = np.arange(0, len(ids), block)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).max
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), none)
    for turn in range(len(starts)):
        turn_block = order[:, turn]
        # A bound equal to the k-th score may hide a tie with a smaller id.
        alive = bounds[np.arange(len(queries)), turn_block] >= best[:, -1]
        if not alive.any():
            break
        for b in np.unique(turn_block[alive]):
            rows = np.flatnonzero(alive & (turn_block == b))
            own = slice(starts[b], starts[b] + block)
            scores = queries[rows] @ vectors[own].T
            scores[query_ids[rows][:, None] == ids[own][None, :]] = -np.inf
            scores = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([found[rows], np.broadcast_to(ids[own], (len(rows), len(ids[own])))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    at, place = np.nonzero(best > -np.inf)
    return at, found[at, place], best[at, place]


def _searched(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
            at, found, score = best_in_chunk(
                np.frombuffer(row.queries).reshape(len(query_ids), -1), query_ids,
                np.frombuffer(row.vectors).reshape(len(ids), -1), ids, k)
            yield pd.DataFrame({"query_id": query_ids[at], "vec_id": found, "score": score.astype(np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows.

    ``vectors(vec_id, embedding)`` are scaled and rounded down first, so scores
    are exact; ties go to the smaller id. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer than ``k`` rows where there are fewer
    candidates. Vectors that are NULL or hold NULL or non-finite components
    take no part, nor do rows without an id. Only vectors of equal length are
    compared. Rows that repeat a query's id are not its candidates; a repeated
    query is answered once if its vector is the same.
    """
    valid = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), quantized(F.col("embedding"), scale).alias("v")).where(
        "vec_id IS NOT NULL AND v IS NOT NULL AND size(v) > 0")
    kind = "dim long, chunk long, ids binary, vectors binary"
    stored = materialize(valid.repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInArrow(lambda b: _chunks(b, CHUNK), kind))
    asked = valid.where(is_query).distinct().repartitionByRange("vec_id").mapInArrow(lambda b: _chunks(b, QUERIES), kind)
    # Every block of queries visits every chunk of its dimension; the driver sees only the chunks' numbers.
    numbers = stored.groupBy("dim").agg(F.collect_list("chunk").alias("chunks"))
    cells = (
        asked.select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).join(numbers, "dim")
        .select("query_ids", "queries", F.explode("chunks").alias("chunk")).join(stored, "chunk")
        .select("query_ids", "queries", "ids", "vectors")
    )
    found = cells.mapInPandas(lambda frames: _searched(frames, k), "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` of every vector whose id is divisible by 20."""
    return top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
