"""Pick rows of a documents table by id and text, whatever else its columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.timeseries import bounded_broadcast


def matched(docs: DataFrame, marked: DataFrame, how: str) -> DataFrame:
    """Join the rows of ``docs``, each as one column ``row``, with ``marked(doc_id, text_key, ...)``.

    ``text_key`` is ``xxhash64`` of the text; a NULL id matches a NULL id. Few
    marked rows are broadcast, so that texts stay where they are.
    """
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(marked["doc_id"]) & (F.xxhash64("row.text") == marked["text_key"])
    return rows.join(bounded_broadcast(marked), same, how)


def without(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``marked(doc_id, text_key)`` does not name, with all their columns."""
    return matched(docs, marked.select("doc_id", "text_key").distinct(), "left_anti").select("row.*")
