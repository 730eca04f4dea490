"""Prepare the ``documents`` table for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``; its result is written as
Parquet and read again as the next stage's documents, so no stage depends on the
work of another being kept in memory. Every run writes to a new folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cadence.llm.decontamination import without_contaminated
from cadence.llm.jaccard_join import keep_one_per_group
from cadence.llm.packing import pack_documents
from cadence.llm.personal_data import redact
from cadence.llm.quality import accepted_documents
from cadence.session import checkpoint_root


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    return accepted_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_per_group(docs, width=5, percent=80)


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in training sequences; each piece carries its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("personal_data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces, with their token ids."""
    folder = f"{checkpoint_root(spark)}/cadence/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
