"""A text corpus from raw documents to training shards.

Each stage takes the documents its predecessor kept and returns those it keeps, with their columns.
The last adds each document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, language, mixing, near_duplicates, sharding
from tidemark.sources.fs import scratch_path
from tidemark.sources.raw import read_source

#: Bytes of text that a Python task is handed at a time.
BATCH_BYTES = 4 << 20


def _in_small_batches(spark: SparkSession) -> None:
    """Let Spark hand whole texts to Python in batches of about ``BATCH_BYTES``, for this session.

    Spark's own bound is 64 MB a batch, which the executor and its Python worker each hold more than once for every task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    _in_small_batches(spark)
    return language.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _in_small_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark texts."""
    _in_small_batches(spark)
    return decontaminate.drop_contaminated(docs, read_source(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out domains with more than their share of tokens."""
    return mixing.sample_to_targets(docs, read_source(spark, folder, "labels"))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.with_shard(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing to targets", mix_to_targets),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each stage's result is stored in the shared work folder."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
