"""Stages of the corpus pipeline, on rows made up for the tests."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n_bytes": [batch.nbytes]})


@pytest.mark.parametrize("stage", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.remove_benchmark_passages])
def test_long_texts_reach_python_a_few_at_a_time(spark, sf0001, stage):
    spark.conf.unset(SETTING)
    docs = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word"), F.col("id"), F.lit(" ")), 150_000).alias("text"))
    try:
        stage(spark, docs, sf0001)
        sizes = [r["n_bytes"] for r in docs.mapInArrow(batch_sizes, "n_bytes long").collect()]
    finally:
        spark.conf.unset(SETTING)
    assert sum(sizes) > 20_000_000 and max(sizes) < 8_000_000
