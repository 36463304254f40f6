"""Keeping a warehouse table current from a stream of arriving source files.

Both jobs read a folder of Parquet files with ``readStream``, keep their
progress in a checkpoint folder, process whatever has arrived with an
``availableNow`` trigger and stop. Each micro-batch is applied in
``foreachBatch`` with an operation that is safe to apply twice, so a batch
replayed after a failure between its write and its checkpoint commit changes
nothing the second time:

* ``stream_upsert_newer`` replaces a stored row only with a strictly newer
  revision, so a replayed or late batch cannot roll a row back;
* ``stream_append_new_keys`` appends only keys the table does not hold yet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.merge import latest_per_key, require_unique_keys
from tidemark.plans.datasets import Dataset
from tidemark.sources.tables import Table, append_to_table, create_table, upsert_table

log = logging.getLogger(__name__)


def _converted(dataset: Dataset, batch: DataFrame, drop_null_keys: bool) -> DataFrame:
    conv = dataset.convert({dataset.sources[0]: batch})
    if drop_null_keys:
        for k in dataset.key:
            conv = conv.filter(F.col(k).isNotNull())
    return conv


def _run(spark, source_dir, schema, checkpoint, handle, files_per_batch):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_upsert_newer(
    spark: SparkSession,
    dataset: Dataset,
    source_dir: str,
    source_schema: StructType,
    target: Table,
    checkpoint: str,
    order: str = "update_date",
    files_per_batch: int | None = None,
) -> None:
    """Upsert each arriving batch on the dataset key; only a greater ``order`` replaces a row.

    Within a batch the latest revision per key wins. The result after all
    input equals a first load of everything, whatever the batch split,
    arrival order or number of restarts.
    """
    keys = list(dataset.key)

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = latest_per_key(_converted(dataset, batch, dataset.drop_null_keys), keys, [order])
        if not target.exists(spark):
            # The first batch with rows creates the table; a replay finds it and merges.
            if not rows.isEmpty():
                create_table(spark, rows, target, check=lambda df: require_unique_keys(df, keys, what=dataset.name))
            return
        result = upsert_table(
            spark, target, rows, keys, how="conditional", condition=lambda old, new: new[order] > old[order], delta_is_unique=True
        )
        log.info("batch %d: %d new keys, %d keys seen before", epoch, result.inserted, result.matched)

    _run(spark, source_dir, source_schema, checkpoint, handle, files_per_batch)


def stream_append_new_keys(
    spark: SparkSession,
    dataset: Dataset,
    source_dir: str,
    source_schema: StructType,
    target: Table,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Append each arriving batch's rows whose key the table does not hold yet.

    Rows with an incomplete key are removed and counted; exact copies, within
    a batch or across batches, are written once.
    """
    keys = list(dataset.key)

    def handle(batch: DataFrame, epoch: int) -> None:
        null_keys = dataset.null_key_rows({dataset.sources[0]: batch}).count()
        conv = _converted(dataset, batch, True)
        fresh = latest_per_key(conv, keys, list(conv.columns))
        if not target.exists(spark):
            if not fresh.isEmpty():
                create_table(spark, fresh, target)
            return
        stored = target.read(spark).select(*keys)
        new_rows = fresh.join(stored, keys, "left_anti").checkpoint(eager=True)
        append_to_table(spark, target, new_rows)
        log.info("batch %d: appended %d rows, removed %d NULL-key rows", epoch, new_rows.count(), null_keys)

    _run(spark, source_dir, source_schema, checkpoint, handle, files_per_batch)
