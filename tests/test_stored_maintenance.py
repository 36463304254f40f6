"""Maintenance changes the table where it is stored and says how many rows it touched."""

from pyspark.sql import functions as F

from tidemark.plans.maintenance import cascade_to_children
from tidemark.sources.tables import Table, create_table, delete_from_table


def test_deletes_and_cascades_change_the_stored_table(spark, tmp_path):
    table = Table(str(tmp_path / "children"))
    rows = [(1, 5), (1, None), (2, 0), (2, 0), (3, 7), (None, 7)]
    create_table(spark, spark.createDataFrame(rows, "parent long, volume long"), table)
    assert delete_from_table(spark, table, F.col("volume") == 0) == 2
    assert spark.read.parquet(table.path).count() == 4
    parents = spark.createDataFrame([(1, "a"), (1, "b"), (9, "c"), (None, "d")], "parent long, name string")
    assert cascade_to_children(spark, table, "parent", parents) == 2
    left = spark.read.parquet(table.path)
    assert left.columns == ["parent", "volume"] and sorted(map(tuple, left.collect()), key=str) == [(3, 7), (None, 7)]
    assert cascade_to_children(spark, table, "parent", parents.limit(0)) == 0 and table.read(spark).count() == 2
