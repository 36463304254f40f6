"""tidemark: keep market and fund tables current and analyse them with Spark.

Loads Parquet and JDBC sources into keyed warehouse tables, refreshes them in
full or by high-water mark, merges and deletes rows, checks key integrity,
answers trading-calendar questions and computes fund net-value changes and
risk figures, all as DataFrame operations planned by Catalyst.
"""

__version__ = "0.1.0"
