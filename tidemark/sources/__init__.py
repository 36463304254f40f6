"""Reading sources and writing warehouse tables: Parquet, JDBC and range-split scans."""
