"""Where loaded tables go: a batch-partitioned Parquet warehouse, or JDBC."""
