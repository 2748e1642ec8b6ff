"""Storage for results: Parquet tables in Spark's catalog, CSV snapshots and exports."""
