"""I/O for raw directories, Parquet layers, tables with upsert support and scratch space."""
