"""I/O for Parquet tables, CSV files, databases and the shared job workspace."""
