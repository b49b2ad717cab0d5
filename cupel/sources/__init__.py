"""Table storage: shared file system paths, Parquet tables and catalog registration."""
