"""Table schemas, readers and writers: Parquet tables, CSV exports, the versioned table store and filesystem helpers."""
