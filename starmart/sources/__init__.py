"""I/O for Parquet tables, source files, the landing folder and the table store."""
