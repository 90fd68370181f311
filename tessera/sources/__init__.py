"""Table sources: Parquet tables, generated tables and uploaded CSV text."""
