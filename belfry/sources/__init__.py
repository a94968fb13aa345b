"""Reading raw tables and exported files, and publishing Parquet tables."""
