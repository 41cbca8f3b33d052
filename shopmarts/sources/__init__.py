"""Reading landing tables and CSV exports; storing results as Parquet."""
