"""Writers for Parquet stores, dashboard tables and relational databases."""
