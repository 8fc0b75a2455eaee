"""Reading and writing tables: raw CSV exports, Parquet layers and the catalog."""
