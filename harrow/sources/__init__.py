"""Reading and writing tables: Parquet tables by name, CSV, stored pages, views."""
