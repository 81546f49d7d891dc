"""End-to-end queries: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``.
"""
