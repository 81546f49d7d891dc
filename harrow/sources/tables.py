"""Named Parquet tables inside a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads go through ``spark.read.parquet`` so that Catalyst can push filters and
column selections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All columns of table ``name``; unused columns are pruned by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))
