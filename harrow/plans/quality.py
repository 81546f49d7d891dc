"""Data-quality overview across the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.profiling import null_counts
from harrow.sources.tables import read_table

RAW_TABLES = [
    "covid_deaths",
    "covid_vaccinations",
    "housing_sales",
    "crop_yield",
    "yield_requests",
    "review_pages",
]


def table_null_counts(spark: SparkSession, data_dir: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """(table_name, column_name, column_position, null_count) for every column of
    every table; a floating NaN counts as NULL, blank text does not.

    Each table is scanned once, in a single aggregation over all its columns.
    """
    parts = [
        null_counts(read_table(spark, data_dir, t)).select(
            F.lit(t).alias("table_name"), "column_name", "column_position", "null_count"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)
