"""Exploration of the crop yield export (``crop_yield``).

The export carries a meaningless row number (``row_index``); the working table
W drops it and treats NaN as NULL, and D is W without repeated rows. Counts
of missing values and repeats are taken on W, everything else on D.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.operators.cleaning import dedup_rows
from harrow.operators.profiling import (
    column_profile,
    correlation_matrix,
    describe_numeric,
    distinct_counts,
    distinct_values,
    duplicate_count,
    group_total,
    nan_as_null,
    null_counts,
    table_shape,
    value_counts,
)
from harrow.sources.storage import checkpointed
from harrow.sources.tables import read_table

WORK_COLUMNS = [
    "area",
    "item",
    "crop_year",
    "yield_hg_ha",
    "rainfall_mm",
    "pesticides_tonnes",
    "avg_temp",
]
NUMERIC_COLUMNS = ["crop_year", "yield_hg_ha", "rainfall_mm", "pesticides_tonnes", "avg_temp"]


def working_table(crop: DataFrame) -> DataFrame:
    """W: the crop rows without row_index, NaN as NULL."""
    return nan_as_null(crop.select(*WORK_COLUMNS))


def deduplicated(crop: DataFrame) -> DataFrame:
    """D: W without repeated rows."""
    return dedup_rows(working_table(crop))


def _w(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_table(read_table(spark, data_dir, "crop_yield"))


def _d(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated(read_table(spark, data_dir, "crop_yield"))


def crop_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the export, by row number."""
    return read_table(spark, data_dir, "crop_yield").orderBy("row_index").limit(n)


def crop_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of W."""
    return null_counts(_w(spark, data_dir)).select("column_name", "null_count")


def crop_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-missing count per column of W."""
    return column_profile(_w(spark, data_dir))


def crop_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows of W."""
    return duplicate_count(_w(spark, data_dir))


def crop_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """D: the crop rows without row index and repeats."""
    return _d(spark, data_dir)


def crop_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of D."""
    return table_shape(_d(spark, data_dir))


def crop_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL values per column of D."""
    return distinct_counts(_d(spark, data_dir)).select("column_name", "distinct_count")


def crop_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max per numeric column of D."""
    return describe_numeric(_d(spark, data_dir), NUMERIC_COLUMNS)


def crop_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary of D with approximate quartiles."""
    return describe_numeric(_d(spark, data_dir), NUMERIC_COLUMNS, approx=True)


def crop_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns of D."""
    return correlation_matrix(_d(spark, data_dir), NUMERIC_COLUMNS)


def crop_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of D per crop, most frequent first."""
    return value_counts(_d(spark, data_dir), "item")


def crop_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of D per area, most frequent first."""
    return value_counts(_d(spark, data_dir), "area")


def crop_area_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct areas of D."""
    return distinct_values(_d(spark, data_dir), "area")


def crop_yield_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total yield per area of D."""
    return group_total(_d(spark, data_dir), "area", "yield_hg_ha", "total_yield")


def crop_yield_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total yield per crop of D."""
    return group_total(_d(spark, data_dir), "item", "yield_hg_ha", "total_yield")


def _section(df: DataFrame, section: str, column: str | None, other: str | None, value: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("report_section"),
        (F.col(column) if column else F.lit(None)).cast("string").alias("column_name"),
        (F.col(other) if other else F.lit(None)).cast("string").alias("other_column"),
        F.col(value).cast("double").alias("stat_value"),
    )


def profile_report(crop: DataFrame) -> DataFrame:
    """The whole exploration report as (report_section, column_name, other_column, stat_value).

    D is checkpointed once to the shared folder, so the summaries, correlations
    and distinct counts read it instead of repeating the deduplication.
    """
    w = working_table(crop)
    d = checkpointed(dedup_rows(w))
    parts = [
        _section(null_counts(w), "null_count", "column_name", None, "null_count"),
        _section(column_profile(w), "non_null_count", "column_name", None, "non_null_count"),
        _section(duplicate_count(w), "duplicate_rows", None, None, "duplicate_rows"),
        _section(table_shape(d), "rows", None, None, "row_count"),
        _section(table_shape(d), "columns", None, None, "column_count"),
    ]
    described = describe_numeric(d, NUMERIC_COLUMNS)
    for stat in ["non_null", "mean", "std", "minimum", "q25", "median", "q75", "maximum"]:
        parts.append(_section(described, stat, "column_name", None, stat))
    parts.append(_section(correlation_matrix(d, NUMERIC_COLUMNS), "corr", "x", "y", "r"))
    parts.append(_section(distinct_counts(d), "distinct", "column_name", None, "distinct_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crop_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration report of the crop data as one long table."""
    return profile_report(read_table(spark, data_dir, "crop_yield"))


# Headers of the crop export as it is distributed, and the typed column each
# becomes; the row-number column has an empty header, which Spark reads as _c0.
EXPORT_COLUMNS = [
    ("_c0", "row_index", "bigint"),
    ("Area", "area", "string"),
    ("Item", "item", "string"),
    ("Year", "crop_year", "int"),
    ("hg/ha_yield", "yield_hg_ha", "bigint"),
    ("average_rain_fall_mm_per_year", "rainfall_mm", "double"),
    ("pesticides_tonnes", "pesticides_tonnes", "double"),
    ("avg_temp", "avg_temp", "double"),
]


def read_crop_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed crop CSV export with inferred types into typed snake_case columns.

    Types are inferred from the file (a second pass over it), then each column
    is cast to its declared type, so an all-integral double column still
    arrives as double.
    """
    from harrow.sources.csv import csv_read

    raw = csv_read(spark, path)
    missing = [h for h, _, _ in EXPORT_COLUMNS if h not in raw.columns]
    if missing:
        raise ValueError(f"crop export lacks columns {missing}")
    return raw.select(*[F.col(f"`{h}`").cast(t).alias(name) for h, name, t in EXPORT_COLUMNS])


def crop_yield_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per crop and year over D, with the number of observations;
    the table behind a yield trend chart."""
    d = _d(spark, data_dir)
    return (
        d.where(F.col("item").isNotNull() & F.col("crop_year").isNotNull())
        .groupBy("item", "crop_year")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.avg(F.col("yield_hg_ha").cast("double")).alias("mean_yield"),
        )
        .orderBy("item", "crop_year")
    )


def yield_anomalies(observations: DataFrame) -> DataFrame:
    """Each year's mean yield of a crop in an area against the straight line through its other years.

    The line without a year follows from the sums over all years less the year's own share.
    Years are counted from the series' mean year, which keeps the sums small.
    """
    series = Window.partitionBy("area", "item")
    means = observations.groupBy("area", "item", "crop_year").agg(F.avg("yield_hg_ha").alias("y"))
    x, y = F.col("x"), F.col("y")
    others = lambda c: F.sum(c).over(series) - c
    sums = means.withColumn("x", F.col("crop_year") - F.avg("crop_year").over(series)).select(
        "area", "item", "crop_year", "x", "y", others(F.lit(1)).alias("n"),
        *[others(c).alias(name) for name, c in {"sx": x, "sy": y, "sxx": x * x, "sxy": x * y}.items()],
    )
    slope = "(n * sxy - sx * sy) / (n * sxx - sx * sx)"
    expected = F.when(F.col("n") >= 2, F.expr(f"sy / n + {slope} * (x - sx / n)"))
    return sums.select("area", "item", "crop_year", y.alias("mean_yield"), expected.alias("expected_yield")).withColumn(
        "yield_ratio", F.when(F.col("expected_yield") > 0, F.col("mean_yield") / F.col("expected_yield"))
    )


def crop_yield_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and bumper harvests: yields far from the trend of their other years."""
    return yield_anomalies(_d(spark, data_dir))
