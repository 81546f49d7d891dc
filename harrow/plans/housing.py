"""Cleaning of recorded property sales (``housing_sales``).

The full cleanup, in order: sale dates become calendar dates; a missing
property address is filled from another sale of the same parcel; property and
owner addresses are split into parts; the sold-as-vacant flag is recoded to
Yes/No; repeated sale records are removed, keeping the lowest ``unique_id``.
The raw table is never changed; cleaned rows are written as a new table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions import prefix_through, recode_yes_no, to_calendar_date
from harrow.operators.cleaning import (
    add_address_parts,
    add_owner_parts,
    dedup_by_key,
    donor_pairs,
    duplicate_rows,
    fill_from_siblings,
    label_counts,
    retype_column,
    update_labels,
)
from harrow.operators.profiling import distinct_counts
from harrow.sources.sinks import write_table
from harrow.sources.tables import read_table

SPLIT_COLUMNS = [
    "property_split_address",
    "property_split_city",
    "owner_split_address",
    "owner_split_city",
    "owner_split_state",
]


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_sales")


def repeat_key() -> list[Column]:
    """What makes two sale records the same sale: parcel, address, price,
    calendar day of sale and legal reference (NULL equal to NULL)."""
    return [
        F.col("parcel_id"),
        F.col("property_address"),
        F.col("sale_price"),
        to_calendar_date("sale_date"),
        F.col("legal_reference"),
    ]


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Missing property addresses taken from the lowest-numbered sale of the
    same parcel that has one."""
    return fill_from_siblings(sales, "parcel_id", "unique_id", "property_address")


def clean_sales(sales: DataFrame) -> DataFrame:
    """The whole cleanup as one lazy plan (see the module docstring)."""
    df = retype_column(sales, "sale_date", "date")
    df = fill_addresses(df)
    df = add_address_parts(df, "property_address", "property_split_address", "property_split_city")
    df = add_owner_parts(
        df, "owner_address", "owner_split_address", "owner_split_city", "owner_split_state"
    )
    df = update_labels(df, "sold_as_vacant")
    return dedup_by_key(df, repeat_key(), "unique_id")


def housing_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the raw sales and writes them as the table ``housing_clean``."""
    return write_table(spark, clean_sales(_sales(spark, data_dir)), "housing_clean", source=data_dir)


def housing_sales_current(spark: SparkSession, data_dir: str, as_of: str = "2016-12-31") -> DataFrame:
    """The cleaned sales as they stood at the end of the day ``as_of``: later sales are
    unknown, also as a source of missing addresses."""
    known = F.col("sale_date") < F.date_add(F.lit(as_of).cast("date"), 1)
    return clean_sales(_sales(spark, data_dir).where(known))


def housing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales without repeated records (lowest ``unique_id`` kept), written
    as the table ``housing_dedup``."""
    kept = dedup_by_key(_sales(spark, data_dir), repeat_key(), "unique_id")
    return write_table(spark, kept, "housing_dedup", source=data_dir)


def housing_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of repeated records, numbered within their group."""
    # unique_id only breaks ties, so one heavily repeated address can be split
    # over several sort ranges
    return duplicate_rows(_sales(spark, data_dir), repeat_key(), "unique_id").orderBy(
        F.col("property_address").asc_nulls_first(), "unique_id"
    )


def property_address_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale, with missing property addresses filled from its parcel."""
    return fill_addresses(_sales(spark, data_dir))


def property_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and city of each raw property address, cut at the first comma."""
    split = add_address_parts(
        _sales(spark, data_dir), "property_address", "property_split_address", "property_split_city"
    )
    return split.select("unique_id", "property_address", "property_split_address", "property_split_city")


def owner_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street, city and state of each owner address, counted from the right."""
    split = add_owner_parts(
        _sales(spark, data_dir),
        "owner_address",
        "owner_split_address",
        "owner_split_city",
        "owner_split_state",
    )
    return split.select(
        "unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state"
    )


def sold_as_vacant_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's vacancy flag beside its Yes/No form."""
    return _sales(spark, data_dir).select(
        "unique_id", "sold_as_vacant", recode_yes_no("sold_as_vacant").alias("sold_as_vacant_recoded")
    )


def sold_as_vacant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact spelling of the vacancy flag occurs."""
    return label_counts(_sales(spark, data_dir), "sold_as_vacant", "sold_as_vacant_count")


def housing_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Any ``n`` raw sale records."""
    return _sales(spark, data_dir).limit(n)


def sale_date_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's recorded date-time beside its calendar date."""
    return _sales(spark, data_dir).select(
        "unique_id", "sale_date", to_calendar_date("sale_date").alias("sale_day")
    )


def missing_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales without a property address, by parcel."""
    return _sales(spark, data_dir).where(F.col("property_address").isNull()).orderBy("parcel_id", "unique_id")


def address_donor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale missing its address paired with every other sale of its parcel."""
    pairs = donor_pairs(_sales(spark, data_dir), "parcel_id", "unique_id", "property_address")
    return pairs.select(
        "a_unique_id",
        "a_parcel_id",
        "a_property_address",
        "b_unique_id",
        "b_parcel_id",
        "b_property_address",
        F.col("filled_property_address").alias("filled_address"),
    )


def property_address_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property address cut just after its first comma."""
    return _sales(spark, data_dir).select(
        "unique_id", "property_address", prefix_through("property_address", ",").alias("address_prefix")
    )


def city_summary(cleaned: DataFrame) -> DataFrame:
    """Sales count, total and mean price per normalised property city."""
    city = F.upper(F.trim(F.col("property_split_city"))).alias("city")
    return cleaned.groupBy(city).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_price").alias("total_sale_price"),
        F.avg("sale_price").alias("avg_sale_price"),
    )


def city_sale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, total and average price per city of the cleaned sales."""
    return city_summary(clean_sales(_sales(spark, data_dir)))


def housing_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column of the raw sales (HyperLogLog++, 1% error)."""
    return distinct_counts(_sales(spark, data_dir), approx_rsd=0.01).select(
        "column_position", "column_name", F.col("distinct_count").cast("double").alias("distinct_estimate")
    )


def housing_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales per sale year and land use: count, total and mean price."""
    cleaned = clean_sales(_sales(spark, data_dir))
    return (
        cleaned.groupBy(F.year("sale_date").alias("sale_year"), "land_use")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.sum("sale_price").alias("total_sale_price"),
            F.avg("sale_price").alias("avg_sale_price"),
        )
        .orderBy("sale_year", "land_use")
    )
