"""Market reports over the cleaned property sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.keys import join_back
from harrow.operators.ranks import exact_medians
from harrow.operators.repeat_sales import repeat_sales_index
from harrow.plans.housing import clean_sales
from harrow.sources.storage import checkpointed
from harrow.sources.tables import read_table


def price_index(cleaned: DataFrame) -> DataFrame:
    """Quarterly index from successive sales of the same parcel, 100 in the earliest quarter."""
    priced = cleaned.where("sale_price > 0").select(
        "parcel_id", "sale_date", "unique_id", "sale_price", F.trunc("sale_date", "quarter").alias("quarter_start")
    )
    return repeat_sales_index(checkpointed(priced), "parcel_id", "quarter_start", ["sale_date", "unique_id"], "sale_price")


def housing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """House prices per quarter, from repeated sales of the same parcel, so that a changing
    mix of houses sold does not pass for a price change."""
    return price_index(clean_sales(read_table(spark, data_dir, "housing_sales")))


def assessment_ratios(cleaned: DataFrame) -> DataFrame:
    """Assessed value against sale price per tax district and sale year."""
    group = ["tax_district", "sale_year"]
    ratio = F.col("total_value") / F.col("sale_price")
    sales = cleaned.where("sale_price > 0 AND total_value > 0").select(
        "tax_district", F.year("sale_date").alias("sale_year"), "sale_price", "total_value", ratio.alias("ratio")
    )
    equal = checkpointed(sales.groupBy(*group, "ratio").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_value").alias("value"), F.sum("sale_price").alias("price")
    ))
    medians = exact_medians(equal, group, "ratio", "sales").withColumnRenamed("median", "median_ratio")
    return (
        join_back(equal, medians, group)
        .groupBy(*group, "median_ratio")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum(F.abs(F.col("ratio") - F.col("median_ratio")) * F.col("sales")).alias("apart"),
            F.sum(F.col("ratio") * F.col("sales")).alias("ratios"),
            F.sum("value").alias("value"), F.sum("price").alias("price"),
        )
        .select(
            *group, "sale_count", "median_ratio",
            (F.col("apart") / F.col("sale_count") / F.col("median_ratio") * 100).alias("dispersion_percent"),
            (F.col("ratios") / F.col("sale_count") / (F.col("value") / F.col("price"))).alias("price_related_differential"),
        )
    )


def housing_assessment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How high, how evenly and how fairly property is assessed, per tax district and year."""
    return assessment_ratios(clean_sales(read_table(spark, data_dir, "housing_sales")))
