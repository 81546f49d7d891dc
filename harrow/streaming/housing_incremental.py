"""Keeping the cleaned sales table current as new sales arrive.

Cleaning is local to a parcel: addresses are filled from sales of the same parcel and
repeats share their parcel. So each batch cleans the parcels that its sales belong to,
from all their sales so far. Sales that come out as before are not written again; a sale
that gains an address is corrected, and one that turns out to repeat another is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.plans.housing import clean_sales
from harrow.sources.tables import read_table
from harrow.streaming.common import KeyedTable, run_batches, stream_root, stream_table

KEY, PARCEL = "unique_id", "parcel_id"


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before``, and those of ``before`` that are gone, as ``removed``."""
    content = lambda df: F.struct(*[df[c] for c in before.columns])
    old, new = before.select(KEY, content(before).alias("old")), after.select(KEY, content(after).alias("new"))
    both = old.join(new, KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias("removed")).select("row.*", "removed")


def run_housing_stream(
    spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams ``housing_sales`` and keeps the cleaned table at ``root`` current; returns it."""
    source = stream_table(spark, data_dir, "housing_sales", max_files_per_trigger)
    sales = KeyedTable(spark, f"{root}/sales", source.schema, [KEY])
    clean = KeyedTable(spark, f"{root}/clean", clean_sales(read_table(spark, data_dir, "housing_sales")).schema, [KEY])

    def process(batch: DataFrame, batch_id: int) -> None:
        sales.upsert(batch_id, batch)
        parcels = batch.select(PARCEL).distinct()
        known = sales.read(before=batch_id + 1, only=parcels)
        clean.upsert(batch_id, changed_rows(clean.read(before=batch_id, only=parcels), clean_sales(known)))

    run_batches(source, root, process)
    return clean.read()


def housing_cleanup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales table, maintained incrementally; resumes after a stop."""
    root = stream_root(spark, "housing_cleanup_incremental", data_dir, ["housing_sales"])
    return run_housing_stream(spark, data_dir, root)
