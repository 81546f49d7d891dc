"""Stored web pages: selecting pages by business and page number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.functions import page_parameter, path_segment_after


def page_range_scan(pages: DataFrame, business: str, first: int, last: int) -> DataFrame:
    """Pages of ``business`` whose page number lies in [first, last], tagged with it.

    Replaces a live fetch loop over page numbers: the pages were fetched
    earlier and stored with their URL. Pages fetched twice appear twice.
    """
    tagged = pages.select(
        "page_id",
        "url",
        path_segment_after("url", "/review/").alias("business"),
        page_parameter("url", "page").alias("page_number"),
    )
    return tagged.where(
        (F.col("business") == F.lit(business)) & F.col("page_number").between(first, last)
    ).select("page_id", "url", "page_number")


def missing_page_runs(pages: DataFrame) -> DataFrame:
    """(business, first_page, last_page, reason): the longest runs of page numbers without a successful fetch.

    Every business should have all pages from 1 to its highest number. Pages that were
    never requested are found as gaps between the numbers that were, so they cost nothing
    however many there are.
    """
    requested = pages.select(
        path_segment_after("url", "/review/").alias("business"), page_parameter("url", "page").alias("page"),
        (F.col("http_status") == 200).alias("ok"),
    )
    known = requested.where("business IS NOT NULL AND page >= 1").groupBy("business", "page").agg(
        F.coalesce(F.max("ok"), F.lit(False)).alias("fetched")
    )
    order = Window.partitionBy("business").orderBy("page")
    placed = known.withColumn("earlier", F.coalesce(F.lag("page").over(order), F.lit(0))).withColumn(
        "goes_on", (F.col("earlier") == F.col("page") - 1) & ~F.coalesce(F.lag("fetched").over(order), F.lit(True))
    )
    gaps = placed.where("page - earlier > 1").select(
        "business", (F.col("earlier") + 1).alias("first_page"), (F.col("page") - 1).alias("last_page"), F.lit("never_fetched").alias("reason")
    )
    failed = placed.withColumn("run", F.count_if(~F.col("goes_on")).over(order)).where("NOT fetched")
    return gaps.union(
        failed.groupBy("business", "run").agg(F.min("page").alias("first_page"), F.max("page").alias("last_page"))
        .select("business", "first_page", "last_page", F.lit("failed"))
    )
