"""Extracting reviews continuously as newly fetched pages arrive, and merging repeated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harrow.operators.extract import review_fields
from harrow.plans.reviews import REVIEW_KEY, merged_reviews, sightings
from harrow.sources.storage import checkpointed
from harrow.streaming.common import KeyedTable, run_batches, stream_root, stream_table


def run_review_stream(
    spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Appends the reviews of every newly arrived page to ``root``/reviews.

    The file sink commits each micro-batch once, recorded with the stream's
    progress, so a restart neither loses nor repeats a page's rows.
    """
    pages = stream_table(spark, data_dir, "review_pages", max_files_per_trigger)
    reviews = review_fields(pages)
    query = (
        reviews.writeStream.format("parquet")
        .option("path", f"{root}/reviews")
        .option("checkpointLocation", f"{root}/progress")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(reviews.schema).parquet(f"{root}/reviews")


def review_extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table fed by the page stream; resumes from saved progress."""
    root = stream_root(spark, "review_extract_stream", data_dir, ["review_pages"])
    return run_review_stream(spark, data_dir, root)


def run_review_upsert(
    spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merges the complete reviews of arriving pages into one table; returns it.

    Pages that an earlier batch merged are left out, so pages that arrive again, in
    any batches, count once. A batch touches only the reviews that its pages show.
    """
    pages = stream_table(spark, data_dir, "review_pages", max_files_per_trigger)
    known = KeyedTable(spark, f"{root}/pages", pages.select("page_id").schema, ["page_id"])
    shape = merged_reviews(sightings(spark.createDataFrame([], pages.schema))).schema
    reviews = KeyedTable(spark, f"{root}/reviews", shape, REVIEW_KEY)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["page_id"]).join(known.read(before=batch_id), "page_id", "left_anti")
        seen = checkpointed(merged_reviews(sightings(new)))
        before = reviews.read(before=batch_id, only=seen.select(*REVIEW_KEY))
        reviews.upsert(batch_id, merged_reviews(before.unionByName(seen)))
        known.upsert(batch_id, batch.select("page_id").distinct())

    run_batches(pages, root, process)
    return reviews.read()


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review once, however many page fetches show it; resumes from saved progress."""
    root = stream_root(spark, "review_upsert", data_dir, ["review_pages"])
    return run_review_upsert(spark, data_dir, root)
