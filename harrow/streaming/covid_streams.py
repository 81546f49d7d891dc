"""Epidemic panel results kept current while the feeds arrive as streams.

Both jobs keep their sums in Spark's state store. There is no watermark, since a report
of any age still counts. A batch updates the sums that its rows belong to, and only those
are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions import percent_of, trimmed_bigint
from harrow.operators.panel import guarded_percentage, panel_join, running_step_totals
from harrow.plans.covid import PANEL_KEYS
from harrow.sources.sinks import write_table
from harrow.streaming.common import KeyedTable, run_batches, stream_root, stream_table

REPORT = ["is_case_row", *PANEL_KEYS, "continent", "population", "new_vaccinations"]


def counted_coverage(reports: DataFrame) -> DataFrame:
    """The coverage rows from the ``REPORT`` columns of both feeds and how often each occurs (``copies``).

    A day's vaccinations count once for each of its case rows, and every case row appears
    with every vaccination row of its day, as in a join of the feeds.
    """
    cases = reports.where("is_case_row").select(*PANEL_KEYS, "continent", "population", F.col("copies").alias("case_rows"))
    given = reports.where("NOT is_case_row").select(*PANEL_KEYS, "new_vaccinations", "copies")
    day_counts = given.groupBy(*PANEL_KEYS).agg(F.sum(trimmed_bigint("new_vaccinations") * F.col("copies")).alias("day_count"))
    per_day = panel_join(cases.groupBy(*PANEL_KEYS).agg(F.sum("case_rows").alias("case_rows")), day_counts, PANEL_KEYS)
    totals = running_step_totals(
        per_day.withColumn("day_total", F.col("case_rows") * F.col("day_count")),
        ["location"], "report_date", "day_total", "rolling_people_vaccinated",
    )
    rows = panel_join(panel_join(cases, given, PANEL_KEYS), totals, PANEL_KEYS)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("case_rows") * F.col("copies")))).select(
        "continent", "location", "report_date", "population", "new_vaccinations", "rolling_people_vaccinated",
        percent_of("rolling_people_vaccinated", "population").alias("percent_vaccinated"),
    )


def run_coverage_stream(
    spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consumes both feeds as one stream, writes the coverage table and returns it.

    Equal reports are counted in Spark's state store, so a day re-sent many times is one
    row there. A late or revised report changes its own count; the running totals of the
    location's later days follow from the days' sums when the table is written.
    """
    deaths = stream_table(spark, data_dir, "covid_deaths", max_files_per_trigger).where(F.col("continent").isNotNull())
    vaccinations = stream_table(spark, data_dir, "covid_vaccinations", max_files_per_trigger)
    reports = deaths.select(F.lit(True).alias("is_case_row"), *PANEL_KEYS, "continent", "population").unionByName(
        vaccinations.select(F.lit(False).alias("is_case_row"), *PANEL_KEYS, "new_vaccinations"), allowMissingColumns=True
    )
    counts = reports.groupBy(*REPORT).agg(F.count(F.lit(1)).alias("copies"))
    table = KeyedTable(spark, f"{root}/reports", counts.schema, REPORT)
    run_batches(counts, root, lambda batch, batch_id: table.upsert(batch_id, batch), mode="update")
    return write_table(spark, counted_coverage(table.read()), "vaccination_coverage_stream", source=data_dir)


def vaccination_coverage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage kept current while both feeds stream in; resumes from saved progress."""
    root = stream_root(spark, "vaccination_coverage_stream", data_dir, ["covid_deaths", "covid_vaccinations"])
    return run_coverage_stream(spark, data_dir, root)


def run_daily_numbers_stream(
    spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Worldwide daily sums as a stateful streaming aggregation.

    The state holds one row per calendar date. Each batch upserts the dates it changed.
    """
    deaths = stream_table(spark, data_dir, "covid_deaths", max_files_per_trigger)
    sums = (
        deaths.where(F.col("continent").isNotNull())
        .groupBy("report_date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
    )
    totals = KeyedTable(spark, f"{root}/totals", sums.schema, ["report_date"])
    run_batches(sums, root, lambda batch, batch_id: totals.upsert(batch_id, batch), mode="update")
    return totals.read().withColumn(
        "death_percentage", guarded_percentage(F.col("total_deaths"), F.col("total_cases"))
    ).orderBy("report_date")


def global_daily_numbers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide daily numbers kept current while the case feed streams in."""
    root = stream_root(spark, "global_daily_numbers_stream", data_dir, ["covid_deaths"])
    return run_daily_numbers_stream(spark, data_dir, root)
