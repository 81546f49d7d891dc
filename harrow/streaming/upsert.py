"""Current-version tables: merge published reports, latest ``reported_at`` wins.

Each batch of reports is reduced to its latest version per key with ``max_by`` (combined
map-side) and appended to the table, whose readers take the latest version of all.
Merging is idempotent and order-free, so a repeated batch, or batches in any order or
size, give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harrow.operators.versions import latest_versions
from harrow.streaming.common import KeyedTable, run_batches, stream_root, stream_table


def run_upsert_stream(
    spark: SparkSession, data_dir: str, name: str, keys: list[str], version: str, root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams table ``name`` into its current-version table at ``root``; returns it."""
    source = stream_table(spark, data_dir, name, max_files_per_trigger)
    table = KeyedTable(spark, f"{root}/current", source.schema, keys, version)
    run_batches(source, root, lambda batch, batch_id: table.upsert(batch_id, latest_versions(batch, keys, version)))
    return table.read()


def covid_deaths_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published version of each (location, day) of the case feed."""
    root = stream_root(spark, "covid_deaths_upsert", data_dir, ["covid_deaths"])
    return run_upsert_stream(spark, data_dir, "covid_deaths", ["location", "report_date"], "reported_at", root)


def covid_vaccinations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published version of each (location, day) of the vaccination feed."""
    root = stream_root(spark, "covid_vaccinations_upsert", data_dir, ["covid_vaccinations"])
    return run_upsert_stream(
        spark, data_dir, "covid_vaccinations", ["location", "report_date"], "reported_at", root
    )
