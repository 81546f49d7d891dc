"""Writing results as tables in the shared folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import hashlib
import uuid

from harrow.sources.storage import job_dir


def table_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A new folder for one run of table ``name`` built from ``source`` (a data folder).

    Runs never share a folder, so a run never replaces or deletes what an
    earlier run wrote.
    """
    base = f"{job_dir(spark, 'tables')}/{name}"
    if source is not None:
        base = f"{base}/{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"
    return f"{base}/run-{uuid.uuid4().hex}"


def write_table(
    spark: SparkSession, df: DataFrame, name: str, source: str | None = None, path: str | None = None
) -> DataFrame:
    """Writes ``df`` as a new copy of the Parquet table ``name`` and returns the
    stored rows.

    Reading the stored copy back cuts the lineage: later actions on the result
    do not recompute the job, and a lost executor only costs a re-read.
    """
    target = path or table_location(spark, name, source)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
