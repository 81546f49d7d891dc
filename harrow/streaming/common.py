"""Stream sources over table folders, and tables that streams upsert.

Nothing here deletes or replaces files. A stream's own progress and sums are kept by
Spark, in its checkpoint folder and state store. What a batch changes in a result is
appended to a ``KeyedTable``, whose readers take the newest row of each key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.sources.storage import job_dir
from harrow.sources.tables import table_path

#: Part of every progress folder's name; raised when saved progress can no longer be resumed.
STATE_FORMAT = 3

INPUT_SCHEMA = "path string, modificationTime timestamp, length long, generation int"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a file stream (a single file or a folder of part files)."""
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that only the table's own name fits: a stream takes a single file only by pattern.
    path = table_path(data_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The appended table at ``path``, created without rows if it is not there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stream_root(spark: SparkSession, job: str, source: str, tables: list[str]) -> str:
    """A stable folder for one job over some tables of a data folder: reruns resume from it.

    Tables are expected to gain files. If a file that an earlier run found is gone or
    changed, the table was rewritten, and what it held may already be counted. The job
    then starts afresh in a new folder and reads the whole table again.
    """
    tag = hashlib.sha1(f"{STATE_FORMAT}:{source}".encode("utf-8")).hexdigest()[:16]
    base = f"{job_dir(spark, job)}/{tag}"
    paths = [table_path(source, name) for name in tables]
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    seen = stored(spark, f"{base}/inputs", INPUT_SCHEMA)
    generation = seen.agg(F.max("generation")).first()[0] or 0
    lost = seen.where(F.col("generation") == generation).join(files, files.columns, "left_anti")
    generation += int(not lost.isEmpty())
    files.withColumn("generation", F.lit(generation)).coalesce(1).write.mode("append").parquet(f"{base}/inputs")
    return f"{base}/generation-{generation}"


def run_batches(stream: DataFrame, root: str, process: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hands everything that has arrived to ``process(batch, batch_id)``, going on from saved progress."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class KeyedTable:
    """A table with one row for each key, which batches upsert.

    A batch appends the rows that it changes, with its number. Of all rows of a key the one
    with the greatest ``version`` column counts, or without one, that of the latest batch.
    Since a batch that is repeated after a stop appends equal rows under the same number,
    repeating it changes nothing. Rows can be removed by appending them as ``removed``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], version: str | None = None):
        self.spark, self.path, self.keys, self.version = spark, path, keys, version
        self.columns = schema.fieldNames()
        self.stored_schema = StructType([*schema.fields]).add("batch_id", "long").add("removed", "boolean")

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Appends changed ``rows``; they may have a column ``removed``."""
        gone = F.col("removed") if "removed" in rows.columns else F.lit(False)
        stamped = rows.select(*self.columns, F.lit(batch_id).cast("long").alias("batch_id"), gone.alias("removed"))
        stamped.write.mode("append").parquet(self.path)

    def read(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The current rows: those left by batches earlier than ``before``, and of them those
        that agree with a row of ``only`` in its columns. These do not change with a row."""
        rows = stored(self.spark, self.path, self.stored_schema)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if only is not None:
            same = F.lit(True)
            for c in only.columns:
                same = same & rows[c].eqNullSafe(only[c])
            rows = rows.join(only, same, "left_semi")
        newest = F.max_by(F.struct(*self.columns, "removed"), F.col(self.version or "batch_id"))
        return rows.groupBy(*self.keys).agg(newest.alias("row")).where("NOT row.removed").select("row.*").drop("removed")
