"""Contiguous shards of nearly equal size.

Documents are ordered by id and dealt to parts, which are ranges of that order. The
sizes and row counts of the parts, summed from the first to the last, tell how many
bytes and rows lie before each part, and running sums within a part how many lie before
each document. Cutting the total at equal targets gives the shards: a document belongs
to the shard that holds its middle byte, so each shard begins and ends within half a
document of its target. Everything is built-in DataFrame functions.

Defined cases: NULL text has no bytes; NULL ids come first; rows repeated with one id
and text stay next to each other, and which comes first follows the order of the table;
a document larger than a shard's target can leave shards beside it without rows; an
empty table gives an empty result. Columns of the table may have any names, since they
are returned inside one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.sources.sinks import write_table

SHARDS = 24
#: Bytes that a stored document takes besides its text.
OVERHEAD = 8
#: Documents that one task numbers, beyond the session's number of shuffle partitions.
ROWS_PER_PART = 1_000_000


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, size in bytes, the text's CRC-32 and the columns ``carried``."""
    held = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(held) + F.lit(OVERHEAD)).cast("long").alias("size"),
        F.crc32(held).alias("text_crc32"),
        *carried,
    )


def placed_rows(spark: SparkSession, sized: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The columns of ``sized`` (doc_id, size, text_crc32 and maybe more) with ``shard``
    and ``slot``, the row's number in its shard from 0."""
    # Written first, so that the text is read once and a repeated task sees the same rows.
    rows = write_table(spark, sized.withColumn("given", F.monotonically_increasing_id()), "shard_sizes")
    order = ["doc_id", "text_crc32", "given"]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_PART + 1)
    dealt = rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())
    dealt = write_table(spark, dealt, "shard_parts")

    # One row for each part, so these windows stay small.
    earlier, all_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(all_parts).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))) - F.col("size")
    placed = dealt.join(before, "part").select(
        *sized.columns,
        F.floor(middle * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
    )
    placed = write_table(spark, placed, "shard_places")
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(starts, "shard").select(*sized.columns, "shard", (F.col("place") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """shard, slot, size and the whole row of ``docs`` as the column ``document``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    given = docs.toDF(*names)
    sized = sized_documents(
        given.withColumn("document", F.struct(*[F.col(c).alias(o) for c, o in zip(names, docs.columns)])),
        names[docs.columns.index("doc_id")], names[docs.columns.index("text")], ("document",),
    )
    return placed_rows(spark, sized, shards).select("shard", "slot", "size", "document")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard as a folder ``shard=<number>`` of Parquet files at the new folder ``path``."""
    sharded.write.mode("errorifexists").partitionBy("shard").parquet(path)
