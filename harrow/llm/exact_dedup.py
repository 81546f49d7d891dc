"""Exact deduplication by content.

Texts are equal when they are identical after replacing each run of ASCII white
space by one space. Rows are grouped by a 128-bit hash of that form together with
the form itself, so the bytes are compared inside every hash group and a collision
cannot merge two texts. Copies combine before the shuffle, so a text that fills a
third of the table costs one row per input partition there. The smallest id of a
group stays. Everything is built-in DataFrame functions.

Defined cases: NULL text counts as empty; a NULL id stays only if the whole group
has none; rows repeated with the same id and text are one document, and
``distinct_documents`` returns it once; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: its digests, the id that stays and the number of rows."""
    return (
        docs.select(F.col(id_column).alias("id"), normalised(F.col(text)).alias("content"))
        .withColumn("content_hash", F.unhex(F.md5("content")))
        .groupBy("content_hash", "content")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def duplicate_report(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the id that stays for its text, the number of
    equal texts, and whether it is the one that stays."""
    rows = docs.select(F.col(id_column).alias("doc_id"), normalised(F.col(text)).alias("content")).select(
        "doc_id", F.unhex(F.md5("content")).alias("content_hash"), F.sha2("content", 256).alias("text_sha256")
    )
    return rows.join(content_groups(docs, id_column, text), ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def distinct_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, one for each distinct text."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    id_name, text_name = names[docs.columns.index(id_column)], names[docs.columns.index(text)]
    given = docs.toDF(*names)
    # A group's row is its smallest one as a whole, so rows repeated with one id leave one.
    # Maps have no order; between rows that differ in maps only, any may stay.
    kinds = dict(given.dtypes)
    rest = [c for c in names if c not in (id_name, text_name) and "map<" not in kinds[c]]
    return (
        given.withColumn("content", normalised(F.col(text_name)))
        .groupBy(F.md5("content").alias("content_hash"), "content")
        .agg(F.min_by(F.struct(*names), F.struct(F.col(id_name).isNull(), id_name, text_name, *rest)).alias("kept"))
        .select(*[F.col(f"kept.{c}").alias(c) for c in names])
        .toDF(*docs.columns)
    )
