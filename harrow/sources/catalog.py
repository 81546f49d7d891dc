"""Typed session tables and named views.

A session table is written to the shared folder with a declared schema and
exposed under its name for the rest of the session. Replacing it writes a new
folder and points the name at it, so a second run holds the rows once and
nothing earlier is deleted. A named view stores a query as SQL text and is
re-analysed, files re-listed, at every read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.functions import strict_cast
from harrow.sources.storage import job_dir


def insert_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Casts the columns of ``df``, by position, to the names and types of ``schema``.

    Casts are strict: a value that does not fit its declared type fails the
    job, whatever the session's ANSI setting.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns do not match {len(schema.fields)} declared columns"
        )
    return df.select(
        *[
            strict_cast(F.col(f"`{c}`"), f.dataType.simpleString()).alias(f.name)
            for c, f in zip(df.columns, schema.fields)
        ]
    )


def replace_session_table(
    spark: SparkSession, name: str, schema: StructType, rows: DataFrame
) -> DataFrame:
    """Drops table ``name`` if present, creates it with ``schema``, inserts ``rows``
    by position and returns the stored table.

    Each run writes its rows to a new folder below the shared folder and the
    session view ``name`` is pointed at it, so later reads do not recompute
    them; earlier copies are left in place, never deleted.
    """
    spark.catalog.dropTempView(name)
    path = f"{job_dir(spark, 'session_tables')}/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    insert_by_position(rows, schema).write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def create_or_replace_view(spark: SparkSession, name: str, sql: str) -> None:
    """Stores ``sql`` in the catalog as the view ``name``; each read re-runs the query.

    Other sessions see the view too, and with a persistent catalog it outlives this one.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def rename_by_position(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``df`` renamed, by position, to ``columns`` (a named subquery
    with a column list, ``WITH name(c1, c2, ...) AS``)."""
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(columns)} names for {len(df.columns)} columns")
    return df.toDF(*columns)


def named_query(spark: SparkSession, name: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Registers ``df`` (optionally renamed by position) as the session view
    ``name`` and returns it, so later SQL can refer to it by name."""
    named = rename_by_position(df, columns) if columns else df
    named.createOrReplaceTempView(name)
    return spark.table(name)
