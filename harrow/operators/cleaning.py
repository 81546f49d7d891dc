"""Table cleaning: retyping, filling from sibling rows, splitting, recoding and
removing repeats.

Each step returns a new DataFrame; nothing is changed in place. Sibling fills
and keep-first deduplication are aggregations (``min_by``) rather than
self-joins or windows: they are combined map-side, so a parcel or key that
holds a large share of all rows never has to be gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harrow.functions import (
    part_from_right,
    recode_yes_no,
    split_after_first,
    split_before_first,
    strict_cast,
)


def retype_column(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Changes the type of ``column`` in place (same name and position); strict cast."""
    return df.withColumn(column, strict_cast(column, data_type))


def fill_from_siblings(df: DataFrame, key: str, order: str, column: str) -> DataFrame:
    """Fills a NULL ``column`` from another row with the same ``key``.

    The donor is the sibling with the lowest ``order`` whose value is present.
    Rows without a donor, and rows with a NULL key, keep their NULL; present
    values are never changed. The row count is kept.
    """
    donors = (
        df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
        .groupBy(key)
        .agg(F.min_by(column, order).alias("__donor"))
        .withColumnRenamed(key, "__donor_key")
    )
    # Only rows that lack the value are joined. The others keep their partitioning, so a
    # key with many rows does not gather them in one task here or in what follows.
    lacking = df.where(F.col(column).isNull())
    filled = lacking.join(donors, lacking[key] == donors["__donor_key"], "left").select(
        *[F.col("__donor").alias(column) if c == column else F.col(c) for c in df.columns]
    )
    return df.where(F.col(column).isNotNull()).union(filled)


def donor_pairs(df: DataFrame, key: str, order: str, column: str) -> DataFrame:
    """Every ordered pair (a, b) of rows with equal, non-NULL ``key`` and different
    ``order`` where a's ``column`` is NULL.

    ``filled_<column>`` is a's value if present, else b's. A key with n rows, m of
    them missing the value, gives m * (n - 1) pairs: that is the result, so the
    join emits exactly the output rows, and adaptive execution splits a hot key
    over several tasks.
    """
    a = df.where(F.col(column).isNull() & F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"a_{c}") for c in (order, key, column)]
    )
    b = df.where(F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"b_{c}") for c in (order, key, column)]
    )
    pairs = a.join(b, (F.col(f"a_{key}") == F.col(f"b_{key}")) & (F.col(f"a_{order}") != F.col(f"b_{order}")))
    return pairs.withColumn(f"filled_{column}", F.coalesce(F.col(f"a_{column}"), F.col(f"b_{column}")))


def add_address_parts(df: DataFrame, column: str, street: str, city: str) -> DataFrame:
    """Adds street and city: the text before and after the first comma of ``column``."""
    return df.withColumns(
        {street: split_before_first(column), city: split_after_first(column)}
    )


def add_owner_parts(df: DataFrame, column: str, street: str, city: str, state: str) -> DataFrame:
    """Adds street, city and state: the third, second and first part from the right."""
    return df.withColumns(
        {
            street: part_from_right(column, 3),
            city: part_from_right(column, 2),
            state: part_from_right(column, 1),
        }
    )


def update_labels(df: DataFrame, column: str) -> DataFrame:
    """Overwrites ``column`` with its Yes/No recoding (see ``recode_yes_no``)."""
    return df.withColumn(column, recode_yes_no(column))


def _key_columns(keys: list[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def dedup_by_key(df: DataFrame, keys: list[str | Column], order: str) -> DataFrame:
    """Keeps, of each group of rows equal in ``keys``, the row with the lowest ``order``.

    NULL keys group together. All columns pass unchanged. The survivor is chosen
    with ``min_by`` in a map-side-combined aggregation, so each partition ships
    at most one row per key.
    """
    key_cols = [c.alias(f"__k{i}") for i, c in enumerate(_key_columns(keys))]
    kept = df.groupBy(*key_cols).agg(F.min_by(F.struct(*df.columns), F.col(order)).alias("__row"))
    return kept.select("__row.*")


def number_within_groups(
    df: DataFrame, keys: list[str | Column], order: str, name: str = "row_num", width: int = 1_000_000
) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group of equal ``keys``, by ascending ``order``.

    ``order`` is a unique integer column, never NULL. A group is numbered in slices of
    ``width`` consecutive ``order`` values, and the sizes of its lower slices are added.
    So a task sorts at most ``width`` rows of a group, however large the group is.
    """
    # Structs compare their NULL fields as equal, so one column stands for the whole key.
    sliced = df.withColumns({
        "__key": F.struct(*[c.alias(f"k{i}") for i, c in enumerate(_key_columns(keys))]),
        "__slice": F.floor(F.col(order) / F.lit(width)),
    })
    sizes = sliced.groupBy("__key", "__slice").agg(F.count(F.lit(1)).alias("__size"))
    lower = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__key", "__slice", F.coalesce(F.sum("__size").over(lower), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__key", "__slice").orderBy(order))
    return (
        sliced.join(before, ["__key", "__slice"])
        .withColumn(name, (F.col("__before") + within).cast("int"))
        .select(*df.columns, name)
    )


def duplicate_rows(df: DataFrame, keys: list[str | Column], order: str, name: str = "row_num") -> DataFrame:
    """The surplus copies: rows numbered 2 or more within their key group by
    ``order``, with the 1-based ``name`` (see ``number_within_groups``)."""
    return number_within_groups(df, keys, order, name).where(F.col(name) > 1)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drops repeated whole rows (NULL equal to NULL)."""
    return df.dropDuplicates()


def label_counts(df: DataFrame, column: str, name: str) -> DataFrame:
    """``COUNT(column)`` per distinct value, lowest first; the NULL group counts 0."""
    return df.groupBy(column).agg(F.count(column).alias(name)).orderBy(F.col(name).asc())
