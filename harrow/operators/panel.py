"""Operators over daily panels: one row per entity (location) and day.

Cumulative and whole-partition totals are computed from per-(entity, day)
partial sums, so a window never has to sort all raw rows of one entity in one
task: the window runs over at most one row per entity and day, and the result
is joined back on (entity, day). Heavy (entity, day) keys are combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harrow.operators.keys import join_back


def panel_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join on the panel keys.

    Keys compare exactly; NULL keys never match, and repeated keys on either
    side multiply, as in SQL.
    """
    return left.join(right, keys, "inner")


def running_total(
    df: DataFrame, entity: list[str], order: str, value: str, name: str, null_safe: bool = True
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over rows of the same entity whose
    ``order`` is on or before this row's.

    Rows of one ``order`` value share one total (a RANGE frame), NULLs are
    skipped, and the total is NULL until the first non-NULL value. Pass
    ``null_safe=False`` when entity and order are never NULL.
    """
    per_step = df.groupBy(*entity, order).agg(F.sum(value).alias("__step_sum"))
    totals = running_step_totals(per_step, entity, order, "__step_sum", name)
    return join_back(df, totals, [*entity, order], null_safe=null_safe)


def running_step_totals(per_step: DataFrame, entity: list[str], order: str, value: str, name: str) -> DataFrame:
    """(entity, order, ``name``): the running sum of ``value`` over a table with one row
    per entity and ``order``."""
    w = Window.partitionBy(*entity).orderBy(order)
    return per_step.select(*entity, order, F.sum(value).over(w).alias(name))


def partition_total(
    df: DataFrame, entity: list[str], value: str, name: str, null_safe: bool = True
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows of the entity.

    NULLs are skipped; NULL when every value of the entity is NULL.
    """
    totals = df.groupBy(*entity).agg(F.sum(value).alias(name))
    return join_back(df, totals, entity, null_safe=null_safe)


def group_peak(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """One row per key with the largest non-NULL ``value``, highest first, NULLs last."""
    return df.groupBy(*keys).agg(F.max(value).alias(name)).orderBy(F.col(name).desc_nulls_last())


def peak_rate(
    df: DataFrame, keys: list[str], num: str, den: str, peak_name: str, rate_name: str
) -> DataFrame:
    """Per key: the largest ``num`` and the largest per-row ``num / den``, times 100.

    Rows whose ratio is undefined (a NULL operand or a zero divisor) are skipped.
    Highest rate first, NULLs last.
    """
    ratio = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    return (
        df.groupBy(*keys)
        .agg(F.max(num).alias(peak_name), (F.max(ratio) * F.lit(100.0)).alias(rate_name))
        .orderBy(F.col(rate_name).desc_nulls_last())
    )


def guarded_percentage(num: Column, den: Column) -> Column:
    """``num / den * 100`` with an explicit 0 for a zero divisor.

    NULL when ``den`` is NULL (or ``num`` is NULL), 0.0 when ``den`` is 0.
    """
    return (
        F.when(den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.lit(0.0))
        .otherwise(F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0))
    )


def ratio_of_sums(
    df: DataFrame, keys: list[str], num: str, den: str, num_name: str, den_name: str, name: str
) -> DataFrame:
    """Per key: the sum of ``den``, the sum of ``num`` and their guarded percentage.

    Both sums skip NULLs and are NULL when all inputs are NULL; see
    ``guarded_percentage`` for the ratio. Map-side partial sums keep the
    shuffle to one row per key and partition.
    """
    sums = df.groupBy(*keys).agg(F.sum(den).alias(den_name), F.sum(num).alias(num_name))
    return sums.withColumn(name, guarded_percentage(F.col(num_name), F.col(den_name)))
