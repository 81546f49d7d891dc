"""Sorting and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: list[str | int], descending: list[bool] | None = None,
              nulls_last_when_descending: bool = True) -> DataFrame:
    """Sorts by column names or 1-based positions, each ascending unless marked.

    Ascending keys put NULL first, as SQL engines that treat NULL as the lowest
    value do; descending keys put NULL last by default.
    """
    descending = descending or [False] * len(keys)
    order: list[Column] = []
    for key, desc in zip(keys, descending):
        col = F.col(df.columns[key - 1]) if isinstance(key, int) else F.col(key)
        if desc:
            order.append(col.desc_nulls_last() if nulls_last_when_descending else col.desc_nulls_first())
        else:
            order.append(col.asc_nulls_first())
    return df.orderBy(*order)


def preview(df: DataFrame, n: int, order: list[str | int] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` without ``order``, the lowest ``n`` by
    ``order`` with it (a top-k that Spark plans as one bounded sort per task)."""
    return sort_rows(df, order).limit(n) if order else df.limit(n)
