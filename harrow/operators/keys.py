"""Joining per-key summaries back onto the rows they summarise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_back(
    df: DataFrame, summary: DataFrame, keys: list[str], how: str = "left", null_safe: bool = True
) -> DataFrame:
    """Attach the columns of ``summary`` (one row per key) to every row of ``df``.

    With ``null_safe`` keys compare NULL-safely, so a NULL key gets the summary
    of the NULL group, as in a window partition. Without it (keys known to be
    present) the join is a plain equi-join, which can reuse an existing hash
    partitioning on the keys.
    """
    if not null_safe:
        return df.join(summary, keys, how)
    s = summary.select(
        *[summary[k].alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[c for c in summary.columns if c not in keys],
    )
    cond = reduce(
        lambda a, b: a & b,
        [df[k].eqNullSafe(s[f"__key_{i}"]) for i, k in enumerate(keys)],
    )
    joined = df.join(s, cond, how)
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])
