"""Versioned rows: keeping the latest published version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties are copies).

    ``max_by`` over the whole row combines map-side, so a key re-published
    many times ships one row per partition.
    """
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), version).alias("__row"))
    return picked.select("__row.*")
