"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label (all, if it has fewer).

    Rows are chosen by a hash of ``key``, so the sample is the same in every run and
    does not depend on how the rows are stored. Rows without a label are left out.
    The labels' counts decide the shares; there are as many as the model has classes.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chance = (F.xxhash64(F.col(key), F.lit("sample")) / F.lit(2.0**64)) + 0.5
    chosen = F.lit(False)
    for name, n in counts:
        chosen = chosen | ((F.col(label) == F.lit(name)) & (chance < min(1.1, per_class / n)))
    return rows.where(chosen)
