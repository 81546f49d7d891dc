"""Running sums in order of a value, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.operators.keys import join_back
from harrow.sources.storage import checkpointed


def running_sums(df: DataFrame, group: list[str], value: str, sums: list[str], ranges: int = 256) -> DataFrame:
    """Adds ``<name>_upto``, the sum of each column over rows of the group up to this ``value``,
    and ``<name>_total``, its sum over the whole group.

    ``df`` has one row for each value of a group. Approximate percentiles cut a group into up
    to ``ranges`` value ranges; a task sorts one range, and the sums of lower ranges are added.
    """
    # Approximate cuts can differ between computations, so they are stored once.
    cuts = checkpointed(df.groupBy(*group).agg(
        F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 4 * ranges).alias("cuts")
    ))
    part = F.size(F.filter("cuts", lambda c: c < F.col(value)))
    placed = join_back(df, cuts, group).withColumn("part", part).drop("cuts")
    every = Window.partitionBy(*group)
    lower = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*group, "part").agg(*[F.sum(s).alias(s) for s in sums]).select(
        *group, "part",
        *[F.coalesce(F.sum(s).over(lower), F.lit(0)).alias(f"{s}_before") for s in sums],
        *[F.sum(s).over(every).alias(f"{s}_total") for s in sums],
    )
    within = Window.partitionBy(*group, "part").orderBy(value)
    return join_back(placed, totals, [*group, "part"]).select(
        *df.columns,
        *[(F.col(f"{s}_before") + F.sum(s).over(within)).alias(f"{s}_upto") for s in sums],
        *[f"{s}_total" for s in sums],
    )


def exact_medians(counted: DataFrame, group: list[str], value: str, copies: str) -> DataFrame:
    """(``group``, median) from a table with each value of a group once and its number of ``copies``."""
    ranked = running_sums(counted, group, value, [copies])
    upto, total = F.col(f"{copies}_upto"), F.col(f"{copies}_total")
    # The middle one or two values have these places.
    at = lambda place: F.max(F.when((upto >= place) & (upto - F.col(copies) < place), F.col(value)))
    return ranked.groupBy(*group).agg(((at(F.ceil(total / 2)) + at(F.floor(total / 2) + 1)) / 2).alias("median"))
