"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.sources.sinks import write_table


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), with the smallest node of its component.

    Alternates two steps until nothing changes: every node links its larger neighbours
    to its smallest one, then its smaller neighbours likewise. Links stay as many as
    there were, and chains shorten by about half each time. Each round is a written
    table, so a lost executor costs one round at most.
    """
    links = write_table(spark, ordered(links), "component_links")
    while True:
        around = links.union(links.select("b", "a"))
        larger = _relinked(around.toDF("node", "other"), "other > node")
        smaller = _relinked(larger.toDF("node", "other"), "true")
        after = write_table(spark, ordered(smaller), "component_links")
        if _digest(after) == _digest(links):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select("b", "b").distinct()
            )
        links = after


def ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first; links of a node to itself are gone."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _relinked(around: DataFrame, which: str) -> DataFrame:
    """Links the neighbours of each node for which ``which`` holds, and the node, to the smallest of them all."""
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = around.join(least, "node").where(which).select(F.col("other").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return ordered(moved.union(own))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
