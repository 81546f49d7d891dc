"""Price index from items that were sold more than once.

Comparing sales of the same item leaves out changes in what is sold. Every period has an
effect on the logarithm of prices, and the effects are those that explain the change from
each sale to the item's next one with the least sum of squares.

Periods form a graph whose edges are such pairs. It has no more nodes than the calendar
has periods, so Spark reduces the sales to one row for each pair of periods and the small
system that is left is solved on its own.
"""

from __future__ import annotations

from collections.abc import Hashable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_pairs(sales: DataFrame, item: str, period: str, order: list[str], price: str) -> DataFrame:
    """(earlier, later, pairs, log_change) over each item's successive sales in different periods.

    Of an item's sales in one period only the first and the last can belong to such a pair.
    They are found by a map-side combined aggregation, so an item with very many sales is
    one row for each period before the window sees it.
    """
    place = F.struct(*order)
    ends = sales.groupBy(item, period).agg(F.min_by(price, place).alias("first"), F.max_by(price, place).alias("last"))
    following = Window.partitionBy(item).orderBy(period)
    steps = ends.select(
        F.col(period).alias("earlier"), F.lead(period).over(following).alias("later"),
        (F.ln(F.lead("first").over(following)) - F.ln("last")).alias("change"),
    )
    return steps.where("later IS NOT NULL").groupBy("earlier", "later").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("log_change")
    )


def period_effects(first: Hashable, pairs: list[tuple[Hashable, Hashable, int, float]]) -> dict[Hashable, float]:
    """The effect of every period that pairs link to ``first``, whose own effect is 0.

    ``pairs`` has (earlier, later, number of pairs, sum of their changes). The solution is
    unique, since every period in it is linked to the one that is fixed.
    """
    linked, waiting = {first}, [first]
    while waiting:
        at = waiting.pop()
        for a, b, *_ in pairs:
            for other in {a, b} - linked if at in (a, b) else ():
                linked.add(other)
                waiting.append(other)
    places = {p: i for i, p in enumerate(sorted(linked - {first}))}
    system, right = np.zeros((len(places),) * 2), np.zeros(len(places))
    for a, b, count, change in pairs:
        for end, other, sign in ((a, b, -1), (b, a, 1)):
            if end in places:
                system[places[end], places[end]] += count
                right[places[end]] += sign * change
                if other in places:
                    system[places[end], places[other]] -= count
    found = np.linalg.solve(system, right) if places else right
    return {first: 0.0} | {p: float(found[i]) for p, i in places.items()}


def repeat_sales_index(sales: DataFrame, item: str, period: str, order: list[str], price: str) -> DataFrame:
    """(``period``, sale_count, pair_count, price_index): one row for each period with sales.

    The earliest period has index 100; a period that no chain of pairs links to it has none.
    Prices are above 0, and ``order`` puts an item's sales in sequence.
    """
    pairs = [tuple(r) for r in period_pairs(sales, item, period, order, price).collect()]
    counts = {r[0]: r[1] for r in sales.groupBy(period).count().collect()}
    effects = period_effects(min(counts), pairs) if counts else {}
    rows = [
        (p, n, sum(k for a, b, k, _ in pairs if p in (a, b)), float(100 * np.exp(effects[p])) if p in effects else None)
        for p, n in sorted(counts.items())
    ]
    kind = sales.schema[period].dataType.simpleString()
    return sales.sparkSession.createDataFrame(rows, f"{period} {kind}, sale_count long, pair_count long, price_index double")
