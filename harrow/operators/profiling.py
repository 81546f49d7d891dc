"""Profiling: missing values, types, repeats, shape, summaries, correlations
and distinct counts.

Every profile is one aggregation over all columns at once (no Spark job per
column), turned into one row per column with ``inline``. Floating NaN counts
as missing throughout, as pandas treats it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from harrow.functions import nan_to_null
from harrow.sources.storage import checkpointed


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every floating NaN replaced by NULL; other columns untouched."""
    return df.select(*[nan_to_null(c).alias(c) if _is_float(df, c) else F.col(c) for c in df.columns])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def _per_column(values: list[Column], names: list[str], value_name: str) -> Column:
    """An ``inline`` generator of (column_position, column_name, value) rows."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("column_position"),
                    F.lit(n).alias("column_name"),
                    v.alias(value_name),
                )
                for i, (n, v) in enumerate(zip(names, values))
            ]
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """(column_position, column_name, null_count) for every column; NaN counts as NULL."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    return counts.select(
        _per_column([F.col(f"n{i}") for i in range(len(df.columns))], df.columns, "null_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """(column_position, column_name, data_type, non_null_count) for every column."""
    counts = df.agg(*[F.count_if(~_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("column_position"),
                        F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("data_type"),
                        F.col(f"n{i}").alias("non_null_count"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns))
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: duplicate_rows, the rows beyond the first of each distinct whole row."""
    copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
    return copies.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def distinct_counts(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """(column_position, column_name, distinct_count) of non-NULL values per column.

    Exact by default. With ``approx_rsd`` the counts are HyperLogLog++
    estimates with that relative standard deviation, which need a fixed,
    small amount of memory per column whatever the data size. The estimate is
    taken over a long (column, 64-bit value hash) table grouped by column, so
    the aggregation holds one sketch per group instead of one wide buffer.
    """
    if approx_rsd is None:
        aggs = [F.count_distinct(F.col(f"`{c}`")) for c in df.columns]
        counts = df.agg(*[a.alias(f"n{i}") for i, a in enumerate(aggs)])
        return counts.select(
            _per_column([F.col(f"n{i}") for i in range(len(df.columns))], df.columns, "distinct_count")
        )
    hashed = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("column_position"),
                        F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )
    estimates = hashed.groupBy("column_position").agg(
        F.approx_count_distinct("h", approx_rsd).alias("distinct_count")
    )
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(df.columns)], "column_position int, column_name string"
    )
    return F.broadcast(names).join(estimates, "column_position", "left").select(
        "column_position", "column_name", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")
    )


def value_counts(df: DataFrame, column: str, name: str = "row_count") -> DataFrame:
    """Rows per non-NULL value of ``column``, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc())
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, NULL included when present."""
    return df.select(column).distinct()


def group_total(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` per ``key`` (NULL key its own group); 0 when all are NULL."""
    return df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0)).alias(name))


QUANTILES = (("q25", 0.25), ("median", 0.5), ("q75", 0.75))


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, v) for every non-NULL value of the given numeric columns."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
                    for c in columns
                ]
            )
        )
    ).where(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, columns: list[str], ranges: int = 256) -> DataFrame:
    """(column_name, q25, median, q75), interpolated linearly at rank (n - 1) * p.

    Values are first counted per distinct value (combined map-side, so a value
    repeated in a third of all rows is one row from then on). Approximate
    percentiles of the distinct values then cut each column into up to
    ``ranges`` value ranges; ranks are running counts within a range plus the
    counts of all lower ranges, so no task sorts a whole column. The quantile
    ranks (at most six per column) are looked up with a broadcast range
    condition. Only per-range totals and cut points, bounded by
    ``ranges`` per column, are broadcast.
    """
    counts = checkpointed(_long_values(df, columns).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("m")))
    # approximate cut points can differ between recomputations, so they are
    # materialised once and every later stage reads the same copy
    cuts = checkpointed(counts.groupBy("column_name").agg(
        F.percentile_approx("v", [i / ranges for i in range(1, ranges)], 4 * ranges).alias("cuts")
    ))
    placed = counts.join(F.broadcast(cuts), "column_name").select(
        "column_name", "v", "m", F.size(F.filter("cuts", lambda c: c < F.col("v"))).alias("part")
    )
    part_totals = checkpointed(placed.groupBy("column_name", "part").agg(F.sum("m").alias("part_m")))
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "column_name", "part", F.coalesce(F.sum("part_m").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("column_name", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(F.broadcast(offsets), ["column_name", "part"]).select(
        "column_name",
        "v",
        (F.col("offset") + F.sum("m").over(within) - F.col("m")).alias("lo"),
        (F.col("offset") + F.sum("m").over(within) - 1).alias("hi"),
    )
    sizes = part_totals.groupBy("column_name").agg(F.sum("part_m").alias("n"))
    targets = sizes.select(
        "column_name",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("q"),
                        F.floor((F.col("n") - 1) * F.lit(p)).alias("r_lo"),
                        F.ceil((F.col("n") - 1) * F.lit(p)).alias("r_hi"),
                        ((F.col("n") - 1) * F.lit(p) - F.floor((F.col("n") - 1) * F.lit(p))).alias("frac"),
                    )
                    for name, p in QUANTILES
                ]
            )
        ),
    )
    ends = (
        targets.select(
            F.col("column_name").alias("e_column"),
            F.explode(F.array(F.col("r_lo"), F.col("r_hi"))).alias("e_rank"),
        )
        .distinct()
    )
    hits = ranked.join(
        F.broadcast(ends),
        (ranked["column_name"] == ends["e_column"])
        & (ends["e_rank"] >= ranked["lo"])
        & (ends["e_rank"] <= ranked["hi"]),
    ).select(F.col("e_column").alias("h_column"), F.col("e_rank").alias("h_rank"), F.col("v").alias("h_v"))
    lo_hits = hits.select(F.col("h_column").alias("column_name"), F.col("h_rank").alias("r_lo"), F.col("h_v").alias("v_lo"))
    hi_hits = hits.select(F.col("h_column").alias("column_name"), F.col("h_rank").alias("r_hi"), F.col("h_v").alias("v_hi"))
    looked_up = (
        targets.join(lo_hits, ["column_name", "r_lo"])
        .join(hi_hits, ["column_name", "r_hi"])
        .select(
            "column_name",
            "q",
            (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("value"),
        )
    )
    return looked_up.groupBy("column_name").pivot("q", [q for q, _ in QUANTILES]).agg(F.first("value"))


def approx_quantiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """(column_name, q25, median, q75) from ``percentile_approx``: each is an actual
    value whose rank is within about n / accuracy of the exact one."""
    aggs = [
        F.percentile_approx(F.col(f"`{c}`").cast("double"), [p for _, p in QUANTILES], accuracy).alias(f"p{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        *[F.col(f"p{i}")[j].alias(q) for j, (q, _) in enumerate(QUANTILES)],
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def describe_numeric(df: DataFrame, columns: list[str] | None = None, approx: bool = False) -> DataFrame:
    """Per numeric column: non_null, mean, std (sample), minimum, q25, median, q75, maximum.

    Quartiles interpolate linearly at rank (n - 1) * p (pandas' default); with
    ``approx`` they come from ``percentile_approx`` instead, which needs no
    per-value counts. Everything is NULL for a column with no values, and std
    is NULL below two values.
    """
    columns = columns or numeric_columns(df)
    basic = df.agg(
        *itertools.chain.from_iterable(
            [
                F.count(F.col(f"`{c}`")).alias(f"n{i}"),
                F.avg(F.col(f"`{c}`").cast("double")).alias(f"mean{i}"),
                F.stddev_samp(F.col(f"`{c}`").cast("double")).alias(f"std{i}"),
                F.min(F.col(f"`{c}`")).cast("double").alias(f"min{i}"),
                F.max(F.col(f"`{c}`")).cast("double").alias(f"max{i}"),
            ]
            for i, c in enumerate(columns)
        )
    )
    stats = basic.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("non_null"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"std{i}").alias("std"),
                        F.col(f"min{i}").alias("minimum"),
                        F.col(f"max{i}").alias("maximum"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    quantiles = approx_quantiles(df, columns) if approx else exact_quantiles(df, columns)
    joined = stats.join(quantiles, "column_name", "left")
    return joined.select(
        "column_name", "non_null", "mean", "std", "minimum", "q25", "median", "q75", "maximum"
    )


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair (x, y) of numeric columns, x = y included.

    Each pair uses the rows where both are present. r is NULL with fewer than
    two such rows or when either column is constant over them; r(x, x) is 1.0
    otherwise and r(x, y) = r(y, x) exactly. One aggregation computes all pairs.
    """
    columns = columns or numeric_columns(df)
    pairs = list(itertools.combinations(range(len(columns)), 2))
    aggs = []
    for i, j in pairs:
        x, y = F.col(f"`{columns[i]}`").cast("double"), F.col(f"`{columns[j]}`").cast("double")
        # regr_* take (y, x) and only use rows where both are present
        aggs += [
            F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
            F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
        ]
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.var_pop(v).alias(f"var_{i}"), F.count(v).alias(f"cnt_{i}")]
    sums = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        r = F.when(
            (F.col(f"sxx_{i}_{j}") > 0) & (F.col(f"syy_{i}_{j}") > 0),
            F.col(f"sxy_{i}_{j}") / F.sqrt(F.col(f"sxx_{i}_{j}") * F.col(f"syy_{i}_{j}")),
        )
        # clamp rounding noise into [-1, 1]; greatest/least skip NULLs, so guard them
        r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        entries.append((columns[i], columns[j], r))
        entries.append((columns[j], columns[i], r))
    for i, c in enumerate(columns):
        entries.append((c, c, F.when((F.col(f"cnt_{i}") >= 2) & (F.col(f"var_{i}") > 0), F.lit(1.0))))
    return sums.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.cast("double").alias("r")) for x, y, r in entries]
            )
        )
    )
