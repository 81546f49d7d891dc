"""Hand-sized cases for the column functions and operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harrow.functions import (
    after_last,
    nth_token,
    page_parameter,
    part_from_right,
    percent_of,
    prefix_through,
    recode_yes_no,
    split_after_first,
    split_before_first,
    path_segment_after,
)
from harrow.operators.cleaning import dedup_by_key, duplicate_rows, fill_from_siblings, label_counts
from harrow.operators.panel import group_peak, guarded_percentage, running_total
from harrow.operators.profiling import (
    correlation_matrix,
    describe_numeric,
    duplicate_count,
    null_counts,
)
from harrow.plans import housing


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_case_insensitive_like(spark):
    df = spark.createDataFrame([("United States",), ("STATES x",), ("Statesboro",), ("Nation",)], "location string")
    got = sorted(r[0] for r in df.where(F.col("location").ilike("%states%")).collect())
    assert got == ["STATES x", "Statesboro", "United States"]


def test_ratio_and_guarded_ratio(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (1.0, None)], "n double, d double")
    assert [r[0] for r in df.select(percent_of("n", "d")).collect()] == [25.0, None, None]
    g = spark.createDataFrame([(None, 1.0), (0.0, 1.0), (200.0, 3.0)], "c double, d double")
    assert [r[0] for r in g.select(guarded_percentage(F.col("d"), F.col("c"))).collect()] == [None, 0.0, 1.5]


def test_running_total_with_ties_and_nulls(spark):
    rows = [("x", 0, None), ("x", 1, 1), ("x", 1, 2), ("x", 2, None), ("x", 3, 4)]
    df = spark.createDataFrame(rows, "k string, day int, v long")
    got = running_total(df, ["k"], "day", "v", "total").orderBy("day", "v").select("day", "total").collect()
    assert [(r[0], r[1]) for r in got] == [(0, None), (1, 3), (1, 3), (2, 3), (3, 7)]


def test_continent_peak_is_largest_location_value(spark):
    df = spark.createDataFrame([("A", "x", 10.0), ("A", "y", 30.0)], "continent string, location string, v double")
    assert group_peak(df, ["continent"], "v", "peak").collect()[0]["peak"] == 30.0


def test_donor_fill(spark):
    rows = [(1, "P", None), (2, "P", None), (3, "P", "B"), (4, "P", "A"), (5, "Q", None), (6, None, None), (7, None, "Z")]
    df = spark.createDataFrame(rows, "id long, parcel string, addr string")
    got = {r["id"]: r["addr"] for r in fill_from_siblings(df, "parcel", "id", "addr").collect()}
    assert got == {1: "B", 2: "B", 3: "B", 4: "A", 5: None, 6: None, 7: "Z"}


@pytest.mark.parametrize(
    "address, street, city",
    [
        ("1 A ST, X, Y", "1 A ST", " X, Y"),
        ("1 A ST", None, "1 A ST"),
        ("1 A ST, X   ", "1 A ST", " X   "),
        ("A, B   ", "A", " B  "),
        (None, None, None),
    ],
)
def test_first_comma_split(spark, address, street, city):
    df = spark.createDataFrame([(address,)], "a string")
    r = df.select(split_before_first("a"), split_after_first("a")).first()
    assert (r[0], r[1]) == (street, city)


def test_prefix_keeps_delimiter(spark):
    assert one(spark, prefix_through("v", ","), ["1 A ST, X", "1 A ST", None]) == ["1 A ST,", "", None]


@pytest.mark.parametrize(
    "address, parts",
    [
        ("1 A ST, X, TN", ("1 A ST", " X", " TN")),
        ("X, TN", (None, "X", " TN")),
        ("1 ST. ANN RD, X, TN", (" ANN RD", " X", " TN")),
        ("1 N. ST. ANN RD, X, TN", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_parts_from_right(spark, address, parts):
    df = spark.createDataFrame([(address,)], "a string")
    r = df.select(part_from_right("a", 3), part_from_right("a", 2), part_from_right("a", 1)).first()
    assert tuple(r) == parts


def test_recode(spark):
    got = one(spark, recode_yes_no("v"), ["Y", "y", "N", "No", None, "No ", "Y  "])
    assert got == ["Yes", "Yes", "No", "No", None, "No ", "Yes"]
    again = one(spark, recode_yes_no(recode_yes_no("v")), ["Y", "n", "Yes"])
    assert again == ["Yes", "No", "Yes"]


def test_count_of_column_shows_null_group_with_zero(spark):
    df = spark.createDataFrame([(None,), (None,), ("Y",)], "s string")
    got = {r[0]: r[1] for r in label_counts(df, "s", "n").collect()}
    assert got == {None: 0, "Y": 1}


def test_keyed_dedup_keeps_lowest_id_with_null_key_part(spark):
    df = spark.createDataFrame([(7, "a", None), (3, "a", None), (5, "b", None)], "id long, k1 string, k2 string")
    kept = sorted(r["id"] for r in dedup_by_key(df, ["k1", "k2"], "id").collect())
    assert kept == [3, 5]
    dups = duplicate_rows(df, ["k1", "k2"], "id").collect()
    assert [(r["id"], r["row_num"]) for r in dups] == [(7, 2)]


def test_duplicate_count(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(2, None)] * 2 + [(3, "c")], "x int, y string")
    assert duplicate_count(df).first()[0] == 3


def test_null_counts_count_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "")], "x double, y string")
    got = {r["column_name"]: r["null_count"] for r in null_counts(df).collect()}
    assert got == {"x": 1, "y": 1}


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = describe_numeric(df, ["x"]).first()
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 4.75)
    assert r["non_null"] == 4 and r["minimum"] == 1.0 and r["maximum"] == 10.0


def test_describe_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = describe_numeric(df, ["x"]).first()
    assert r["non_null"] == 0 and r["mean"] is None and r["median"] is None and r["std"] is None


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    got = {(r["x"], r["y"]): r["r"] for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert got == {("x", "x"): None, ("x", "y"): None, ("y", "x"): None, ("y", "y"): 1.0}


def test_label_removal_and_rating_token(spark):
    assert one(spark, after_last("v", ": "), ["a: b: c", "abc", None]) == ["c", "abc", None]
    assert one(spark, nth_token("v", 2), ["Rated 4 out of 5 stars", "Rated", None]) == ["4", None, None]


def test_url_parts(spark):
    urls = [
        "https://reviews.example.com/review/www.a.example?page=3",
        "https://reviews.example.com/review/www.a.example?sort=x&page=12&x=1",
        "https://reviews.example.com/review/www.a.example?page=3.0",
        "https://reviews.example.com/review/www.a.example?page=",
        "https://reviews.example.com/review/www.a.example?page=2&page=5",
        "https://reviews.example.com/review/www.b.example",
    ]
    assert one(spark, page_parameter("v"), urls) == [3, 12, None, None, 2, None]
    assert one(spark, path_segment_after("v", "/review/"), urls[:1] + urls[-1:]) == ["www.a.example", "www.b.example"]


def test_sale_day_drops_time(spark):
    df = spark.createDataFrame([(dt.datetime(2014, 3, 1, 23, 59),)], "t timestamp_ntz")
    assert df.select(F.col("t").cast("date")).first()[0] == dt.date(2014, 3, 1)


def test_exact_quantiles_across_many_value_ranges(spark):
    import numpy as np

    from harrow.operators.profiling import exact_quantiles

    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 400), np.full(300, 17), rng.normal(0, 5, 101)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = exact_quantiles(df, ["x"], ranges=7).first()
    want = np.quantile(values, [0.25, 0.5, 0.75])
    assert [got["q25"], got["median"], got["q75"]] == pytest.approx(list(want), rel=1e-12)


def test_numbering_in_slices_matches_window(spark):
    from pyspark.sql import Window

    from harrow.operators.cleaning import number_within_groups

    rows = [(i, "hot" if i % 3 else None, i % 2) for i in range(1, 400)] + [(1000 + i, "cold", 0) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, k string, j int")
    got = number_within_groups(df, ["k", "j"], "id", width=20)
    w = Window.partitionBy("k", "j").orderBy("id")
    want = df.withColumn("row_num", F.row_number().over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_casts_dates_sorts_and_named_queries(spark):
    from harrow.functions import cast_numeric, standardize_date
    from harrow.operators.ordering import preview, sort_rows
    from harrow.sources.catalog import named_query

    assert one(spark, cast_numeric("v", "bigint", strict=False), ["12", "2.0x", None]) == [12, None, None]
    assert one(spark, cast_numeric(F.col("v").cast("double"), "decimal(18,0)"), ["2.5", "-2.5"]) == [3, -3]
    with pytest.raises(Exception):
        one(spark, cast_numeric("v", "bigint"), ["abc"])
    dates = one(spark, standardize_date("v", ["MMMM d, yyyy", "yyyy-MM-dd"]), ["April 9, 2013", "2014-01-02", "x"])
    assert dates == [dt.date(2013, 4, 9), dt.date(2014, 1, 2), None]
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "a int, b int")
    assert [r["a"] for r in sort_rows(df, [2], [True]).collect()] == [3, 2, 1]
    assert [r["a"] for r in sort_rows(df, ["b"]).collect()] == [1, 2, 3]
    assert [r["a"] for r in preview(df, 2, [2]).collect()] == [1, 2]
    named = named_query(spark, "pop_vs_vac", df, ["x", "y"])
    assert named.columns == ["x", "y"]
    assert spark.sql("SELECT sum(x) FROM pop_vs_vac").first()[0] == 6


def test_bad_counts_fail_without_ansi_mode(spark):
    from harrow.functions import trimmed_bigint

    assert one(spark, trimmed_bigint("v"), [" 1234 ", None, "7"]) == [1234, None, 7]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="cannot cast to bigint"):
            one(spark, trimmed_bigint("v"), ["12", "1.5e3"])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_busy_parcel_is_spread_by_the_full_repeat_key(spark, sf001):
    """Between the fill and the removal of repeats, rows are dealt out by all key columns."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = housing.clean_sales(spark.read.parquet(f"{sf001}/housing_sales.parquet"))
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    keys = ("parcel_id", "property_address", "sale_price", "legal_reference")
    assert any(all(k in line for k in keys) for line in plan.splitlines() if "Exchange hashpartitioning" in line)
