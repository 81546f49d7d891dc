"""Laws the queries must keep, on the regular tables and the odd copy."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harrow.functions import part_from_right, prefix_through, recode_yes_no, split_after_first, split_before_first
from harrow.plans import covid, housing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_cleanup_is_idempotent(spark, tables):
    once = housing.clean_sales(spark.read.parquet(f"{tables}/housing_sales.parquet"))
    twice = housing.clean_sales(once)
    assert once.columns == twice.columns
    assert _rows(once) == _rows(twice)


def test_fill_keeps_rows_and_present_addresses(spark, tables):
    raw = spark.read.parquet(f"{tables}/housing_sales.parquet")
    filled = housing.fill_addresses(raw)
    assert filled.count() == raw.count()
    joined = raw.alias("r").join(filled.alias("f"), "unique_id")
    changed = joined.where(F.col("r.property_address").isNotNull() & ~F.col("r.property_address").eqNullSafe(F.col("f.property_address")))
    assert changed.count() == 0
    assert _rows(housing.fill_addresses(filled)) == _rows(filled)


def test_kept_plus_surplus_copies_is_the_input(spark, tables):
    raw = spark.read.parquet(f"{tables}/housing_sales.parquet")
    kept = {r[0] for r in housing.housing_dedup(spark, tables).select("unique_id").collect()}
    surplus = {r[0] for r in housing.housing_duplicate_rows(spark, tables).select("unique_id").collect()}
    assert not kept & surplus
    assert kept | surplus == {r[0] for r in raw.select("unique_id").collect()}


def test_last_running_total_is_the_location_total(spark, tables):
    rolling = covid.rolling_vaccinations(spark, tables)
    last = rolling.groupBy("location").agg(F.max_by("rolling_people_vaccinated", "report_date").alias("last"))
    totals = covid.location_vaccination_total(spark, tables).groupBy("location").agg(
        F.first("total_people_vaccinated").alias("total")
    )
    mismatch = last.join(totals, "location").where(~F.col("last").eqNullSafe(F.col("total")))
    assert mismatch.count() == 0


def test_query_table_and_view_agree(spark, tables):
    plain = covid.vaccination_coverage(spark, tables).drop("percent_vaccinated")
    view = covid.vaccination_coverage_view(spark, tables)
    assert _rows(plain) == _rows(view)
    stored = covid.vaccination_coverage_table(spark, tables).select(
        "location", F.col("report_date").cast("date"), F.col("rolling_people_vaccinated").cast("bigint")
    )
    assert _rows(stored) == _rows(plain.select("location", "report_date", "rolling_people_vaccinated"))


def test_results_do_not_depend_on_partitioning(spark, tables):
    d = spark.read.parquet(f"{tables}/covid_deaths.parquet")
    v = spark.read.parquet(f"{tables}/covid_vaccinations.parquet")
    assert _rows(covid.coverage(d, v)) == _rows(covid.coverage(d.repartition(7), v.repartition(3, "report_date")))
    s = spark.read.parquet(f"{tables}/housing_sales.parquet")
    assert _rows(housing.clean_sales(s)) == _rows(housing.clean_sales(s.repartition(5)))


# plain-Python statements of the string rules
def py_before(a):
    return None if a is None or "," not in a else a[: a.index(",")]


def py_after(a):
    if a is None:
        return None
    if "," not in a:
        return a
    i = a.index(",")
    return a[i + 1 : i + 1 + len(a.rstrip(" "))]


def py_prefix(a):
    return None if a is None else (a[: a.index(",") + 1] if "," in a else "")


def py_part(a, n):
    if a is None:
        return None
    parts = a.replace(",", ".").split(".")
    if len(parts) > 4 or n > len(parts):
        return None
    return parts[-n] or None


def py_recode(a):
    if a is None:
        return None
    key = a.rstrip(" ").upper()
    return "Yes" if key == "Y" else "No" if key == "N" else a


ADDRESS = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab1 ,.Yyné")), max_size=14))


@settings(max_examples=8, deadline=None)
@given(st.lists(ADDRESS, min_size=1, max_size=60))
def test_string_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = df.select(
        split_before_first("a"), split_after_first("a"), prefix_through("a"),
        part_from_right("a", 1), part_from_right("a", 2), part_from_right("a", 3), recode_yes_no("a"),
    ).collect()
    for v, r in zip(values, got):
        want = (py_before(v), py_after(v), py_prefix(v), py_part(v, 1), py_part(v, 2), py_part(v, 3), py_recode(v))
        assert tuple(r) == want, v


def test_profile_report_sections_equal_their_queries(spark, tables):
    from harrow.plans import crop

    report = {
        (r["report_section"], r["column_name"], r["other_column"]): r["stat_value"]
        for r in crop.crop_profile_report(spark, tables).collect()
    }
    expected = {}
    for r in crop.crop_null_counts(spark, tables).collect():
        expected[("null_count", r["column_name"], None)] = r["null_count"]
    for r in crop.crop_column_profile(spark, tables).collect():
        expected[("non_null_count", r["column_name"], None)] = r["non_null_count"]
    expected[("duplicate_rows", None, None)] = crop.crop_duplicate_count(spark, tables).first()[0]
    shape = crop.crop_table_shape(spark, tables).first()
    expected[("rows", None, None)] = shape["row_count"]
    expected[("columns", None, None)] = shape["column_count"]
    for r in crop.crop_describe(spark, tables).collect():
        for stat in ["non_null", "mean", "std", "minimum", "q25", "median", "q75", "maximum"]:
            expected[(stat, r["column_name"], None)] = r[stat]
    for r in crop.crop_correlation(spark, tables).collect():
        expected[("corr", r["x"], r["y"])] = r["r"]
    for r in crop.crop_distinct_counts(spark, tables).collect():
        expected[("distinct", r["column_name"], None)] = r["distinct_count"]
    assert set(report) == set(expected)
    for key, want in expected.items():
        got = report[key]
        assert (got is None and want is None) or got == pytest.approx(float(want), rel=1e-12), key


def test_approximate_describe_within_its_allowance(spark, tables):
    import numpy as np

    from harrow.plans import crop

    approx = {r["column_name"]: r for r in crop.crop_describe_approx(spark, tables).collect()}
    exact = {r["column_name"]: r for r in crop.crop_describe(spark, tables).collect()}
    d = crop.crop_dedup_rows(spark, tables)
    for column, e in exact.items():
        a = approx[column]
        assert (a["non_null"], a["minimum"], a["maximum"]) == (e["non_null"], e["minimum"], e["maximum"])
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-9) and a["std"] == pytest.approx(e["std"], rel=1e-9)
        values = np.sort(np.array([r[0] for r in d.select(column).collect() if r[0] is not None], dtype=float))
        n = len(values)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            ranks = np.nonzero(values == a[name])[0]
            assert len(ranks) and np.min(np.abs(ranks - (n - 1) * p)) <= 0.01 * n, (column, name)


def test_approximate_distinct_counts_within_five_percent(spark, tables):
    from harrow.operators.profiling import distinct_counts

    raw = spark.read.parquet(f"{tables}/housing_sales.parquet")
    exact = {r["column_name"]: r["distinct_count"] for r in distinct_counts(raw).collect()}
    approx = {r["column_name"]: r for r in housing.housing_distinct_counts_approx(spark, tables).collect()}
    assert [approx[c]["column_position"] for c in raw.columns] == list(range(len(raw.columns)))
    for column, count in exact.items():
        assert abs(approx[column]["distinct_estimate"] - count) <= 0.05 * count, column
