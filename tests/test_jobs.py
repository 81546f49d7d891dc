"""Whole jobs, and the order of the results that have one."""

from __future__ import annotations

import csv
import glob

import pytest

from harrow.plans import covid, covid_reports, crop, housing, reviews, yield_models
from harrow.sources.csv import csv_read, csv_write
from harrow.streaming import covid_streams

#: The leading sort columns of each ordered result; "-" marks falling order.
ORDERED = [
    (covid.rolling_vaccinations, ["location", "report_date"]),
    (covid.location_vaccination_total, ["location", "report_date"]),
    (covid.population_vs_vaccination, ["location", "report_date"]),
    (covid.covid_deaths_listing, ["location", "report_date"]),
    (covid.covid_vaccinations_listing, ["location", "report_date"]),
    (covid.covid_daily_overview, ["location", "report_date"]),
    (covid.death_percentage_states, ["location", "report_date"]),
    (covid.highest_infection_rate, ["-percent_population_infected"]),
    (covid.death_count_by_location, ["-total_death_count"]),
    (covid.death_count_by_continent, ["-total_death_count"]),
    (covid.global_daily_numbers, ["report_date"]),
    (covid_streams.global_daily_numbers_stream, ["report_date"]),
    (covid_reports.death_rate_by_region, ["-percent_died"]),
    (crop.crop_item_counts, ["-row_count"]),
    (crop.crop_area_counts, ["-row_count"]),
    (housing.missing_property_address, ["parcel_id"]),
    (housing.sold_as_vacant_counts, ["sold_as_vacant_count"]),
]


@pytest.mark.parametrize("query, keys", ORDERED, ids=lambda x: getattr(x, "__name__", None))
def test_rows_come_in_order(spark, odd, query, keys):
    found = [[r[k.lstrip("-")] for k in keys] for r in query(spark, odd).collect()]
    expected = found
    for i in reversed(range(len(keys))):  # a stable sort for each key, the last one first
        # NULL is lowest; strings go by their bytes.
        place = lambda row: (row[i] is not None, row[i].encode() if isinstance(row[i], str) else row[i]) if row[i] is not None else (False,)
        expected = sorted(expected, key=place, reverse=keys[i].startswith("-"))
    assert found == expected


def test_preview_rows_are_sales(spark, sf001):
    rows = housing.housing_preview(spark, sf001).collect()
    assert len(rows) == 1000 and len({r.unique_id for r in rows}) == 1000


def test_scoring_job_answers_every_request(spark, sf001):
    asked = {r.request_id: r for r in spark.read.parquet(f"{sf001}/yield_requests.parquet").collect()}
    found = {r.request_id: r.predicted_yield for r in yield_models.yield_scoring(spark, sf001).collect()}
    crop_rows = spark.read.parquet(f"{sf001}/crop_yield.parquet")
    known = {c: {r[0] for r in yield_models.split_rows(crop_rows).where("NOT is_test").select(c).distinct().collect()} for c in ("area", "item")}
    assert set(found) == set(asked)
    for key, r in asked.items():
        usable = r.area in known["area"] and r.item in known["item"] and r.rainfall_mm is not None
        assert (found[key] is not None) == usable


def test_exported_reviews_read_back(spark, sf001):
    back = reviews.review_csv_round_trip(spark, sf001)
    blank = lambda row: tuple(None if v == "" else v for v in row)
    assert sorted(map(repr, map(blank, back.collect()))) == sorted(map(repr, map(blank, reviews.review_export(spark, sf001).collect())))


def test_csv_quotes_what_needs_it(spark, scratch_dir):
    rows = [(1, None, "x"), (2, "", "a,b"), (3, " edge", 'q"q'), (4, "two\nlines", "tab\t"), (5, "plain text", "back\\slash")]
    df = spark.createDataFrame(rows, "Id int, `First Text` string, other string").repartition(3)
    csv_write(df, f"{scratch_dir}/out")
    lines = []
    for path in glob.glob(f"{scratch_dir}/out/part*"):
        text = open(path, newline="", encoding="utf-8").read()
        assert text.startswith("Id,First Text,other\n")
        lines.append(text)
        assert all(len(r) == 3 for r in csv.reader(text.splitlines(keepends=True)))
    whole = "".join(lines)
    for line in ("1,,x\n", '2,"","a,b"\n', '3," edge","q""q"\n', '4,"two\nlines","tab\t"\n', "5,plain text,back\\slash\n"):
        assert line in whole
    back = csv_read(spark, f"{scratch_dir}/out", df.schema).collect()
    assert sorted(map(tuple, back)) == [(i, a or None, b) for i, a, b in rows]
    csv_write(df.where("false"), f"{scratch_dir}/none")
    assert csv_read(spark, f"{scratch_dir}/none", df.schema).count() == 0
    assert csv_read(spark, f"{scratch_dir}/none").columns == df.columns
