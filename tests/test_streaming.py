"""Streaming and incremental jobs: several micro-batches, late rows and restarts
give the batch result.

The feeds are cut into several files by publication time, so each file is one
micro-batch and reports published late land in later batches.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harrow.plans import covid, housing
from harrow.streaming import covid_streams
from harrow.streaming.covid_streams import run_coverage_stream, run_daily_numbers_stream
from harrow.streaming.housing_incremental import run_housing_stream
from harrow.streaming.common import KeyedTable
from harrow.streaming.reviews_stream import run_review_stream, run_review_upsert
from harrow.operators.versions import latest_versions
from harrow.streaming.upsert import run_upsert_stream
from harrow.plans.reviews import REVIEW_KEY, merged_reviews, review_fields, sightings
from tests.compare import run_reference
from harrow.plans.reference_sql import reference_sql


def _split_table(src: str, dest_folder: str, order: str, parts: int) -> list[str]:
    """Writes ``src`` as ``parts`` files ordered by ``order``; returns their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    os.makedirs(dest_folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest_folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _hide(paths: list[str]) -> list[str]:
    hidden = []
    for p in paths:
        os.rename(p, p.replace("/part-", "/_held-"))
        hidden.append(p)
    return hidden


def _show(paths: list[str]) -> None:
    for p in paths:
        os.rename(p.replace("/part-", "/_held-"), p)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def split_dir(sf001, scratch_dir):
    data = f"{scratch_dir}/data"
    parts = {
        "covid_deaths": _split_table(f"{sf001}/covid_deaths.parquet", f"{data}/covid_deaths.parquet", "reported_at", 4),
        "covid_vaccinations": _split_table(
            f"{sf001}/covid_vaccinations.parquet", f"{data}/covid_vaccinations.parquet", "reported_at", 4
        ),
        "housing_sales": _split_table(f"{sf001}/housing_sales.parquet", f"{data}/housing_sales.parquet", "unique_id", 4),
        "review_pages": _split_table(f"{sf001}/review_pages.parquet", f"{data}/review_pages.parquet", "fetched_at", 3),
    }
    return data, parts


def test_coverage_stream_with_restart_matches_batch(spark, split_dir, scratch_dir):
    data, parts = split_dir
    held = _hide(parts["covid_deaths"][2:] + parts["covid_vaccinations"][2:])
    root = f"{scratch_dir}/coverage"
    first = run_coverage_stream(spark, data, root, max_files_per_trigger=1)
    assert first.count() > 0
    _show(held)  # the job stops; later reports arrive; it restarts from its progress
    streamed = run_coverage_stream(spark, data, root, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(covid.vaccination_coverage(spark, data))


def test_daily_numbers_stream_with_restart_matches_batch(spark, split_dir, scratch_dir):
    data, parts = split_dir
    held = _hide(parts["covid_deaths"][1:])
    root = f"{scratch_dir}/daily"
    run_daily_numbers_stream(spark, data, root, max_files_per_trigger=1)
    _show(held)
    streamed = run_daily_numbers_stream(spark, data, root, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(covid.global_daily_numbers(spark, data))


def test_upsert_in_batches_matches_latest_versions(spark, split_dir, scratch_dir):
    data, parts = split_dir
    held = _hide(parts["covid_deaths"][3:])
    root = f"{scratch_dir}/upsert"
    keys = ["location", "report_date"]
    run_upsert_stream(spark, data, "covid_deaths", keys, "reported_at", root, max_files_per_trigger=1)
    _show(held)
    current = run_upsert_stream(spark, data, "covid_deaths", keys, "reported_at", root, max_files_per_trigger=1)
    names, want = run_reference(reference_sql("covid_deaths_upsert"), data)
    assert current.columns == names
    assert _rows(current) == sorted((tuple(r) for r in want), key=repr)


def test_latest_versions_is_idempotent(spark, sf001):
    deaths = spark.read.parquet(f"{sf001}/covid_deaths.parquet")
    once = latest_versions(deaths, ["location", "report_date"], "reported_at")
    twice = latest_versions(once.unionByName(deaths), ["location", "report_date"], "reported_at")
    assert _rows(once) == _rows(twice)


def test_housing_incremental_with_restart_matches_cleanup(spark, split_dir, scratch_dir):
    data, parts = split_dir
    held = _hide(parts["housing_sales"][2:])
    root = f"{scratch_dir}/housing"
    run_housing_stream(spark, data, root, max_files_per_trigger=1)
    _show(held)
    streamed = run_housing_stream(spark, data, root, max_files_per_trigger=1)
    expected = housing.clean_sales(spark.read.parquet(f"{data}/housing_sales.parquet"))
    assert _rows(streamed) == _rows(expected)


def test_review_stream_with_restart_has_every_row_once(spark, split_dir, scratch_dir):
    data, parts = split_dir
    held = _hide(parts["review_pages"][1:])
    root = f"{scratch_dir}/reviews"
    run_review_stream(spark, data, root, max_files_per_trigger=1)
    _show(held)
    streamed = run_review_stream(spark, data, root, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(review_fields(spark, data))


def test_repeated_batch_changes_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    table = KeyedTable(spark, f"{scratch_dir}/table", rows.schema, ["k"])
    assert table.read().count() == 0
    table.upsert(0, rows)
    change = rows.where("k = 'a' OR k IS NULL").select("k", (F.col("v") * 10).alias("v"), F.col("k").isNull().alias("removed"))
    for _ in range(2):  # the second time stands for a restart after the batch was written
        table.upsert(1, change)
    read = lambda **given: sorted((tuple(r) for r in table.read(**given).collect()), key=repr)
    assert read() == [("a", 10), ("b", 2)]
    assert read(before=1) == [("a", 1), ("b", 2), (None, 3)]
    assert read(before=1, only=change.select("k")) == [("a", 1), (None, 3)]


def test_sales_that_stay_as_they_were_are_not_written_again(spark, split_dir, scratch_dir):
    data, parts = split_dir
    run_housing_stream(spark, data, f"{scratch_dir}/housing", max_files_per_trigger=1)
    written = spark.read.parquet(f"{scratch_dir}/housing/clean")
    busy = written.where("parcel_id = '105 11 0A 900.00'").groupBy("batch_id").count().collect()
    assert len(busy) == 4 and max(r["count"] for r in busy) < 0.6 * sum(r["count"] for r in busy)


def test_reviews_merge_the_same_in_any_batches(spark, split_dir, scratch_dir):
    data, parts = split_dir
    pages = spark.read.parquet(f"{data}/review_pages.parquet")
    at_once = merged_reviews(sightings(pages))
    held = _hide(parts["review_pages"][1:])
    root = f"{scratch_dir}/merged"
    run_review_upsert(spark, data, root, max_files_per_trigger=1)
    _show(held)
    # the first pages arrive a second time, in a file of their own
    pq.write_table(pq.read_table(parts["review_pages"][0]), f"{data}/review_pages.parquet/part-999.parquet")
    streamed = run_review_upsert(spark, data, root, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(at_once)


def test_merged_reviews_match_a_plain_merge(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/review_pages.parquet")
    fetched = {r.page_id: r.fetched_at for r in pages.select("page_id", "fetched_at").collect()}
    groups = defaultdict(list)
    for r in review_fields(spark, sf001).where("size(missing_fields) = 0").collect():
        groups[tuple(r[c] for c in REVIEW_KEY)].append(r)
    got = merged_reviews(sightings(pages)).collect()
    assert len(got) == len(groups) and sum(r.sightings for r in got) == sum(map(len, groups.values()))
    assert any(r.sightings > 1 for r in got)
    for r in got:
        seen = groups[tuple(r[c] for c in REVIEW_KEY)]
        last = max(seen, key=lambda s: (fetched[s.page_id], s.page_id, -s.article_position))
        assert (r.page_id, r.article_position, r.total_reviews) == (last.page_id, last.article_position, last.total_reviews)
        times = [fetched[s.page_id] for s in seen]
        assert (r.first_seen, r.last_seen, r.sightings) == (min(times), max(times), len(seen))


def test_view_reflects_rows_added_after_it_was_created(spark, split_dir):
    data, parts = split_dir
    held = _hide(parts["covid_vaccinations"][2:])
    before = covid.vaccination_coverage_view(spark, data).count()
    _show(held)
    after = spark.table("percent_population_vaccinated_view").count()
    assert after > before
    assert after == covid.vaccination_coverage(spark, data).count()


def test_rewritten_table_and_sibling_folder_are_not_counted_twice(spark, sf001, scratch_dir):
    source = spark.read.parquet(f"{sf001}/covid_deaths.parquet").limit(2000)
    source.write.parquet(f"{scratch_dir}/covid_deaths.parquet")
    source.write.parquet(f"{scratch_dir}/covid_deaths.parquet_old")
    want = sorted(map(tuple, covid.global_daily_numbers(spark, scratch_dir).collect()))
    first = covid_streams.global_daily_numbers_stream(spark, scratch_dir).collect()
    source.repartition(3).write.mode("overwrite").parquet(f"{scratch_dir}/covid_deaths.parquet")
    second = covid_streams.global_daily_numbers_stream(spark, scratch_dir).collect()
    assert sorted(map(tuple, first)) == want
    assert sorted(map(tuple, second)) == want
