"""Record extraction from stored HTML, on small made-up pages."""

from __future__ import annotations

import pytest

import os

from harrow.functions.html_tree import first, parse, records
from harrow.operators.extract import html_records, review_fields
from harrow.sources.csv import csv_read, csv_write

# made-up review markup for the tests
FULL = (
    '<article><span data-consumer-name-typography="true">  Ann  </span>'
    '<span data-consumer-reviews-count-typography="true"><span>3</span> reviews</span>'
    '<div data-service-review-rating="4"><img src="x.svg" alt="Rated 4 out of 5 stars"></div>'
    '<h2>Good &amp; <b>fast</b></h2>'
    '<p data-service-review-text-typography="true">Line one<br>line two 😀</p>'
    '<p data-service-review-date-of-experience-typography="true"><b>Date of experience:</b> March 03, 2023</p>'
    "</article>"
)
PAGE = (
    "<html><head><script>var t = '<article>x</article>'; if (a < b) {}</script></head><body>"
    "<h2>Page title</h2>" + FULL +
    '<article class="promo"><p>Sponsored<p>Buy now</article>'
    "<article><h2>No name</h2><p data-service-review-date-of-experience-typography>Fecha: 1 mayo 2023"
    "<article><h2>Inner</h2></article></article>"
    "</body></html>"
)


def test_tree_tolerates_unclosed_tags_and_scripts():
    root = parse(PAGE)
    arts = records(root, "article")
    assert len(arts) == 4  # the one inside the script is text, the nested one counts
    assert first(arts[0], tag="h2").text() == "Good & fast"
    assert arts[1].text() == "SponsoredBuy now"
    assert first(arts[2], tag="h2").text() == "No name"
    assert first(arts[0], tag="img", inside_attribute="data-service-review-rating").attrs["alt"].startswith("Rated 4")


def test_records_and_fields(spark):
    pages = spark.createDataFrame(
        [
            (1, "https://reviews.example.com/review/www.a.example?page=7", PAGE),
            (2, "https://reviews.example.com/review/www.a.example?page=x", "<html><p>Too many requests</p></html>"),
        ],
        "page_id long, url string, html string",
    )
    recs = html_records(pages).orderBy("article_position").collect()
    assert [r["article_position"] for r in recs] == [1, 2, 3, 4]
    fields = {r["article_position"]: r for r in review_fields(pages).collect()}
    a = fields[1]
    assert a["name"] == "  Ann  " and a["total_reviews"] == "3 reviews" and a["review_rating"] == "Rated 4 out of 5 stars"
    assert a["review_title"] == "Good & fast" and a["review_text"] == "Line oneline two 😀"
    assert a["review_date_original"] == "March 03, 2023" and a["missing_fields"] == []
    assert a["business"] == "www.a.example" and a["page_number"] == 7
    assert fields[2]["missing_fields"] == ["name", "review_date_original", "review_rating", "review_title", "total_reviews"]
    assert fields[3]["review_date_original"] == "1 mayo 2023Inner"
    assert fields[3]["missing_fields"] == ["name", "review_rating", "total_reviews"]
    assert fields[3]["review_text"] is None


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # made-up text with every character class the writer must protect
    rows = [(1, " lead", "trail ", 'say "hi"', "a,b", "l1\nl2", "😀 é"), (2, None, "", "x", "y", "z", "  ")]
    schema = "id int, a string, b string, c string, d string, e string, f string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "out")
    csv_write(df, path)
    back = sorted(csv_read(spark, path, schema).collect())
    assert back[0] == tuple(rows[0])
    assert back[1] == (2, None, None, "x", "y", "z", "  ")


def test_monthly_ratings_match_plain_python(spark, sf001):
    import datetime as dt
    from collections import defaultdict

    from harrow.plans.reviews import review_fields as fields_query
    from harrow.plans.reviews import review_monthly_ratings

    rows = [r for r in fields_query(spark, sf001).collect() if not r["missing_fields"]]
    groups = defaultdict(list)
    for r in rows:
        try:
            month = dt.datetime.strptime(r["review_date_original"], "%B %d, %Y").date().replace(day=1)
        except (TypeError, ValueError):
            month = None
        parts = (r["review_rating"] or "").split(" ")
        stars = int(parts[1]) if len(parts) > 1 and parts[1].isdigit() else None
        groups[(r["business"], month)].append(stars)
    got = {(r["business"], r["experience_month"]): (r["review_count"], r["mean_rating"])
           for r in review_monthly_ratings(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, stars in groups.items():
        present = [s for s in stars if s is not None]
        assert got[key][0] == len(stars)
        assert got[key][1] == (sum(present) / len(present) if present else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_and_quarantine_partition_the_records(spark, sf001, odd, folder):
    from harrow.plans import reviews

    sf001 = sf001 if folder == "sf0.01" else odd
    keys = lambda df: sorted((r["page_id"], r["article_position"]) for r in df.select("page_id", "article_position").collect())
    exported, quarantined = keys(reviews.review_export(spark, sf001)), keys(reviews.review_quarantine(spark, sf001))
    assert not set(exported) & set(quarantined)
    assert sorted(exported + quarantined) == keys(reviews.review_fields(spark, sf001))
    counts = reviews.review_rating_counts(spark, sf001).groupBy().sum("review_count").first()[0]
    assert counts == len(exported)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_count_equals_article_tags_outside_scripts(spark, sf001, odd, folder):
    import re

    from harrow.plans import reviews

    sf001 = sf001 if folder == "sf0.01" else odd
    pages = spark.read.parquet(f"{sf001}/review_pages.parquet").select("page_id", "html").collect()
    script = re.compile(r"<script\b[^>]*>.*?</script\s*>", re.IGNORECASE | re.DOTALL)
    want = {r["page_id"]: len(re.findall(r"<article\b", script.sub("", r["html"]), re.IGNORECASE)) for r in pages}
    got = {}
    for r in reviews.review_records(spark, sf001).select("page_id").collect():
        got[r["page_id"]] = got.get(r["page_id"], 0) + 1
    assert {k: v for k, v in want.items() if v} == got


def test_workers_hold_few_pages_at_a_time(spark):
    """However many pages a task has, they do not reach the worker by the thousand. The pages are made up for the test."""
    pages = spark.range(3000, numPartitions=1).selectExpr(
        "id AS page_id", "'https://reviews.example/review/a.example?page=1' AS url", "concat('<article><h2>', id, '</h2></article>') AS html"
    )
    for df in (html_records(pages), review_fields(pages)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "InPandas" not in plan and "ArrowEval" not in plan and "BatchEvalPython" in plan
        assert df.count() == 3000
