"""Market, review and model monitoring reports against plain computations."""

from __future__ import annotations

import hashlib
import re
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from harrow.plans import housing, housing_market, reviews, yield_models

SALES = "unique_id long, parcel_id string, sale_date date, sale_price long"


def test_price_index_of_linked_quarters(spark):
    rows = [
        (1, "a", date(2020, 1, 5), 100), (2, "a", date(2020, 4, 5), 110), (3, "b", date(2020, 5, 1), 200), (4, "b", date(2020, 8, 1), 240),
        (5, "c", date(2021, 1, 1), 7), (6, "c", date(2021, 5, 1), 9), (7, "d", date(2020, 2, 2), None), (8, "d", date(2021, 2, 2), 0),
    ]
    got = [tuple(r) for r in housing_market.price_index(spark.createDataFrame(rows, SALES)).orderBy("quarter_start").collect()]
    assert [r[0].isoformat() for r in got] == ["2020-01-01", "2020-04-01", "2020-07-01", "2021-01-01", "2021-04-01"]
    assert [r[1:3] for r in got] == [(1, 1), (2, 2), (1, 1), (1, 1), (1, 1)]
    assert [r[3] for r in got] == [pytest.approx(100), pytest.approx(110), pytest.approx(132), None, None]
    assert housing_market.price_index(spark.createDataFrame([], SALES)).count() == 0


def test_price_index_matches_least_squares_over_all_pairs(spark, sf001):
    sales = housing.clean_sales(spark.read.parquet(f"{sf001}/housing_sales.parquet")).where("sale_price > 0")
    parcels, counts = defaultdict(list), defaultdict(int)
    for r in sales.select("parcel_id", "sale_date", "unique_id", "sale_price").collect():
        quarter = 4 * r.sale_date.year + (r.sale_date.month - 1) // 3
        parcels[r.parcel_id].append((r.sale_date, r.unique_id, quarter, r.sale_price))
        counts[quarter] += 1
    pairs = [(a[2], b[2], np.log(b[3] / a[3])) for held in parcels.values() for a, b in zip(sorted(held), sorted(held)[1:])]
    places = {q: i for i, q in enumerate(sorted(counts))}
    x = np.zeros((len(pairs), len(places)))
    for i, (a, b, _) in enumerate(pairs):
        x[i, places[b]] += 1
        x[i, places[a]] -= 1
    effects = np.concatenate([[0], np.linalg.lstsq(x[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0]])
    got = housing_market.housing_price_index(spark, sf001).orderBy("quarter_start").collect()
    assert [r.sale_count for r in got] == [counts[q] for q in places]
    assert [r.pair_count for r in got] == [sum(a != b and q in (a, b) for a, b, _ in pairs) for q in places]
    assert np.allclose([r.price_index for r in got], 100 * np.exp(effects), rtol=1e-9)


def test_assessment_ratios_match_a_plain_computation(spark, sf001):
    groups = defaultdict(list)
    for r in housing.clean_sales(spark.read.parquet(f"{sf001}/housing_sales.parquet")).collect():
        if (r.sale_price or 0) > 0 and (r.total_value or 0) > 0:
            groups[r.tax_district, r.sale_date.year].append((r.total_value, r.sale_price))
    got = {(r.tax_district, r.sale_year): r for r in housing_market.housing_assessment_ratios(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, held in groups.items():
        ratios = [v / p for v, p in held]
        middle = statistics.median(ratios)
        want = [
            len(held), middle, 100 * np.mean(np.abs(np.array(ratios) - middle)) / middle,
            np.mean(ratios) / (sum(v for v, _ in held) / sum(p for _, p in held)),
        ]
        assert list(got[key][2:]) == pytest.approx(want, rel=1e-9)


def test_term_ratings_match_a_plain_count(spark, sf001):
    found, totals = defaultdict(list), defaultdict(list)
    for r in reviews.merged_reviews(reviews.sightings(spark.read.parquet(f"{sf001}/review_pages.parquet"))).collect():
        word = (r.review_rating.split(" ") + ["", ""])[1]
        if re.fullmatch(r"[+-]?\d+", word):
            totals[r.business].append(int(word))
            terms = {t.lower() for part in (r.review_title, r.review_text) for t in re.findall(r"[^\W\d_]+", part or "")}
            for t in terms:
                found[r.business, t].append(int(word))
    rows = reviews.review_term_ratings(spark, sf001).collect()
    # Python's word characters leave out combining marks, so only terms without any are compared.
    got = {(r.business, r.term): r for r in rows if r.term.isalpha()}
    assert len(got) == len([k for k in rows if k.term.isalpha()]) and len(set(got) & set(found)) > 0.99 * len(found)
    for key in set(got) & set(found):
        stars, every = found[key], totals[key[0]]
        rest = len(every) - len(stars)
        assert got[key].review_count == len(stars) and got[key].avg_rating == pytest.approx(np.mean(stars))
        other = got[key].other_avg_rating
        assert other == pytest.approx((sum(every) - sum(stars)) / rest) if rest else other is None


def test_terms_of_a_review(spark):
    # made-up reviews
    rows = [("b", "Great crew!", "crew's late \U0001F600 4ever e\u0301t\u00e9", "Rated 5 out of 5 stars"), ("b", "GREAT", None, "Rated 2 out of 5 stars"), ("b", "lost", None, "no stars")]
    got = reviews.term_ratings(spark.createDataFrame(rows, "business string, review_title string, review_text string, review_rating string"))
    found = {r.term: tuple(r[2:]) for r in got.collect()}
    assert set(found) == {"great", "crew", "s", "late", "ever", "e\u0301t\u00e9"}
    assert found["great"] == (2, 3.5, None) and found["crew"] == (1, 5.0, 2.0)


def encoded_sides(train, test):
    """Features and labels of both sides, encoded from the training rows with pandas."""
    numeric = ["crop_year", "rainfall_mm", "pesticides_tonnes", "avg_temp"]

    def encoded(part):
        scaled = (part[numeric] - train[numeric].mean()) / train[numeric].std(ddof=0).replace(0, 1)
        levels = [(part[c] == v).astype(float) for c in ("area", "item") for v in sorted(train[c].unique())[1:]]
        return np.column_stack([scaled, *levels])

    return encoded(train), train.yield_hg_ha.to_numpy(float), encoded(test), test.yield_hg_ha.to_numpy(float)


def test_leaderboard_is_ranked(spark, sf001):
    rows = yield_models.yield_model_leaderboard(spark, sf001).collect()
    assert {r.model for r in rows} == set(yield_models.MODELS)
    assert [r.r2 for r in rows] == sorted((r.r2 for r in rows), reverse=True)
