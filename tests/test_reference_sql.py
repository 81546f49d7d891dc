"""Every query with reference SQL returns the same rows as that SQL in DuckDB,
on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from harrow.plans import covid, covid_current, covid_reports, crop, housing, quality, reviews, yield_models
from harrow.plans.reference_sql import queries_with_reference_sql, reference_sql
from harrow.streaming import covid_streams, housing_incremental, upsert
from tests.compare import assert_same_rows

MODULES = [
    covid, covid_current, covid_reports, crop, housing, quality, reviews, yield_models, covid_streams, housing_incremental, upsert,
]


def query_function(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


BATCH = queries_with_reference_sql()


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sf001(spark, sf001, name):
    assert_same_rows(query_function(name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_odd(spark, odd, name):
    assert_same_rows(query_function(name)(spark, odd), reference_sql(name), odd)
