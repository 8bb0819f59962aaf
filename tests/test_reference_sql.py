"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tickframe.plans import jobs, refresh
from tickframe.plans.sql import reference_sql
from tickframe.streaming import ingest as stream_ingest
from tickframe.streaming import latest

from compare import assert_same_rows

QUERIES = {
    name: getattr(jobs, name, None) or getattr(refresh, name, None)
    or getattr(stream_ingest, name, None) or getattr(latest, name, None)
    for name in reference_sql()
}
ORDERED = {"screener", "price_history", "indicator_history", "stock_detail", "sector_returns",
           "ticker_list", "sector_list", "capped_universe", "rank_screener", "sectors_by_period"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    assert QUERIES[name] is not None, name
    df = QUERIES[name](spark, sf001)
    assert_same_rows(df, sf001, reference_sql()[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = QUERIES[name](spark, odd)
    assert_same_rows(df, odd, reference_sql()[name], ordered=name in ORDERED)
