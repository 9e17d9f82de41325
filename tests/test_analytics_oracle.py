"""Each analytic query equals its DuckDB statement on whole tables (as multisets)."""

from __future__ import annotations

import pytest

from spreadscope.plans import analytics, checks, events
from spreadscope.plans.duckdb_sql import oracle_queries

from market_rows import data_root, duckdb_rows, rows_of

JOBS = {
    "market_catalog": analytics.run_market_catalog,
    "current_funding_rates": analytics.run_current_funding_rates,
    "latest_prices": analytics.run_latest_prices,
    "funding_rates_as_of": analytics.run_funding_rates_as_of,
    "latest_prices_as_of": analytics.run_latest_prices_as_of,
    "events_market_state": events.run_events_market_state,
    "events_ranked_opportunities": events.run_events_ranked_opportunities,
    "check_unique": checks.run_check_unique,
    "check_rules": checks.run_check_rules,
    "rate_feed_quarantine": checks.run_rate_feed_quarantine,
    "opportunity_audit": checks.run_opportunity_audit,
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_oracle(spark, name, folder_name):
    folder = f"{data_root()}/{folder_name}"
    sql = oracle_queries()[name]
    got = rows_of(JOBS[name](spark, folder))
    want = duckdb_rows(folder, sql)
    assert sum(want.values()) > 0
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
