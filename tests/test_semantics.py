"""Edge cases of the analytic and refresh semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from spreadscope.operators import pairs, refresh, state
from spreadscope.plans import analytics

from market_rows import make_db

T0 = dt.datetime(2024, 2, 1)


def _market_db(spark, rates, prices, exchanges=None, token="BTC"):
    """One token listed on several venues; ``rates``/``prices`` map market id to a value or None."""
    venues = exchanges or {1: "AAA", 2: "BBB", 3: "CCC"}
    ids = sorted(set(rates) | set(prices))
    return make_db(
        spark,
        exchanges=[(e, f"Venue {c}", c, None) for e, c in venues.items()],
        tokens=[(1, token, "Bitcoin", "coin")],
        markets=[(m, m, 1, f"{token}USDT", 8) for m in ids],
        funding_rates=[
            (m, m, D(r), T0 - dt.timedelta(hours=8), None, True) for m, r in rates.items() if r is not None
        ],
        market_prices=[(m, m, D(p), T0) for m, p in prices.items() if p is not None],
    )


def _ranked(db):
    return pairs.ranked_opportunities(state.market_state(db)).collect()


def test_profitable_pair_scores_exactly(spark):
    db = _market_db(spark, {1: "-0.001", 2: "0.002"}, {1: "100", 2: "100.1"})
    (row,) = _ranked(db)
    assert (row.market1_id, row.market2_id) == (1, 2)
    assert row.funding_spread == D("0.003000")
    assert row.price_spread_pct == D("0.100000")
    assert row.expected_profit_pct == D("0.200000")
    saved = refresh.refresh_rows(db, T0).collect()
    assert len(saved) == 1 and saved[0].arbitrage_id == 1


def test_zero_profit_is_not_saved(spark):
    db = _market_db(spark, {1: "0", 2: "0.001"}, {1: "100", 2: "100.1"})
    (row,) = _ranked(db)
    assert row.expected_profit_pct == D("0.000000")
    assert refresh.refresh_rows(db, T0).count() == 0


def test_profit_rounding_to_zero_is_still_saved(spark):
    db = _market_db(spark, {1: "0", 2: "0.0001"}, {1: "100", 2: "100.0099996"})
    (saved,) = refresh.refresh_rows(db, T0).collect()
    assert saved.expected_profit_pct == D("0.000000")


def test_spread_rounds_half_away_from_zero_exactly(spark):
    db = _market_db(spark, {1: "0", 2: None}, {1: "100", 2: "99.9999995"})
    (row,) = analytics.price_spread_pairs(db).collect()
    assert row.price_spread_pct == D("-0.000001")
    db = _market_db(spark, {}, {1: "100000000", 2: "100000000.49999999"})
    (row,) = analytics.price_spread_pairs(db).collect()
    assert row.price_spread_pct == D("0.000000")


def test_swapping_legs_changes_spread_size(spark):
    up = analytics.price_spread_pairs(_market_db(spark, {}, {1: "100", 2: "101"})).collect()
    down = analytics.price_spread_pairs(_market_db(spark, {}, {1: "101", 2: "100"})).collect()
    assert up[0].price_spread_pct == D("1.000000")
    assert down[0].price_spread_pct == D("-0.990099")


def test_equal_rates_pair_only_by_price(spark):
    db = _market_db(spark, {1: "0.0001", 2: "0.0001"}, {1: "10", 2: "11"})
    assert analytics.price_spread_pairs(db).count() == 1
    assert analytics.funding_spread_pairs(db).count() == 0
    assert len(_ranked(db)) == 0


def test_threshold_is_strict_and_decimal(spark):
    db = _market_db(spark, {1: "0.00003", 2: "0.00008", 3: "0.00009"}, {})
    got = {(r.long_market_id, r.short_market_id) for r in analytics.funding_spread_pairs(db).collect()}
    assert got == {(1, 3)}


def test_missing_price_or_rate_drops_market_from_state(spark):
    db = _market_db(spark, {1: "0.0001", 2: "0.0002", 3: None}, {1: "10", 2: None, 3: "11"})
    assert analytics.funding_spread_pairs(db).count() == 1
    assert analytics.price_spread_pairs(db).count() == 1
    assert state.market_state(db).count() == 1


def test_latest_price_is_by_time_not_load_order(spark):
    db = make_db(
        spark,
        exchanges=[(1, "A", "AAA", None)],
        tokens=[(1, "BTC", "Bitcoin", None)],
        markets=[(1, 1, 1, "BTCUSDT", 8)],
        market_prices=[
            (1, 1, D("10"), T0),
            (2, 1, D("9"), T0 - dt.timedelta(hours=1)),  # loaded late with an older quote
            (3, 1, D("0"), T0 + dt.timedelta(hours=1)),  # not usable
            (4, 1, None, T0 + dt.timedelta(hours=2)),  # not usable
            (5, 1, D("11"), T0),  # same instant, higher id wins
        ],
    )
    (row,) = state.latest_prices(db).collect()
    assert (row.price_id, row.price) == (5, D("11"))


def test_current_rate_ties_and_null_flags(spark):
    db = make_db(
        spark,
        exchanges=[(1, "A", "AAA", None)],
        tokens=[(1, "BTC", "Bitcoin", None)],
        markets=[(1, 1, 1, "BTCUSDT", 8)],
        funding_rates=[
            (1, 1, D("0.1"), T0, None, True),
            (2, 1, D("0.2"), T0, T0 + dt.timedelta(hours=8), True),
            (3, 1, D("0.3"), T0 + dt.timedelta(hours=8), None, None),
        ],
    )
    (row,) = state.current_funding_rates(db).collect()
    assert row.funding_rate_id == 2


def test_repeated_run_time_fails_before_writing(spark):
    db = _market_db(spark, {1: "-0.001", 2: "0.002"}, {1: "100", 2: "100.1"})
    rows = refresh.refresh_rows(db, T0)
    stored = rows.collect()
    again = db.replace(arbitrage_opportunities=spark.createDataFrame(stored, rows.schema))
    with pytest.raises(refresh.RepeatedRun):
        refresh.reject_repeated_run(again, T0)
    later = refresh.refresh_rows(again, T0 + dt.timedelta(hours=8)).collect()
    assert [r.arbitrage_id for r in later] == [2]


def test_ids_follow_profit(spark):
    db = _market_db(spark, {1: "-0.001", 2: "0.002", 3: "0.004"}, {1: "100", 2: "100.1", 3: "100"})
    rows = refresh.refresh_rows(db, T0).orderBy("arbitrage_id").collect()
    profits = [r.expected_profit_pct for r in rows]
    assert profits == sorted(profits, reverse=True) and len(rows) == 3


def test_plans_have_no_cartesian_product_or_python(spark, sf001):
    for job in (analytics.run_ranked_opportunities, analytics.run_price_spread_pairs, analytics.run_opportunity_backtest):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_top_price_is_reduced_before_the_shuffle(spark, sf001):
    plan = analytics.run_latest_prices(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_sql_views_answer_like_the_dataframe_jobs(spark, sf001):
    from spreadscope.sources.tables import folder_tables, register_views

    db = folder_tables(spark, sf001)
    names = register_views(db)
    assert "market" in names and "funding_rates" in names
    sql = """
        SELECT m.market_id, e.code AS exchange, t.symbol AS token
        FROM market m JOIN exchange e ON e.exchange_id = m.exchange_id
        JOIN token t ON t.token_id = m.token_id
    """
    via_sql = {tuple(r) for r in spark.sql(sql).collect()}
    via_jobs = {(r.market_id, r.exchange, r.token) for r in state.market_catalog(db).collect()}
    assert via_sql == via_jobs and via_sql


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_one_pass_report_equals_the_separate_checks(spark, folder_name):
    from market_rows import data_root

    from spreadscope.operators import quality
    from spreadscope.sources.tables import folder_tables

    db = folder_tables(spark, f"{data_root()}/{folder_name}")
    separate = (
        quality.check_not_null(db)
        .unionByName(quality.check_unique(db))
        .unionByName(quality.check_rules(db))
        .unionByName(quality.check_foreign_keys(db))
    )
    one_current = {("funding_rates", "one_current", str(r.market_id)) for r in quality.check_one_current(db).collect()}
    want = {tuple(r) for r in separate.collect()} | one_current
    got = [tuple(r) for r in quality.integrity_report(db).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_load_range_reaches_the_parquet_scan(spark, sf001):
    from pyspark.sql import functions as F

    from spreadscope.operators.ingest import stored_in_range
    from spreadscope.sources.tables import folder_tables

    db = folder_tables(spark, sf001)
    batch = db.price_feed.select(F.col("sent_at").alias("last_update"))
    plan = stored_in_range(db.market_prices, batch, "last_update")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(last_update" in plan and "LessThanOrEqual" in plan


def test_pair_legs_share_one_shuffle(spark, sf001):
    df = analytics.run_ranked_opportunities(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
