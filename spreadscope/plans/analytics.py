"""Jobs over the stored tables of one folder: the analytic queries.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadscope.operators import funding, history_state, pairs, state
from spreadscope.session import configure, scratch_dir
from spreadscope.sources.tables import Tables, folder_tables


def open_folder(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return folder_tables(spark, folder)


def run_market_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return state.market_catalog(open_folder(spark, folder))


def run_current_funding_rates(spark: SparkSession, folder: str) -> DataFrame:
    return state.current_funding_rates(open_folder(spark, folder))


def run_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    return state.latest_prices(open_folder(spark, folder))


def run_market_state(spark: SparkSession, folder: str) -> DataFrame:
    return state.market_state(open_folder(spark, folder))


def funding_spread_pairs(db: Tables) -> DataFrame:
    rates = state.current_rate_rows(db).join(state.listed_markets(db), "market_id")
    return pairs.order_funding_pairs(pairs.funding_spread_pairs(rates))


def price_spread_pairs(db: Tables) -> DataFrame:
    prices = state.latest_price_rows(db).join(state.listed_markets(db), "market_id")
    return pairs.order_price_pairs(pairs.price_spread_pairs(prices))


def ranked_opportunities(db: Tables) -> DataFrame:
    return pairs.ranked_opportunities(state.market_state(db))


def run_funding_spread_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return funding_spread_pairs(open_folder(spark, folder))


def run_price_spread_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return price_spread_pairs(open_folder(spark, folder))


def run_ranked_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_opportunities(open_folder(spark, folder))


# Instant at which the point-in-time views are taken, and the replayed
# refresh schedule (every funding period of 8 hours).
AS_OF = dt.datetime(2026, 5, 20, 12, 0, tzinfo=dt.timezone.utc)
BACKTEST_START = dt.datetime(2026, 5, 2, 0, 0, tzinfo=dt.timezone.utc)
BACKTEST_END = dt.datetime(2026, 5, 29, 0, 0, tzinfo=dt.timezone.utc)
FUNDING_START = dt.datetime(2026, 5, 1, 0, 0, tzinfo=dt.timezone.utc)
BACKTEST_STEP = dt.timedelta(hours=8)


def funding_pairs_as_of(db: Tables, ts: dt.datetime = AS_OF) -> DataFrame:
    rates = history_state.funding_rates_as_of(db, ts)
    return pairs.order_funding_pairs(pairs.funding_spread_pairs(rates))


def price_pairs_as_of(db: Tables, ts: dt.datetime = AS_OF) -> DataFrame:
    prices = history_state.latest_prices_as_of(db, ts)
    return pairs.order_price_pairs(pairs.price_spread_pairs(prices))


def opportunities_as_of(db: Tables, ts: dt.datetime = AS_OF) -> DataFrame:
    return pairs.ranked_opportunities(history_state.market_state_as_of(db, ts))


def opportunity_backtest(
    db: Tables,
    start: dt.datetime = BACKTEST_START,
    end: dt.datetime = BACKTEST_END,
    step: dt.timedelta = BACKTEST_STEP,
) -> DataFrame:
    """The profitable pairs of every replayed refresh run, as the refresh stores them.

    All runs are evaluated in one job: state per (run, market) comes from
    one pass over rates and prices, and pairs join on (run, token).
    """
    grid = history_state.RunGrid(start, end, step)
    state_by_run = history_state.state_over_runs(db, grid)
    scored = pairs.scored_pairs(state_by_run, by=[history_state.RUN])
    return scored.where(F.col("_profitable")).select(
        pairs.stored_opportunity_columns(grid.run_time(F.col(history_state.RUN)))
    ).select(
        "calculated_at", "market1_id", "market2_id", "funding_rate1", "funding_rate2",
        "price1", "price2", "funding_spread", "price_spread_pct", "expected_profit_pct",
    )


def opportunity_episodes(
    db: Tables,
    start: dt.datetime = BACKTEST_START,
    end: dt.datetime = BACKTEST_END,
    step: dt.timedelta = BACKTEST_STEP,
) -> DataFrame:
    """How long profitable pairs last: unbroken series of replayed runs with the same directed pair.

    Within a series, a run's time less its rank among the pair's runs is constant.
    """
    pair = ["market1_id", "market2_id"]
    step_us = F.lit(step // dt.timedelta(microseconds=1))
    rank = F.dense_rank().over(Window.partitionBy(*pair).orderBy("calculated_at"))
    runs = opportunity_backtest(db, start, end, step).select(*pair, "calculated_at", "expected_profit_pct")
    series = runs.withColumn("_series", F.unix_micros("calculated_at") - rank * step_us).groupBy(*pair, "_series")
    return series.agg(
        F.min("calculated_at").alias("first_run"),
        F.max("calculated_at").alias("last_run"),
        F.countDistinct("calculated_at").alias("runs"),
        F.max("expected_profit_pct").alias("best_profit_pct"),
    ).select(
        *pair, "first_run", "last_run", "runs", "best_profit_pct",
        (F.col("last_run") == history_state.RunGrid(start, end, step).end).alias("still_open"),
    )


def backtest_outcomes(
    db: Tables,
    start: dt.datetime = BACKTEST_START,
    end: dt.datetime = BACKTEST_END,
    step: dt.timedelta = BACKTEST_STEP,
) -> DataFrame:
    """Whether the backtest's pairs would have paid: a day's funding less the widening of the price gap."""
    return funding.outcomes_after_a_day(db, opportunity_backtest(db, start, end, step), history_state.RunGrid(start, end, step))


def price_gap_history(db: Tables) -> DataFrame:
    """Each same-token pair's latest price gap compared with its own hourly history."""
    return pairs.price_gap_history(state.market_price_bars(db), state.listed_markets(db))


def run_backtest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return backtest_outcomes(open_folder(spark, folder))


def run_price_gap_history(spark: SparkSession, folder: str) -> DataFrame:
    return price_gap_history(open_folder(spark, folder))


def run_daily_funding_totals(spark: SparkSession, folder: str) -> DataFrame:
    return funding.daily_funding_totals(open_folder(spark, folder), FUNDING_START, BACKTEST_END)


def run_funding_rates_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history_state.funding_rates_as_of(open_folder(spark, folder), AS_OF)


def run_latest_prices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history_state.latest_prices_as_of(open_folder(spark, folder), AS_OF)


def run_market_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history_state.market_state_as_of(open_folder(spark, folder), AS_OF)


def run_opportunities_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return opportunities_as_of(open_folder(spark, folder))


def run_funding_pairs_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return funding_pairs_as_of(open_folder(spark, folder))


def run_price_pairs_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return price_pairs_as_of(open_folder(spark, folder))


def run_opportunity_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return opportunity_backtest(open_folder(spark, folder))


def run_opportunity_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return opportunity_episodes(open_folder(spark, folder))


def run_market_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly price bars, written as a table of their own and read back."""
    bars = state.market_price_bars(open_folder(spark, folder))
    target = scratch_dir(spark, "market-price-bars")
    bars.write.parquet(target)
    return spark.read.parquet(target)


def analytics_suite(db: Tables, target: str) -> DataFrame:
    """Write the results of the six analytic queries below ``target``, a folder each.

    Returns each query's name and the number of rows it wrote.
    """
    results = {
        "market_catalog": state.market_catalog(db),
        "current_funding_rates": state.current_funding_rates(db),
        "latest_prices": state.latest_prices(db),
        "funding_spread_pairs": funding_spread_pairs(db),
        "price_spread_pairs": price_spread_pairs(db),
        "ranked_opportunities": ranked_opportunities(db),
    }
    parts = []
    for name, df in results.items():
        df.write.parquet(f"{target}/{name}")
        written = df.sparkSession.read.parquet(f"{target}/{name}")
        parts.append(written.agg(F.lit(name).alias("query_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def run_analytics_suite(spark: SparkSession, folder: str) -> DataFrame:
    return analytics_suite(open_folder(spark, folder), scratch_dir(spark, "analytics-suite"))
