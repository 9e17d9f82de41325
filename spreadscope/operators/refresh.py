"""The scheduled refresh: save the profitable pairs of the current state.

A run scores every directed same-token pair of the current market state,
keeps those whose exact, unrounded profit is above zero, stamps them with
one run time and stores them with rates and prices as read, the funding
spread exact and both percentages rounded half away from zero to 6 places.
New ids follow all stored ids and increase as profit decreases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.functions.ids import assign_ids
from spreadscope.functions.instants import instant
from spreadscope.operators import pairs, state
from spreadscope.schema import ARBITRAGE_OPPORTUNITIES
from spreadscope.sources.tables import Tables

STORED_COLUMNS = [f.name for f in ARBITRAGE_OPPORTUNITIES.fields]


class RepeatedRun(RuntimeError):
    """The opportunity table already holds a pair for this run time."""


def profitable_rows(market_state: DataFrame, calculated_at: dt.datetime) -> DataFrame:
    """Profitable pairs of ``market_state`` in storage form, plus an ordering key."""
    scored = pairs.scored_pairs(market_state).where(F.col("_profitable"))
    return scored.select(
        *pairs.stored_opportunity_columns(instant(calculated_at)),
        F.col("_profit_key"),
    )


def with_arbitrage_ids(rows: DataFrame, start: int) -> DataFrame:
    """Ids after ``start``, increasing as (unrounded) profit decreases."""
    order = [F.col("_profit_key").desc(), F.col("market1_id"), F.col("market2_id")]
    return assign_ids(rows, "arbitrage_id", order, start).select(*STORED_COLUMNS)


def refresh_rows(db: Tables, calculated_at: dt.datetime, market_state: DataFrame | None = None) -> DataFrame:
    """The rows one refresh run at ``calculated_at`` appends.

    ``market_state`` defaults to the state derived from the stored tables;
    a stream passes the state it maintains instead.
    """
    current = state.market_state(db) if market_state is None else market_state
    rows = profitable_rows(current, calculated_at)
    return with_arbitrage_ids(rows, db.max_id("arbitrage_opportunities"))


def reject_repeated_run(db: Tables, calculated_at: dt.datetime) -> None:
    """Raise RepeatedRun if the table already holds any row for this run time.

    That covers every (market1_id, market2_id, calculated_at) the run could
    add; the filter on calculated_at is pushed to the Parquet scan.
    """
    stored = db.arbitrage_opportunities.where(F.col("calculated_at") == instant(calculated_at))
    if not stored.isEmpty():
        raise RepeatedRun(f"opportunities for {calculated_at.isoformat()} are already stored")


def opportunity_report(db: Tables) -> DataFrame:
    """Every saved opportunity whose legs, leg-1 token and both venues resolve."""
    markets = db.markets.select("market_id", "exchange_id", "token_id")
    venues = db.exchanges.select("exchange_id", "code")
    leg1 = markets.join(venues, "exchange_id").join(
        db.tokens.select("token_id", F.col("symbol").alias("token")), "token_id"
    ).select(F.col("market_id").alias("market1_id"), "token", F.col("code").alias("market1_exchange"))
    leg2 = markets.join(venues, "exchange_id").select(
        F.col("market_id").alias("market2_id"), F.col("code").alias("market2_exchange")
    )
    return (
        db.arbitrage_opportunities.join(leg1, "market1_id")
        .join(leg2, "market2_id")
        .select(
            "arbitrage_id", "token", "market1_exchange", "market2_exchange", "funding_spread",
            "price_spread_pct", "expected_profit_pct", "calculated_at",
        )
        .orderBy(F.col("expected_profit_pct").desc(), "arbitrage_id")
    )


def opportunity_summary(db: Tables) -> DataFrame:
    """Per run time and leg-1 token: saved opportunities, best and worst expected profit.

    Opportunities whose leg-1 market or token does not resolve are left out,
    as in the report.  The grouping is a partial aggregate, so runs or tokens
    with many saved pairs are reduced before the shuffle.
    """
    tokens = db.markets.select(F.col("market_id").alias("market1_id"), "token_id").join(
        db.tokens.select("token_id", F.col("symbol").alias("token")), "token_id"
    )
    return (
        db.arbitrage_opportunities.join(tokens, "market1_id")
        .groupBy("calculated_at", "token")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("opportunities"),
            F.max("expected_profit_pct").alias("best_profit_pct"),
            F.min("expected_profit_pct").alias("worst_profit_pct"),
        )
        .orderBy(F.col("calculated_at").desc(), F.col("best_profit_pct").desc(), "token")
    )
