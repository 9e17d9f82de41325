"""Market state as it stood at past instants, for one instant or a grid of run times.

For a grid of run times t_0 < t_1 < ... < t_K spaced ``step`` apart, each
market's rate at t_k is the version whose half-open period contains t_k,
and its price the newest usable tick at or before t_k.  Everything is
computed in one distributed pass, whatever the number of run times:

* a rate version is expanded to the run indexes its period covers (a
  version spans few runs; an open one at most K + 1);
* a price tick is assigned to the first run at or after it, the newest tick
  per (market, run) is kept with a partially aggregated maximum (so a hot
  market is split across runs and tasks), and each kept tick is carried forward over
  the following runs that have no newer tick.

A single instant is the grid with K = 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscope.functions.instants import epoch_micros, instant, utc
from spreadscope.operators.state import STATE_COLUMNS, listed_markets, top_per_key, usable_prices
from spreadscope.sources.tables import Tables

RUN = "run_index"


class RunGrid:
    """Run times ``start + k * step`` for k = 0..count-1 (UTC instants)."""

    def __init__(self, start, end=None, step: dt.timedelta | None = None):
        step = step or dt.timedelta(hours=8)
        start = utc(start)
        end = utc(end) if end is not None else start
        if end < start:
            raise ValueError("end precedes start")
        self.start, self.step = start, step
        self.step_us = step // dt.timedelta(microseconds=1)
        self.start_us = epoch_micros(start)
        self.count = (epoch_micros(end) - self.start_us) // self.step_us + 1
        self.end = instant(start + (self.count - 1) * step)

    def first_run_at_or_after(self, ts: Column) -> Column:
        """Index of the first run time >= ts (0 for instants before the grid)."""
        offset = F.unix_micros(ts) - F.lit(self.start_us)
        up = F.call_function("div", offset + F.lit(self.step_us - 1), F.lit(self.step_us))
        return F.when(offset <= 0, F.lit(0).cast("long")).otherwise(up)

    def last_run_before(self, ts: Column) -> Column:
        """Index of the last run time strictly before ts (-1 when none)."""
        return self.first_run_at_or_after(ts) - F.lit(1)

    def runs_within(self, start: Column, end: Column) -> tuple[Column, Column]:
        """First and last run in the half-open period; the first is greater if there is none."""
        newest = F.lit(self.count - 1).cast("long")
        return self.first_run_at_or_after(start), F.when(end.isNull(), newest).otherwise(F.least(self.last_run_before(end), newest))

    def time(self, index: int) -> dt.datetime:
        return self.start + index * self.step

    def run_time(self, index: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + index * F.lit(self.step_us))


def rates_over_runs(db: Tables, grid: RunGrid) -> DataFrame:
    """(run_index, market_id, rate_value): the version containing each run time.

    The flag is ignored; among overlapping versions the latest start wins,
    then the highest funding_rate_id.
    """
    versions = db.funding_rates.where(F.col("effective_from") <= grid.end).select(
        "funding_rate_id", "market_id", "rate_value", "effective_from", "effective_to"
    )
    first, last = grid.runs_within(F.col("effective_from"), F.col("effective_to"))
    covered = versions.where(first <= last).withColumn(RUN, F.explode(F.sequence(first, last)))
    winners = top_per_key(
        covered,
        [RUN, "market_id"],
        ["effective_from", "funding_rate_id"],
    )
    return winners.select(RUN, "market_id", "rate_value", "effective_from", "funding_rate_id")


def prices_over_runs(db: Tables, grid: RunGrid) -> DataFrame:
    """(run_index, market_id, price, last_update, price_id): newest usable tick at or before each run."""
    ticks = usable_prices(db).where(F.col("last_update") <= grid.end)
    ticks = ticks.withColumn(RUN, grid.first_run_at_or_after(F.col("last_update")))
    newest = top_per_key(
        ticks, [RUN, "market_id"], ["last_update", "price_id"]
    )
    if grid.count == 1:
        return newest.select(RUN, "market_id", "price", "last_update", "price_id")
    following = F.lead(RUN).over(Window.partitionBy("market_id").orderBy(RUN))
    until = F.coalesce(following - F.lit(1), F.lit(grid.count - 1).cast("long"))
    return newest.withColumn("_until", until).select(
        F.explode(F.sequence(F.col(RUN), F.col("_until"))).alias(RUN),
        "market_id",
        "price",
        "last_update",
        "price_id",
    )


def state_over_runs(db: Tables, grid: RunGrid) -> DataFrame:
    """(run_index, market_id, exchange, token, rate_value, price) for listed markets."""
    rates = rates_over_runs(db, grid).select(RUN, "market_id", "rate_value")
    prices = prices_over_runs(db, grid).select(RUN, "market_id", "price")
    markets = listed_markets(db).select("market_id", "exchange", "token")
    return rates.join(prices, [RUN, "market_id"]).join(markets, "market_id").select(RUN, *STATE_COLUMNS)


def funding_rates_as_of(db: Tables, ts: dt.datetime) -> DataFrame:
    grid = RunGrid(ts)
    return (
        rates_over_runs(db, grid)
        .join(listed_markets(db), "market_id")
        .select("market_id", "exchange", "token", "rate_value", "effective_from", "funding_rate_id")
    )


def latest_prices_as_of(db: Tables, ts: dt.datetime) -> DataFrame:
    grid = RunGrid(ts)
    return (
        prices_over_runs(db, grid)
        .join(listed_markets(db), "market_id")
        .select("market_id", "exchange", "token", "price", "last_update", "price_id")
    )


def market_state_as_of(db: Tables, ts: dt.datetime) -> DataFrame:
    return state_over_runs(db, RunGrid(ts)).drop(RUN)
