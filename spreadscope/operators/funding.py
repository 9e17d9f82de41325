"""What holding a market pays: funding payments, and whether pairs would have paid off.

A market pays at every full UTC hour whose hour of the day is a multiple of its funding
interval, at the rate that is valid at that instant.  Rate versions are expanded only to the
payment hours within their period, so the rows here are payments, not hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscope.functions.instants import utc
from spreadscope.functions.numeric import price_spread_pct
from spreadscope.operators.history_state import RUN, RunGrid, prices_over_runs
from spreadscope.operators.state import listed_markets, top_per_key
from spreadscope.sources.tables import Tables

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def payments_a_day(interval: Column) -> Column:
    """Hours of a day, 0 to 23, that are multiples of the interval."""
    return F.floor(F.lit(23) / interval) + F.lit(1)


def funding_payments(db: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """(market_id, hour, rate_value) of every payment from ``start`` to before ``end`` with a valid rate.

    ``hour`` counts full hours from ``start``, which must be one itself.  Among overlapping
    versions the latest start wins, then the highest id.  Intervals below 1 never pay.
    """
    hours = RunGrid(start, utc(end) - HOUR, HOUR)
    paying = db.markets.where("funding_interval >= 1").select("market_id", "funding_interval")
    first, last = hours.runs_within(F.col("effective_from"), F.col("effective_to"))
    of_day = lambda hour: (hour + F.lit(utc(start).hour)) % 24
    valid = (
        db.funding_rates.where(F.col("effective_from") <= hours.end).join(paying, "market_id")
        .withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
        .withColumn("hour", F.explode(F.filter(F.sequence("_first", "_last"), lambda h: of_day(h) % F.col("funding_interval") == 0)))
        .select("market_id", "hour", "effective_from", "funding_rate_id", "rate_value")
    )
    return top_per_key(valid, ["market_id", "hour"], ["effective_from", "funding_rate_id"]).select("market_id", "hour", "rate_value")


def daily_funding_totals(db: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Funding that each listed market paid per UTC day, in percent, with the running total.

    ``start`` and ``end`` are midnights.  Days without any paid time give no row.
    """
    day = F.date_add(F.lit(utc(start).date()), F.call_function("div", F.col("hour"), F.lit(24)).cast("int"))
    so_far = Window.partitionBy("market_id").orderBy("day")
    due = payments_a_day(F.col("funding_interval")).cast("bigint")
    return (
        funding_payments(db, start, end).groupBy("market_id", day.alias("day"))
        .agg((F.sum("rate_value") * 100).cast("decimal(38,6)").alias("funding_pct"), F.count("rate_value").alias("payments"))
        .join(listed_markets(db).select("market_id", "funding_interval"), "market_id")
        .select(
            "market_id", "day", "funding_pct", "payments", (due - F.col("payments")).alias("missing"),
            F.sum("funding_pct").over(so_far).cast("decimal(38,6)").alias("total_pct"),
        )
    )


def outcomes_after_a_day(db: Tables, pairs: DataFrame, runs: RunGrid) -> DataFrame:
    """What each pair of ``pairs`` would have earned if held for a day from its run.

    ``pairs`` has calculated_at (a time of ``runs``), both market ids and the scores.  Leg 1 is
    held long and leg 2 short.  Pairs whose day ends after the newest price are left out.  The
    funding is null when a payment of either leg has no valid rate.
    """
    newest = db.market_prices.agg(F.max("last_update").alias("_newest"))
    start = runs.time(0)
    # A payment counts for every run whose day it falls into: its own and earlier ones.
    hours = F.col("hour") * F.lit(HOUR // dt.timedelta(microseconds=1))
    last = F.least(F.call_function("div", hours, F.lit(runs.step_us)), F.lit(runs.count - 1))
    day_us = F.lit(DAY // dt.timedelta(microseconds=1))
    first = F.greatest(F.call_function("div", hours - day_us, F.lit(runs.step_us)) + F.lit(1), F.lit(0))
    first = F.when(hours < day_us, F.lit(0)).otherwise(first)
    paid = (
        funding_payments(db, start, runs.time(runs.count - 1) + DAY)
        .select("market_id", "rate_value", F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias(RUN))
        .groupBy(RUN, "market_id").agg(F.sum("rate_value").alias("paid"), F.count("rate_value").alias("payments"))
    )
    due = db.markets.where("funding_interval >= 1").select("market_id", payments_a_day(F.col("funding_interval")).alias("due"))
    complete = paid.join(due, "market_id").where("payments = due").select(RUN, "market_id", "paid")
    exits = prices_over_runs(db, RunGrid(start + DAY, runs.time(runs.count - 1) + DAY, runs.step))
    legs = exits.select(RUN, "market_id", "price").join(complete, [RUN, "market_id"], "left")

    def leg(number: int) -> DataFrame:
        return legs.select(
            runs.run_time(F.col(RUN)).alias("calculated_at"), F.col("market_id").alias(f"market{number}_id"),
            F.col("price").alias(f"_exit{number}"), F.col("paid").alias(f"_paid{number}"),
        )

    ended = pairs.join(F.broadcast(newest), F.col("calculated_at") + F.expr("interval 24 hours") <= F.col("_newest"))  # one row
    held = ended.join(leg(1), ["calculated_at", "market1_id"]).join(leg(2), ["calculated_at", "market2_id"])
    scored = held.select(
        "calculated_at", "market1_id", "market2_id", "expected_profit_pct", "price_spread_pct",
        price_spread_pct(F.col("_exit1"), F.col("_exit2")).alias("exit_spread_pct"),
        ((F.col("_paid2") - F.col("_paid1")) * 100).cast("decimal(38,6)").alias("funding_pct"),
    )
    widening = F.col("exit_spread_pct") - F.col("price_spread_pct")
    return scored.withColumn("realised_pct", (F.col("funding_pct") - widening).cast("decimal(38,6)"))
