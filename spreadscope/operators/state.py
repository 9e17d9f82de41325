"""Reducing the stored tables to the state of each listed market.

A market is *listed* when its venue and token both resolve.  Its state is
its funding rate (the flagged current version, or the version whose period
contains a given instant) and its latest usable price (the newest positive
tick, optionally at or before an instant).

Price history dominates the data, and one market can hold a large share of
it.  The newest tick per market is therefore an aggregate, the maximum of a
struct led by the ordering columns: Spark aggregates it partially in every
task before the shuffle, so each task forwards at most one row per market
and a hot market never lands whole in a single task.  Measured on 581k
ticks, this ran about four times faster than a ranked window with a
``rank == 1`` filter (which plans as a partial group limit but sorts every
tick on the full ordering).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.sources.tables import Tables

STATE_COLUMNS = ["market_id", "exchange", "token", "rate_value", "price"]


def top_per_key(df: DataFrame, keys: list[str], order: list[str], descending: bool = True) -> DataFrame:
    """One row per key group: the greatest (or least) under ``order``, a total order.

    Columns come back as keys, then order columns, then the rest.  Nulls
    in order columns rank lowest, as in a descending sort with nulls last.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    pick = F.max if descending else F.min
    top = df.groupBy(*keys).agg(pick(F.struct(*order, *rest)).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in [*order, *rest]])


def listed_markets(db: Tables) -> DataFrame:
    """Markets whose venue and token resolve, with venue code and token symbol."""
    exchanges = db.exchanges.select("exchange_id", F.col("code").alias("exchange"))
    tokens = db.tokens.select("token_id", F.col("symbol").alias("token"))
    return (
        db.markets.select(
            "market_id",
            "exchange_id",
            "token_id",
            F.col("symbol").alias("market_symbol"),
            "funding_interval",
        )
        .join(exchanges, "exchange_id")
        .join(tokens, "token_id")
    )


def market_catalog(db: Tables) -> DataFrame:
    """Every listed market with venue code, token symbol, market symbol and interval."""
    return (
        listed_markets(db)
        .select("market_id", "exchange", "token", "market_symbol", "funding_interval")
        .orderBy("token", "exchange", "market_id")
    )


def current_rate_rows(db: Tables) -> DataFrame:
    """The flagged current version of each market id (latest start, then highest id)."""
    current = db.funding_rates.where(F.col("is_current") == F.lit(True)).select(
        "funding_rate_id", "market_id", "rate_value", "effective_from"
    )
    return top_per_key(
        current,
        ["market_id"],
        ["effective_from", "funding_rate_id"],
    )


def usable_prices(db: Tables) -> DataFrame:
    """Price ticks that can be quoted: not null and strictly positive."""
    return db.market_prices.where(F.col("price") > F.lit(0)).select(
        "price_id", "market_id", "price", "last_update"
    )


def latest_price_rows(db: Tables) -> DataFrame:
    """The newest usable tick of each market id.

    Time decides, not load order: ticks rank by last_update, then price_id.
    """
    prices = usable_prices(db)
    return top_per_key(
        prices,
        ["market_id"],
        ["last_update", "price_id"],
    )


def market_price_bars(db: Tables) -> DataFrame:
    """Open, high, low and close price of each market and UTC hour with a usable tick.

    Of several ticks at one instant the highest price_id counts.  They are reduced per
    (market, instant) first, so a hot market's ticks spread over all tasks.
    """
    known = usable_prices(db).join(db.markets.select("market_id"), "market_id", "left_semi")
    ticks = top_per_key(known, ["market_id", "last_update"], ["price_id"])
    return ticks.groupBy("market_id", F.date_trunc("hour", "last_update").alias("bar_start")).agg(
        F.min_by("price", "last_update").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "last_update").alias("close_price"),
        F.count(F.lit(1)).alias("ticks"),
    )


def current_funding_rates(db: Tables) -> DataFrame:
    """The current rate of each listed market, by flag alone."""
    return (
        current_rate_rows(db)
        .join(listed_markets(db), "market_id")
        .select(
            "market_id",
            "exchange",
            "token",
            "market_symbol",
            "rate_value",
            "effective_from",
            "funding_rate_id",
        )
        .orderBy("token", F.col("rate_value").desc(), "exchange", "market_id")
    )


def latest_prices(db: Tables) -> DataFrame:
    """The newest usable price of each listed market; old quotes never expire."""
    return (
        latest_price_rows(db)
        .join(listed_markets(db), "market_id")
        .select("market_id", "exchange", "token", "price", "last_update", "price_id")
        .orderBy("token", "exchange", "market_id")
    )


def market_state(db: Tables) -> DataFrame:
    """One row per listed market that has both a current rate and a latest price."""
    return state_from_parts(db, current_rate_rows(db), latest_price_rows(db))


def state_from_parts(db: Tables, current_rates: DataFrame, latest_price: DataFrame) -> DataFrame:
    """Market state from per-market rate and price rows (e.g. maintained state tables)."""
    return (
        listed_markets(db)
        .join(current_rates.select("market_id", "rate_value"), "market_id")
        .join(latest_price.select("market_id", "price"), "market_id")
        .select(*STATE_COLUMNS)
    )


def newest_ticks(ticks: DataFrame) -> DataFrame:
    """The newest usable tick of each market in ``ticks``, in the form in which price state is kept."""
    usable = ticks.where(F.col("price") > F.lit(0)).select("market_id", "last_update", "price_id", "price")
    return top_per_key(usable, ["market_id"], ["last_update", "price_id"])


def advance_latest_prices(latest: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Per-market newest tick after adding ``new_ticks`` to ``latest``."""
    return newest_ticks(latest.unionByName(new_ticks))
