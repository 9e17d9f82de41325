"""Pairing markets of one token and scoring long/short opportunities.

All pair operators are self-joins on the token (plus an optional run key)
with a residual condition, so Spark plans them as hash or sort-merge joins,
never as a Cartesian product.  A token listed on E venues yields at most
E*(E-1) directed pairs, so the join output per key stays small even for the
most widely listed tokens.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscope.functions.numeric import (
    exact_terms,
    mean_of,
    price_gap_order,
    price_spread_pct,
    scored_columns,
)

MIN_FUNDING_SPREAD = Decimal("0.00005")

RANKED_COLUMNS = [
    "token",
    "market1_id",
    "market2_id",
    "market1_exchange",
    "market2_exchange",
    "funding_rate1",
    "funding_rate2",
    "price1",
    "price2",
    "funding_spread",
    "price_spread_pct",
    "expected_profit_pct",
]


def _legs(df: DataFrame, suffix: str, keys: list[str], values: list[str]) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(f"{c}{suffix}") for c in values])


def same_token_pairs(
    df: DataFrame,
    values: list[str],
    condition,
    by: list[str] | None = None,
) -> DataFrame:
    """Join ``df`` to itself on token (and ``by``), keeping pairs where ``condition`` holds.

    ``condition`` receives the two legs' columns, suffixed 1 and 2.
    """
    keys = ["token", *(by or [])]
    left = _legs(df, "1", keys, ["market_id", "exchange", *values])
    right = _legs(df, "2", keys, ["market_id", "exchange", *values])
    return left.join(right, keys).where(condition(F.col))


def funding_spread_pairs(
    rates: DataFrame,
    min_spread: Decimal = MIN_FUNDING_SPREAD,
    by: list[str] | None = None,
) -> DataFrame:
    """Unordered same-token pairs, long leg = smaller market_id, with |gap| > min_spread.

    ``rates`` has market_id, exchange, token and rate_value.  The spread is
    exact and signed (short minus long); the threshold is a decimal too.
    """
    pairs = same_token_pairs(
        rates, ["rate_value"], lambda c: c("market_id1") < c("market_id2"), by
    )
    spread = F.col("rate_value2") - F.col("rate_value1")
    return pairs.where(F.abs(spread) > F.lit(min_spread)).select(
        *(by or []),
        "token",
        F.col("market_id1").alias("long_market_id"),
        F.col("market_id2").alias("short_market_id"),
        F.col("exchange1").alias("long_exchange"),
        F.col("exchange2").alias("short_exchange"),
        F.col("rate_value1").alias("long_funding_rate"),
        F.col("rate_value2").alias("short_funding_rate"),
        spread.cast("decimal(10,6)").alias("funding_spread"),
    )


def order_funding_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.orderBy(
        F.col("funding_spread").desc(), "token", "long_exchange", "short_exchange",
        "long_market_id", "short_market_id",
    )


def price_spread_pairs(prices: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unordered same-token pairs, leg 1 = smaller market_id, with the signed % gap.

    Carries ``_abs_ratio``, which sorts by the unrounded |ratio|.
    """
    pairs = same_token_pairs(
        prices, ["price"], lambda c: c("market_id1") < c("market_id2"), by
    )
    p1, p2 = F.col("price1"), F.col("price2")
    return pairs.select(
        *(by or []),
        "token",
        F.col("market_id1").alias("market1_id"),
        F.col("market_id2").alias("market2_id"),
        "exchange1",
        "exchange2",
        p1.alias("price1"),
        p2.alias("price2"),
        price_spread_pct(p1, p2).alias("price_spread_pct"),
        price_gap_order(p1, p2).alias("_abs_ratio"),
    )


def order_price_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.orderBy(
        F.col("_abs_ratio").desc(), "token", "exchange1", "exchange2", "market1_id", "market2_id"
    ).drop("_abs_ratio")


def price_gap_history(bars: DataFrame, markets: DataFrame) -> DataFrame:
    """Each same-token pair's latest price gap among the gaps of all hours in which both have a price.

    ``bars`` are hourly price bars, ``markets`` the listed markets.  Gaps are signed percentages
    of leg 1's price; leg 1 has the smaller id.  A pair's hours are one group, bounded by the
    length of the history.
    """
    closes = bars.join(markets.select("market_id", "exchange", "token"), "market_id").withColumnRenamed("close_price", "price")
    gaps = same_token_pairs(closes, ["price"], lambda c: c("market_id1") < c("market_id2"), ["bar_start"]).select(
        "token", F.col("market_id1").alias("market1_id"), F.col("market_id2").alias("market2_id"),
        F.col("bar_start"), price_spread_pct(F.col("price1"), F.col("price2")).alias("gap"),
    )
    pair = ["market1_id", "market2_id"]
    latest = F.max(F.struct("bar_start", "gap")).over(Window.partitionBy(*pair))
    found = gaps.withColumn("_latest", latest).groupBy(*pair).agg(
        F.first("token").alias("token"), F.count(F.lit(1)).alias("hours"), F.min("gap").alias("min_gap_pct"),
        F.max("gap").alias("max_gap_pct"), F.sum("gap").alias("_total"), F.first("_latest").alias("_latest"),
        F.count_if(F.col("gap") <= F.col("_latest.gap")).alias("hours_not_above"),
    )
    return found.select(
        "token", *pair, "hours", "min_gap_pct", "max_gap_pct", mean_of(F.col("_total"), F.col("hours")).alias("mean_gap_pct"),
        F.col("_latest.bar_start").alias("latest_hour"), F.col("_latest.gap").alias("latest_gap_pct"), "hours_not_above",
    )


def scored_pairs(state: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Directed same-token pairs with rate2 > rate1 (leg 1 is long), scored exactly.

    Adds ``_profitable`` (unrounded profit > 0) and ``_profit_key`` (sorts by
    unrounded profit); percentages are rounded half
    away from zero to 6 places from the exact values.
    """
    pairs = same_token_pairs(
        state,
        ["rate_value", "price"],
        lambda c: (c("market_id1") != c("market_id2")) & (c("rate_value2") > c("rate_value1")),
        by,
    )
    r1, r2 = F.col("rate_value1"), F.col("rate_value2")
    p1, p2 = F.col("price1"), F.col("price2")
    scores = scored_columns()
    return pairs.select("*", *exact_terms(r1, r2, p1, p2)).select(
        *(by or []),
        "token",
        F.col("market_id1").alias("market1_id"),
        F.col("market_id2").alias("market2_id"),
        F.col("exchange1").alias("market1_exchange"),
        F.col("exchange2").alias("market2_exchange"),
        r1.alias("funding_rate1"),
        r2.alias("funding_rate2"),
        p1.alias("price1"),
        p2.alias("price2"),
        (r2 - r1).cast("decimal(10,6)").alias("funding_spread"),
        *[column.alias(name) for name, column in scores.items()],
    )


def ranked_opportunities(state: DataFrame) -> DataFrame:
    """All long/short pairs of ``state`` ordered by rounded profit, losers included."""
    return (
        scored_pairs(state)
        .orderBy(
            F.col("expected_profit_pct").desc(),
            "token",
            "market1_exchange",
            "market2_exchange",
            "market1_id",
            "market2_id",
        )
        .select(*RANKED_COLUMNS)
    )


def stored_opportunity_columns(calculated_at: Column) -> list[Column]:
    """Columns of a scored pair as the opportunity table stores them."""
    return [
        F.col("market1_id"),
        F.col("market2_id"),
        calculated_at.cast("timestamp").alias("calculated_at"),
        F.col("funding_rate1").cast("decimal(9,6)").alias("funding_rate1"),
        F.col("funding_rate2").cast("decimal(9,6)").alias("funding_rate2"),
        F.col("price1").cast("decimal(20,8)").alias("price1"),
        F.col("price2").cast("decimal(20,8)").alias("price2"),
        F.col("funding_spread").cast("decimal(9,6)").alias("funding_spread"),
        F.col("price_spread_pct").cast("decimal(12,6)").alias("price_spread_pct"),
        F.col("expected_profit_pct").cast("decimal(12,6)").alias("expected_profit_pct"),
    ]
