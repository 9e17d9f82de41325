"""Validating the raw feeds: resolution to markets, type fit and quarantine.

Feeds refer to markets only through (exchange_code, token_symbol), matched
exactly (case and spaces count) against exchanges.code and tokens.symbol.
The resolvable pairs form a market-grain table, far smaller than any feed,
which Spark joins by hash or broadcast as its measured size allows.

A redelivered message repeats its id with an identical row, so all copies
break the same rules and loads keep one row per id.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscope.schema import ASSET_TYPES, FUNDING_INTERVALS, ID_COLUMN, LISTING_LENGTHS
from spreadscope.sources.tables import Tables

PRICE_LIMIT = Decimal(10) ** 12  # decimal(20,8) holds magnitudes below 10^12
RATE_STORE_LIMIT = Decimal(1000)  # decimal(9,6) holds magnitudes below 1000


def distinct_messages(feed: DataFrame, name: str) -> DataFrame:
    """One row per message id (redelivered copies are identical)."""
    return feed.dropDuplicates([ID_COLUMN[name]])


def market_keys(db: Tables) -> DataFrame:
    """(exchange_code, token_symbol, market_id, exchange_id, token_id) for every resolvable market."""
    exchanges = db.exchanges.select("exchange_id", F.col("code").alias("exchange_code"))
    tokens = db.tokens.select("token_id", F.col("symbol").alias("token_symbol"))
    return (
        db.markets.select("market_id", "exchange_id", "token_id")
        .join(exchanges, "exchange_id")
        .join(tokens, "token_id")
    )


def resolvable_pairs(db: Tables) -> DataFrame:
    """Distinct (exchange_code, token_symbol) pairs that name at least one market."""
    return market_keys(db).select("exchange_code", "token_symbol").distinct()


def resolve(feed: DataFrame, db: Tables) -> DataFrame:
    """Feed rows joined to every market their code and symbol name; others drop out."""
    keys = market_keys(db).select("exchange_code", "token_symbol", "market_id")
    return feed.join(keys, ["exchange_code", "token_symbol"])


def with_resolution(feed: DataFrame, db: Tables) -> DataFrame:
    """Adds ``_resolved``: whether the row's (code, symbol) names any market."""
    pairs = resolvable_pairs(db).withColumn("_resolved", F.lit(True))
    return feed.join(pairs, ["exchange_code", "token_symbol"], "left").withColumn(
        "_resolved", F.coalesce(F.col("_resolved"), F.lit(False))
    )


def rounded_rate(feed: DataFrame) -> Column:
    return F.round(F.col("rate_value"), 6)


def rounded_price(feed: DataFrame) -> Column:
    return F.round(F.col("price"), 8)


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition is true, else null."""
    return F.coalesce(*[F.when(F.coalesce(fails, F.lit(False)), F.lit(name)) for name, fails in rules])


def rate_rules() -> list[tuple[str, Column]]:
    rate = F.round(F.col("rate_value"), 6)
    return [
        ("unresolved", ~F.col("_resolved")),
        ("null_rate", F.col("rate_value").isNull()),
        ("null_flag", F.col("is_current").isNull()),
        ("rate_range", ~rate.between(-1, 1)),
        ("period", F.col("effective_to").isNotNull() & ~(F.col("effective_to") > F.col("effective_from"))),
    ]


def price_rules() -> list[tuple[str, Column]]:
    price = F.round(F.col("price"), 8)
    return [
        ("unresolved", ~F.col("_resolved")),
        ("null_price", F.col("price").isNull()),
        ("null_delay", F.col("delay_ms").isNull()),
        ("price_not_positive", ~(price > F.lit(0))),
        ("price_overflow", price >= F.lit(PRICE_LIMIT)),
    ]


def listing_rules() -> list[tuple[str, Column]]:
    rules = [
        ("null_exchange_code", F.col("exchange_code").isNull()),
        ("null_token_name", F.col("token_name").isNull()),
    ]
    rules += [(f"length({c})", F.char_length(c) > F.lit(n)) for c, n in LISTING_LENGTHS]
    rules += [
        ("asset_type", F.col("asset_type").isNotNull() & ~F.col("asset_type").isin(ASSET_TYPES)),
        ("funding_interval", ~F.col("funding_interval").isin(FUNDING_INTERVALS)),
    ]
    return rules


def split_feed(feed: DataFrame, name: str, db: Tables) -> DataFrame:
    """Every row of a feed, redelivered copies included, with ``_rule``: the first rule it breaks, or null."""
    if name == "listing_feed":
        return feed.withColumn("_rule", first_failure(listing_rules()))
    rules = rate_rules() if name == "rate_feed" else price_rules()
    tagged = with_resolution(feed, db).withColumn("_rule", first_failure(rules))
    return tagged.select(*feed.columns, "_rule")


def check_types(db: Tables) -> DataFrame:
    """Feed values that would not fit the stored column types."""
    def tagged(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
        tags = F.array(*[F.when(F.coalesce(fails, F.lit(False)), F.lit(r)) for r, fails in rules])
        return (
            df.select(F.col(ID_COLUMN[table]).cast("string").alias("row_key"), F.explode(tags).alias("rule"))
            .where(F.col("rule").isNotNull())
            .select(F.lit(table).alias("table_name"), "rule", "row_key")
        )

    listing = tagged(
        db.listing_feed,
        "listing_feed",
        [(f"length({c})", F.char_length(c) > F.lit(n)) for c, n in LISTING_LENGTHS],
    )
    rates = tagged(
        db.rate_feed,
        "rate_feed",
        [("overflow(rate_value)", F.abs(F.round("rate_value", 6)) >= F.lit(RATE_STORE_LIMIT))],
    )
    prices = tagged(
        db.price_feed,
        "price_feed",
        [("overflow(price)", F.abs(F.round("price", 8)) >= F.lit(PRICE_LIMIT))],
    )
    return listing.unionByName(rates).unionByName(prices).distinct()
