"""Loading feed messages into the stored tables.

Each loader takes the current tables and a feed and returns a ``Load``: the
accepted rows with their new ids, and the rejected messages with the first
rule they break.  Loaders never write; the jobs in ``plans.loading`` decide
where and when the rows are published.

Shared semantics: redelivered messages collapse to one; codes and symbols
resolve exactly (case and spaces count); a candidate colliding on any
unique key with a stored row or an earlier accepted candidate is skipped
(see ``functions.conflicts``); new ids follow all stored ids in the stated
order (see ``functions.ids``).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscope.functions.conflicts import accept_first
from spreadscope.functions.ids import assign_ids
from spreadscope.operators import feeds
from spreadscope.operators.state import newest_ticks
from spreadscope.schema import (
    ASSET_TYPES,
    EXCHANGES,
    FUNDING_INTERVALS,
    FUNDING_RATES,
    MARKET_PRICES,
    MARKETS,
    REJECTED,
    TOKENS,
)
from spreadscope.sources.tables import Tables


@dataclass
class Load:
    """Rows a loader accepts (with ids) and messages it rejects (with a rule)."""

    accepted: DataFrame
    rejected: DataFrame


def _columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def _rejected(split: DataFrame, feed: str, step: str) -> DataFrame:
    schema = REJECTED[f"{feed}_rejected"]
    return split.where(F.col("_rule").isNotNull()).select(
        *[F.col(f.name) for f in schema.fields if f.name not in ("step", "rule")],
        F.lit(step).alias("step"),
        F.col("_rule").alias("rule"),
    )


def _tag(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("_rule", feeds.first_failure(rules))


# -- venues, tokens and markets from listings ---------------------------------


def load_exchanges(db: Tables, listings: DataFrame) -> Load:
    """Venues announced in listings, skipping any that reuse a stored or accepted name or code."""
    messages = feeds.distinct_messages(listings, "listing_feed")
    split = _tag(
        messages,
        [
            ("null_exchange_name", F.col("exchange_name").isNull()),
            ("null_exchange_code", F.col("exchange_code").isNull()),
            ("length(exchange_name)", F.char_length("exchange_name") > 100),
            ("length(exchange_code)", F.char_length("exchange_code") > 10),
            ("length(api_url)", F.char_length("api_url") > 255),
        ],
    )
    candidates = split.where(F.col("_rule").isNull()).select(
        "listing_id",
        F.col("exchange_name").alias("name"),
        F.col("exchange_code").alias("code"),
        "api_url",
    )
    accepted = accept_first(candidates, ["listing_id"], [["name"], ["code"]], db.exchanges)
    start = db.max_id("exchanges")
    rows = assign_ids(accepted, "exchange_id", [F.col("listing_id")], start)
    return Load(
        rows.select(*_columns(EXCHANGES), "listing_id"),
        _rejected(split, "listing_feed", "exchange_load"),
    )


def load_tokens(db: Tables, listings: DataFrame) -> Load:
    """Tokens announced in listings, skipping symbols already stored or accepted."""
    messages = feeds.distinct_messages(listings, "listing_feed")
    split = _tag(
        messages,
        [
            ("null_token_symbol", F.col("token_symbol").isNull()),
            ("null_token_name", F.col("token_name").isNull()),
            ("length(token_symbol)", F.char_length("token_symbol") > 10),
            ("length(token_name)", F.char_length("token_name") > 50),
            ("asset_type", F.col("asset_type").isNotNull() & ~F.col("asset_type").isin(ASSET_TYPES)),
        ],
    )
    candidates = split.where(F.col("_rule").isNull()).select(
        "listing_id",
        F.col("token_symbol").alias("symbol"),
        F.col("token_name").alias("name"),
        "asset_type",
    )
    accepted = accept_first(candidates, ["listing_id"], [["symbol"]], db.tokens)
    start = db.max_id("tokens")
    rows = assign_ids(accepted, "token_id", [F.col("listing_id")], start)
    return Load(
        rows.select(*_columns(TOKENS), "listing_id"),
        _rejected(split, "listing_feed", "token_load"),
    )


def load_listed_markets(
    db: Tables,
    listings: DataFrame,
    new_exchanges: DataFrame | None = None,
    new_tokens: DataFrame | None = None,
) -> Load:
    """Markets announced in listings for stored venues and tokens, skipping existing listings.

    ``accepted`` also carries exchange_code and token_symbol, the names the
    market resolved through.  When ``new_exchanges`` / ``new_tokens`` (rows
    accepted from this same batch, with their listing_id) are given, a
    listing resolves such a venue or token only if it was announced by a
    listing with an equal or smaller listing_id, as in a stream.
    """
    messages = feeds.distinct_messages(listings, "listing_feed")
    exchanges = db.exchanges.select("exchange_id", F.col("code").alias("exchange_code"))
    tokens = db.tokens.select("token_id", F.col("symbol").alias("token_symbol"))
    if new_exchanges is not None:
        since = new_exchanges.select("exchange_id", F.col("listing_id").alias("_x_since"))
        exchanges = exchanges.join(since, "exchange_id", "left")
    else:
        exchanges = exchanges.withColumn("_x_since", F.lit(None).cast("bigint"))
    if new_tokens is not None:
        since = new_tokens.select("token_id", F.col("listing_id").alias("_t_since"))
        tokens = tokens.join(since, "token_id", "left")
    else:
        tokens = tokens.withColumn("_t_since", F.lit(None).cast("bigint"))
    resolved = (
        messages.join(exchanges, "exchange_code", "left")
        .withColumn(
            "exchange_id",
            F.when(F.coalesce(F.col("_x_since") <= F.col("listing_id"), F.lit(True)), F.col("exchange_id")),
        )
        .join(tokens, "token_symbol", "left")
        .withColumn(
            "token_id",
            F.when(F.coalesce(F.col("_t_since") <= F.col("listing_id"), F.lit(True)), F.col("token_id")),
        )
        .drop("_x_since", "_t_since")
        .dropDuplicates(["listing_id", "exchange_id", "token_id"])
    )
    split = _tag(
        resolved,
        [
            ("unresolved", F.col("exchange_id").isNull() | F.col("token_id").isNull()),
            ("length(market_symbol)", F.char_length("market_symbol") > 20),
            ("funding_interval", ~F.col("funding_interval").isin(FUNDING_INTERVALS)),
        ],
    )
    candidates = split.where(F.col("_rule").isNull()).select(
        "listing_id",
        "exchange_id",
        "token_id",
        F.col("market_symbol").alias("symbol"),
        "funding_interval",
        "exchange_code",
        "token_symbol",
    )
    accepted = accept_first(
        candidates,
        ["listing_id", "exchange_id", "token_id"],
        [["exchange_id", "token_id"], ["exchange_id", "symbol"]],
        db.markets,
    )
    start = db.max_id("markets")
    rows = assign_ids(
        accepted, "market_id", [F.col("listing_id"), F.col("exchange_id"), F.col("token_id")], start
    )
    rejected = _rejected(
        split.drop("exchange_id", "token_id").dropDuplicates(["listing_id"]),
        "listing_feed",
        "market_listing_load",
    )
    return Load(rows.select(*_columns(MARKETS), "exchange_code", "token_symbol"), rejected)


def generate_markets(
    db: Tables, codes: list[str], quote: str, funding_interval: int = 8
) -> DataFrame:
    """One market per chosen venue and every stored token, named token symbol + quote.

    Candidates too long for a market symbol are rejected; existing
    (venue, token) or (venue, symbol) listings are skipped.  The chosen
    venues are a handful of rows (at most one per requested code, codes
    being unique), so each token row is simply repeated once per venue.
    """
    venues = [
        int(r[0])
        for r in db.exchanges.where(F.col("code").isin(list(codes))).select("exchange_id").collect()
    ]
    if not venues:
        return db.markets.limit(0)
    candidates = db.tokens.select(
        F.explode(F.array(*[F.lit(v).cast("bigint") for v in venues])).alias("exchange_id"),
        "token_id",
        F.concat(F.col("symbol"), F.lit(quote)).alias("symbol"),
        F.lit(funding_interval).cast("smallint").alias("funding_interval"),
    ).where(F.char_length("symbol") <= 20)
    accepted = accept_first(
        candidates,
        ["exchange_id", "token_id"],
        [["exchange_id", "token_id"], ["exchange_id", "symbol"]],
        db.markets,
    )
    start = db.max_id("markets")
    rows = assign_ids(accepted, "market_id", [F.col("exchange_id"), F.col("token_id")], start)
    return rows.select(*_columns(MARKETS))


# -- funding rates and prices ------------------------------------------------


def stored_in_range(stored: DataFrame, candidates: DataFrame, column: str) -> DataFrame:
    """Stored rows whose ``column`` lies within the candidates' range of it.

    A key containing ``column`` can only collide inside that range, and the
    bounds become literals that Parquet statistics use to skip row groups,
    so a load reads the recent slice of history instead of all of it.
    """
    lo, hi = candidates.agg(F.min(F.unix_micros(column)), F.max(F.unix_micros(column))).first()
    if lo is None:
        return stored.limit(0)
    return stored.where(
        F.col(column).between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))
    )



def load_funding_rates(db: Tables, rate_feed: DataFrame) -> Load:
    """Rate versions as sent, resolved to every matching market; unresolved rows drop silently.

    Nothing closes older versions.  A row is skipped when its
    (market_id, effective_from) exists, or when it is current and its market
    already has a current row, stored or accepted earlier.
    """
    messages = feeds.distinct_messages(rate_feed, "rate_feed")
    resolved = feeds.resolve(messages, db)
    rate = F.round(F.col("rate_value"), 6)
    split = _tag(
        resolved,
        [
            ("null_rate", F.col("rate_value").isNull()),
            ("null_flag", F.col("is_current").isNull()),
            ("rate_range", ~rate.between(-1, 1)),
            ("period", F.col("effective_to").isNotNull() & ~(F.col("effective_to") > F.col("effective_from"))),
        ],
    ).checkpoint(eager=True)
    candidates = split.where(F.col("_rule").isNull()).select(
        "feed_id",
        "market_id",
        rate.cast("decimal(9,6)").alias("rate_value"),
        "effective_from",
        "effective_to",
        "is_current",
        F.when(F.col("is_current"), F.col("market_id")).alias("_current_market"),
    )
    rates = db.funding_rates
    stored = (
        stored_in_range(rates, candidates, "effective_from")
        .unionByName(rates.where(F.col("is_current") == F.lit(True)))
        .select(
            "market_id",
            "effective_from",
            F.when(F.col("is_current") == F.lit(True), F.col("market_id")).alias("_current_market"),
        )
    )
    accepted = accept_first(
        candidates,
        ["feed_id", "market_id"],
        [["market_id", "effective_from"], ["_current_market"]],
        stored,
    )
    start = db.max_id("funding_rates")
    rows = assign_ids(accepted, "funding_rate_id", [F.col("feed_id"), F.col("market_id")], start)
    rejected = _rejected(split.drop("market_id").dropDuplicates(["feed_id"]), "rate_feed", "funding_rate_load")
    return Load(rows.select(*_columns(FUNDING_RATES)), rejected)


def quote_time(feed: DataFrame) -> Column:
    """sent_at minus delay_ms milliseconds."""
    return F.timestamp_micros(F.unix_micros(F.col("sent_at")) - F.col("delay_ms") * F.lit(1000))


PRICE_LIMIT = Decimal(10) ** 12


def price_candidates(db: Tables, price_feed: DataFrame) -> DataFrame:
    """Resolved quotes with quote time and rounded price, tagged with ``_rule``."""
    messages = feeds.distinct_messages(price_feed, "price_feed")
    price = F.round(F.col("price"), 8)
    return _tag(
        feeds.resolve(messages, db),
        [
            ("null_price", F.col("price").isNull()),
            ("null_delay", F.col("delay_ms").isNull()),
            ("price_not_positive", ~(price > F.lit(0))),
            ("price_overflow", price >= F.lit(PRICE_LIMIT)),
        ],
    ).withColumn("_last_update", quote_time(price_feed)).withColumn("_price", price)


def quoted_prices(db: Tables, price_feed: DataFrame) -> DataFrame:
    """The newest accepted quote of each market, in the form in which price state is kept.

    Quotes have no tick id.  Their negative feed id stands in for it, so that at one instant a
    stored tick comes first and then the earliest message.
    """
    accepted = price_candidates(db, price_feed).where("_rule is null")
    return newest_ticks(accepted.select(
        "market_id", F.col("_last_update").alias("last_update"), (-F.col("feed_id")).alias("price_id"),
        F.col("_price").cast("decimal(20,8)").alias("price"),
    ))


def load_prices(db: Tables, price_feed: DataFrame, start: int | None = None) -> Load:
    """Quotes as price ticks, skipping (market_id, last_update) already stored or accepted."""
    split = price_candidates(db, price_feed).checkpoint(eager=True)
    candidates = split.where(F.col("_rule").isNull()).select(
        "feed_id",
        "market_id",
        F.col("_price").cast("decimal(20,8)").alias("price"),
        F.col("_last_update").alias("last_update"),
    )
    stored = stored_in_range(db.market_prices, candidates, "last_update")
    accepted = accept_first(
        candidates,
        ["feed_id", "market_id"],
        [["market_id", "last_update"]],
        stored.select("market_id", "last_update"),
    )
    first = db.max_id("market_prices") if start is None else start
    rows = assign_ids(accepted, "price_id", [F.col("feed_id"), F.col("market_id")], first)
    rejected = _rejected(
        split.drop("market_id", "_last_update", "_price").dropDuplicates(["feed_id"]),
        "price_feed",
        "price_load",
    )
    return Load(rows.select(*_columns(MARKET_PRICES)), rejected)


def strict_price_violations(db: Tables, price_feed: DataFrame) -> DataFrame:
    """(feed_id, rule) for every rule each quote breaks; an empty result means the batch may load.

    Unlike ``load_prices`` every rule is reported, unresolved quotes are
    violations, and a key repeated within the batch (a redelivered copy
    included) is a 'duplicate_key' for every quote that holds it.
    """
    price = F.round(F.col("price"), 8)
    resolved = feeds.with_resolution(price_feed, db)
    keys = feeds.market_keys(db).select("exchange_code", "token_symbol", "market_id")
    rows = resolved.join(keys, ["exchange_code", "token_symbol"], "left").withColumn(
        "last_update", quote_time(price_feed)
    )
    whole_key = F.col("market_id").isNotNull() & F.col("last_update").isNotNull()
    in_batch = (
        rows.where(whole_key).groupBy("market_id", "last_update").count()
        .where(F.col("count") > 1).select("market_id", "last_update", F.lit(True).alias("_in_batch"))
    )
    batch_keys = rows.where(whole_key).select("market_id", "last_update").distinct()
    in_store = (
        stored_in_range(db.market_prices, batch_keys, "last_update")
        .select("market_id", "last_update")
        .join(batch_keys, ["market_id", "last_update"], "left_semi")
        .distinct()
        .withColumn("_in_store", F.lit(True))
    )
    checked = rows.join(in_batch, ["market_id", "last_update"], "left").join(
        in_store, ["market_id", "last_update"], "left"
    )
    rules = [
        ("unresolved", ~F.col("_resolved")),
        ("null_price", F.col("price").isNull()),
        ("null_delay", F.col("delay_ms").isNull()),
        ("price_not_positive", ~(price > F.lit(0))),
        ("price_overflow", price >= F.lit(PRICE_LIMIT)),
        ("duplicate_key", F.col("_in_batch") | F.col("_in_store")),
    ]
    tags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules])
    return (
        checked.select("feed_id", F.explode(tags).alias("rule"))
        .where(F.col("rule").isNotNull())
        .distinct()
    )


def strict_price_rows(db: Tables, price_feed: DataFrame, start: int) -> DataFrame:
    """Every quote of a clean batch as a price tick, ids after ``start`` in feed order."""
    rows = feeds.resolve(price_feed, db).select(
        "feed_id",
        "market_id",
        F.round(F.col("price"), 8).cast("decimal(20,8)").alias("price"),
        quote_time(price_feed).alias("last_update"),
    )
    ids = assign_ids(rows, "price_id", [F.col("feed_id"), F.col("market_id")], start)
    return ids.select(*_columns(MARKET_PRICES))
