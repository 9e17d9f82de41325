"""Declared schemas and integrity rules of the stored tables and the raw feeds.

Every table is read with one of these schemas; a file whose columns differ in
name or type is an error rather than a silent cast.  The rule lists below are
data that the quality jobs iterate over, so adding a rule is a one-line change.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(9, 6)
PRICE = T.DecimalType(20, 8)
PCT = T.DecimalType(12, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EXCHANGES = _schema(
    ("exchange_id", T.LongType()),
    ("name", T.StringType()),
    ("code", T.StringType()),
    ("api_url", T.StringType()),
)

TOKENS = _schema(
    ("token_id", T.LongType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("asset_type", T.StringType()),
)

MARKETS = _schema(
    ("market_id", T.LongType()),
    ("exchange_id", T.LongType()),
    ("token_id", T.LongType()),
    ("symbol", T.StringType()),
    ("funding_interval", T.ShortType()),
)

FUNDING_RATES = _schema(
    ("funding_rate_id", T.LongType()),
    ("market_id", T.LongType()),
    ("rate_value", RATE),
    ("effective_from", T.TimestampType()),
    ("effective_to", T.TimestampType()),
    ("is_current", T.BooleanType()),
)

MARKET_PRICES = _schema(
    ("price_id", T.LongType()),
    ("market_id", T.LongType()),
    ("price", PRICE),
    ("last_update", T.TimestampType()),
)

ARBITRAGE_OPPORTUNITIES = _schema(
    ("arbitrage_id", T.LongType()),
    ("market1_id", T.LongType()),
    ("market2_id", T.LongType()),
    ("calculated_at", T.TimestampType()),
    ("funding_rate1", RATE),
    ("funding_rate2", RATE),
    ("price1", PRICE),
    ("price2", PRICE),
    ("funding_spread", RATE),
    ("price_spread_pct", PCT),
    ("expected_profit_pct", PCT),
)

RATE_FEED = _schema(
    ("feed_id", T.LongType()),
    ("exchange_code", T.StringType()),
    ("token_symbol", T.StringType()),
    ("rate_value", T.DecimalType(12, 8)),
    ("effective_from", T.TimestampType()),
    ("effective_to", T.TimestampType()),
    ("is_current", T.BooleanType()),
    ("received_at", T.TimestampType()),
)

PRICE_FEED = _schema(
    ("feed_id", T.LongType()),
    ("exchange_code", T.StringType()),
    ("token_symbol", T.StringType()),
    ("price", T.DecimalType(24, 10)),
    ("sent_at", T.TimestampType()),
    ("delay_ms", T.LongType()),
)

LISTING_FEED = _schema(
    ("listing_id", T.LongType()),
    ("exchange_name", T.StringType()),
    ("exchange_code", T.StringType()),
    ("api_url", T.StringType()),
    ("token_symbol", T.StringType()),
    ("token_name", T.StringType()),
    ("asset_type", T.StringType()),
    ("market_symbol", T.StringType()),
    ("funding_interval", T.ShortType()),
    ("listed_at", T.TimestampType()),
)

# The six stored tables, in dependency order (parents first).
STORED = {
    "exchanges": EXCHANGES,
    "tokens": TOKENS,
    "markets": MARKETS,
    "funding_rates": FUNDING_RATES,
    "market_prices": MARKET_PRICES,
    "arbitrage_opportunities": ARBITRAGE_OPPORTUNITIES,
}

# Descriptions kept with the stored tables, as the source schema words them.
DESCRIPTIONS = {
    "funding_rates": "История funding rate по рынкам в формате SCD Type 2",
    "arbitrage_opportunities": "Рассчитанные потенциальные арбитражные возможности между рынками одного токена",
}

# The three raw feeds, as the load jobs receive them.
FEEDS = {
    "rate_feed": RATE_FEED,
    "price_feed": PRICE_FEED,
    "listing_feed": LISTING_FEED,
}

ALL_TABLES = {**STORED, **FEEDS}

# Surrogate key (first column) of every table.
ID_COLUMN = {name: schema.fields[0].name for name, schema in ALL_TABLES.items()}

# Columns that may hold null in a stored table; every other column is required.
NULLABLE = {
    "exchanges": {"api_url"},
    "tokens": {"asset_type"},
    "funding_rates": {"effective_to"},
}

# Declared unique keys besides the primary key, by rule name.
UNIQUE_KEYS = {
    "exchanges": [["name"], ["code"]],
    "tokens": [["symbol"]],
    "markets": [["exchange_id", "token_id"], ["exchange_id", "symbol"]],
    "funding_rates": [["market_id", "effective_from"]],
    "market_prices": [["market_id", "last_update"]],
    "arbitrage_opportunities": [["market1_id", "market2_id", "calculated_at"]],
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("markets", "exchange_id", "exchanges", "exchange_id"),
    ("markets", "token_id", "tokens", "token_id"),
    ("funding_rates", "market_id", "markets", "market_id"),
    ("market_prices", "market_id", "markets", "market_id"),
    ("arbitrage_opportunities", "market1_id", "markets", "market_id"),
    ("arbitrage_opportunities", "market2_id", "markets", "market_id"),
]

# Allowed values of the two enumerated columns.
ASSET_TYPES = ["coin", "stablecoin", "token"]
FUNDING_INTERVALS = [1, 4, 8, 12, 24]

# Length limits of text columns, in Unicode characters.
MAX_LENGTH = {
    ("exchanges", "name"): 100,
    ("exchanges", "code"): 10,
    ("exchanges", "api_url"): 255,
    ("tokens", "symbol"): 10,
    ("tokens", "name"): 50,
    ("tokens", "asset_type"): 20,
    ("markets", "symbol"): 20,
}

# Limits applied to the matching listing_feed columns before loading.
LISTING_LENGTHS = [
    ("exchange_name", 100),
    ("exchange_code", 10),
    ("api_url", 255),
    ("token_symbol", 10),
    ("token_name", 50),
    ("market_symbol", 20),
]

# Rejected feed messages, kept with the job step that rejected them and the
# first rule they break.
REJECTED = {
    f"{feed}_rejected": T.StructType(
        schema.fields
        + [T.StructField("step", T.StringType(), True), T.StructField("rule", T.StringType(), True)]
    )
    for feed, schema in FEEDS.items()
}

# Per-market state the streams keep up to date, one row per market, so a
# micro-batch never rescans all price history.
LATEST_PRICE_STATE = _schema(
    ("market_id", T.LongType()),
    ("last_update", T.TimestampType()),
    ("price_id", T.LongType()),
    ("price", PRICE),
)
CURRENT_RATE_STATE = _schema(
    ("market_id", T.LongType()),
    ("effective_from", T.TimestampType()),
    ("funding_rate_id", T.LongType()),
    ("rate_value", RATE),
)
# The first rate version of each market and month, for markets whose versions follow each other
# without faults; with it a fold finds the months that it has to read.
RATE_MONTH_STARTS = _schema(
    ("market_id", T.LongType()),
    ("month", T.StringType()),
    ("first_start", T.TimestampType()),
)
MARKET_STATE_TABLES = {
    "rate_month_starts": RATE_MONTH_STARTS,
    "latest_price_state": LATEST_PRICE_STATE,
    "current_rate_state": CURRENT_RATE_STATE,
}
