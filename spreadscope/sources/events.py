"""Market state derived from the shared ``events`` table by a fixed mapping.

The mapping gives smoke and correctness runs realistic market state from a
generic event log: each event type is a venue (code = type upper-cased, ids
from 1 in binary order), each user a token (symbol 'T' + six-digit id), and
every non-ERROR venue lists every token.  A market's last event (greatest ts,
then highest event_id) sets its rate to (k - 50) * 0.00001, k read from
props ``{"k": n}``, and its price to 100 + user_id mod 50 + 0.001 * value
(value rounded half away from zero to 2 places).  Events with a missing
field or malformed props are ignored; identical repeated rows count once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscope.operators.state import STATE_COLUMNS, top_per_key

EXCLUDED_VENUE = "ERROR"
MARKET_STRIDE = 1_000_000
PROPS_PATTERN = r'^\{"k": (\d{1,2})\}$'


def usable_events(events: DataFrame) -> DataFrame:
    k = F.regexp_extract("props", PROPS_PATTERN, 1)
    return (
        events.where(
            F.col("ts").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("event_type").isNotNull()
            & F.col("value").isNotNull()
            & F.col("props").rlike(PROPS_PATTERN)
        )
        .withColumn("k", k.cast("int"))
        .dropDuplicates(["event_id", "ts", "user_id", "event_type", "value", "props"])
    )


def venues(events: DataFrame) -> DataFrame:
    """(event_type, exchange_id, exchange): one venue per distinct event type."""
    types = events.select("event_type").distinct()
    # Distinct event types are a handful; numbering them needs one ordered pass.
    return types.select(
        "event_type",
        F.row_number().over(Window.orderBy("event_type")).cast("bigint").alias("exchange_id"),
        F.upper("event_type").alias("exchange"),
    )


def events_market_state(events: DataFrame) -> DataFrame:
    """(market_id, exchange, token, rate_value, price) per market with an event."""
    usable = usable_events(events)
    listed = usable.join(venues(usable), "event_type").where(
        F.col("exchange") != F.lit(EXCLUDED_VENUE)
    )
    last = top_per_key(
        listed,
        ["exchange_id", "user_id"],
        ["ts", "event_id"],
    )
    user = F.col("user_id").cast("string")
    value = F.round(F.col("value").cast("decimal(20,6)"), 2)
    return last.select(
        ((F.col("exchange_id") - 1) * F.lit(MARKET_STRIDE) + F.col("user_id") + 1).cast("bigint").alias("market_id"),
        "exchange",
        F.concat(F.lit("T"), F.lpad(user, F.greatest(F.length(user), F.lit(6)), F.lit("0"))).alias("token"),
        ((F.col("k") - 50) * F.lit(Decimal("0.00001"))).cast("decimal(9,6)").alias("rate_value"),
        (F.lit(100) + F.pmod(F.col("user_id"), F.lit(50)) + F.lit(Decimal("0.001")) * value)
        .cast("decimal(20,8)")
        .alias("price"),
    ).select(*STATE_COLUMNS)
