"""Jobs over market state derived from the shared events table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscope.operators import pairs, refresh
from spreadscope.schema import ARBITRAGE_OPPORTUNITIES
from spreadscope.session import configure, scratch_dir
from spreadscope.sources.events import events_market_state

EVENTS_RUN_TIME = dt.datetime(2024, 2, 1, 0, 0, tzinfo=dt.timezone.utc)


def _state(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return events_market_state(spark.read.parquet(f"{folder.rstrip('/')}/events.parquet"))


def run_events_market_state(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder)


def run_events_ranked_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.ranked_opportunities(_state(spark, folder))


def run_events_refresh_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh run into an empty opportunity table, written and read back."""
    rows = refresh.with_arbitrage_ids(refresh.profitable_rows(_state(spark, folder), EVENTS_RUN_TIME), 0)
    target = scratch_dir(spark, "events-opportunities")
    columns = [F.col(f.name).cast(f.dataType) for f in ARBITRAGE_OPPORTUNITIES.fields]
    rows.select(*columns).write.parquet(target)
    return spark.read.schema(ARBITRAGE_OPPORTUNITIES).parquet(target)
