"""Data-quality jobs: integrity checks, audits, quarantines and the read report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscope.operators import feeds, quality
from spreadscope.plans.loading import open_warehouse
from spreadscope.schema import ID_COLUMN
from spreadscope.session import configure
from spreadscope.sources.tables import Tables, folder_tables, read_report
from spreadscope.sources.warehouse import Warehouse


def _open(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return folder_tables(spark, folder)


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_open(spark, folder))


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_open(spark, folder))


def run_check_one_current(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_one_current(_open(spark, folder))


def run_check_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rules(_open(spark, folder))


def run_check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_open(spark, folder))


def run_check_types(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.check_types(_open(spark, folder))


def run_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.integrity_report(_open(spark, folder))


def run_opportunity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.opportunity_audit(_open(spark, folder))


def run_scd2_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.scd2_audit(_open(spark, folder))


def run_read_tables(spark: SparkSession, folder: str) -> DataFrame:
    return read_report(_open(spark, folder))


def quarantine(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Split a feed in a new warehouse seeded from ``folder``; see ``quarantine_in``."""
    return quarantine_in(open_warehouse(spark, folder, f"{feed}-quarantine"), feed)


def quarantine_in(wh: Warehouse, feed: str) -> DataFrame:
    """Split a feed: quarantined messages (with their rule) and loadable ones are both written.

    The loadable rows replace the feed in the warehouse unchanged, copies of
    redelivered messages included; returns (id, rule) of the quarantined
    messages, which are kept once each.
    """
    key = ID_COLUMN[feed]
    with wh.transaction() as tx:
        split = feeds.split_feed(tx.read(feed), feed, tx.tables()).checkpoint(eager=True)
        held = feeds.distinct_messages(split.where(F.col("_rule").isNotNull()), feed)
        tx.append(
            f"{feed}_rejected",
            held.withColumn("step", F.lit("quarantine")).withColumnRenamed("_rule", "rule"),
        )
        tx.replace(feed, split.where(F.col("_rule").isNull()).drop("_rule"))
    return wh.read(f"{feed}_rejected").select(key, "rule")


def run_rate_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(spark, folder, "rate_feed")


def run_price_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(spark, folder, "price_feed")


def run_listing_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(spark, folder, "listing_feed")
