"""Jobs that change the stored tables: refresh, loads, history, deletes.

Every job opens a warehouse whose first version is the given folder (read
only, never copied) and whose writes go to a fresh folder below the
session's checkpoint folder.  A job's writes are published in one commit,
so a failing step leaves the tables as they were.  Jobs return what they
wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscope.functions.ids import assign_ids
from spreadscope.operators import feeds, history, ingest, quality, refresh, state
from spreadscope.operators import rows as row_loads
from spreadscope.schema import DESCRIPTIONS, FEEDS, ID_COLUMN, STORED
from spreadscope.session import configure, scratch_dir
from spreadscope.sources.tables import Tables, folder_tables
from spreadscope.sources.warehouse import Transaction, Warehouse, market_group, month_of

RUN_TIME = dt.datetime(2026, 6, 1, 0, 0, tzinfo=dt.timezone.utc)
GENERATED_VENUES = ["TAMSIN", "KORVEX"]
GENERATED_QUOTE = "USDX"
GENERATED_INTERVAL = 8
DELETED_VENUES = ["NUVOLA"]
DELETED_TOKENS = ["ZELQ"]


def open_warehouse(spark: SparkSession, folder: str, label: str = "store") -> Warehouse:
    """A warehouse seeded with the tables of ``folder``, writing below the checkpoint folder."""
    configure(spark)
    return Warehouse(spark, scratch_dir(spark, label), seed=folder)


def keep_rejected(tx: Transaction, feed: str, rejected: DataFrame) -> None:
    """Append rejected messages to ``<feed>_rejected``, skipping ids already kept by the same step."""
    table, key = f"{feed}_rejected", ID_COLUMN[feed]
    low, high = rejected.agg(F.min(key), F.max(key)).first()
    if low is not None:
        # The range is a pushed filter, so a batch is not compared with everything kept before.
        kept = tx.read(table).where(F.col(key).between(low, high)).select(key, "step")
        tx.append(table, rejected.join(kept, [key, "step"], "left_anti"))


# -- table creation and row loads ---------------------------------------------


def create_tables(spark: SparkSession, root: str, feeds: str | None = None) -> Warehouse:
    """A warehouse at ``root`` with the six tables, empty and described, in place of any earlier ones.

    ``feeds`` names a folder whose three feeds the warehouse may read.
    """
    configure(spark)
    wh = Warehouse(spark, root)
    with wh.transaction() as tx:
        for name, schema in STORED.items():
            tx.replace(name, spark.createDataFrame([], schema))
            tx.describe(name, DESCRIPTIONS.get(name))
        for feed in FEEDS if feeds else ():
            tx.link(feed, f"{feeds.rstrip('/')}/{feed}.parquet")
    return wh


def table_report(wh: Warehouse) -> DataFrame:
    """Name, number of rows and description of each of the six tables."""
    def line(name: str) -> DataFrame:
        text = F.lit(wh.description(name)).cast("string").alias("description")
        return wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", text)

    return reduce(DataFrame.unionByName, [line(name) for name in STORED])


def run_create_load_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Start from nothing: create the tables, load all three feeds, run the first refresh, report the tables."""
    wh = create_tables(spark, scratch_dir(spark, "from-nothing"), feeds=folder)
    with wh.transaction() as tx:
        market_data_load_in(tx)
        refresh_in(tx, RUN_TIME)
    return table_report(wh)


def append_rows(tx: Transaction, table: str, batch: DataFrame) -> DataFrame:
    """Append a batch that already has ids, all or nothing: any broken rule raises BatchRejected."""
    violations = row_loads.batch_violations(tx.tables(), table, batch).checkpoint(eager=True)
    count = violations.count()
    if count:
        raise row_loads.BatchRejected(table, count, [tuple(r) for r in violations.take(20)])
    return tx.append(table, batch)


def load_dimensions(tx: Transaction, exchanges: DataFrame, tokens: DataFrame, order: list[str]) -> None:
    """Venue and token rows, skipping any that collide on a unique key; first wins in ``order``."""
    tx.append("exchanges", row_loads.insert_ignore(tx.tables(), "exchanges", exchanges, order))
    tx.append("tokens", row_loads.insert_ignore(tx.tables(), "tokens", tokens, order))


# -- refresh and report -------------------------------------------------------


def refresh_in(tx: Transaction, calculated_at: dt.datetime, market_state: DataFrame | None = None) -> DataFrame:
    refresh.reject_repeated_run(tx.tables(), calculated_at)
    rows = refresh.refresh_rows(tx.tables(), calculated_at, market_state)
    return tx.append("arbitrage_opportunities", rows)


def run_refresh_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "refresh")
    with wh.transaction() as tx:
        added = refresh_in(tx, RUN_TIME)
    return added


def run_opportunity_report(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return refresh.opportunity_report(folder_tables(spark, folder))


def run_opportunity_summary(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return refresh.opportunity_summary(folder_tables(spark, folder))


def run_refresh_and_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "refresh-report")
    with wh.transaction() as tx:
        refresh_in(tx, RUN_TIME)
    return refresh.opportunity_report(wh.tables())


# -- listings ----------------------------------------------------------------


def listing_ingest_in(tx: Transaction, listings: DataFrame, streaming: bool = False) -> DataFrame:
    """Venues, then tokens, then markets; returns the added markets with their names."""
    venues = ingest.load_exchanges(tx.tables(), listings)
    tx.append("exchanges", venues.accepted)
    keep_rejected(tx, "listing_feed", venues.rejected)
    venue_ids = venues.accepted.select("exchange_id", "listing_id")
    tokens = ingest.load_tokens(tx.tables(), listings)
    tx.append("tokens", tokens.accepted)
    keep_rejected(tx, "listing_feed", tokens.rejected)
    token_ids = tokens.accepted.select("token_id", "listing_id")
    markets = ingest.load_listed_markets(
        tx.tables(),
        listings,
        venue_ids if streaming else None,
        token_ids if streaming else None,
    )
    added = tx.append("markets", markets.accepted)
    keep_rejected(tx, "listing_feed", markets.rejected)
    names = markets.accepted.select("market_id", "exchange_code", "token_symbol")
    return added.join(names, "market_id").select(
        "exchange_code",
        "token_symbol",
        F.col("symbol").alias("market_symbol"),
        "funding_interval",
    )


def run_exchange_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "exchange-load")
    with wh.transaction() as tx:
        load = ingest.load_exchanges(tx.tables(), tx.read("listing_feed"))
        added = tx.append("exchanges", load.accepted)
        keep_rejected(tx, "listing_feed", load.rejected)
    return added


def run_token_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "token-load")
    with wh.transaction() as tx:
        load = ingest.load_tokens(tx.tables(), tx.read("listing_feed"))
        added = tx.append("tokens", load.accepted)
        keep_rejected(tx, "listing_feed", load.rejected)
    return added


def run_market_listing_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "market-load")
    with wh.transaction() as tx:
        load = ingest.load_listed_markets(tx.tables(), tx.read("listing_feed"))
        added = tx.append("markets", load.accepted)
        keep_rejected(tx, "listing_feed", load.rejected)
    return added


def run_market_generation(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "market-generation")
    with wh.transaction() as tx:
        rows = ingest.generate_markets(
            tx.tables(), GENERATED_VENUES, GENERATED_QUOTE, GENERATED_INTERVAL
        )
        added = tx.append("markets", rows)
    return added


def run_listing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "listing-ingest")
    with wh.transaction() as tx:
        added = listing_ingest_in(tx, tx.read("listing_feed"))
    return added


# -- rates and prices --------------------------------------------------------


def run_funding_rate_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "rate-load")
    with wh.transaction() as tx:
        load = ingest.load_funding_rates(tx.tables(), tx.read("rate_feed"))
        added = tx.append("funding_rates", load.accepted)
        keep_rejected(tx, "rate_feed", load.rejected)
    return added


def backfill_rates_in(tx: Transaction, rate_feed: DataFrame) -> DataFrame:
    """Append the newest observed rate of every market without a current one; other columns take their defaults."""
    db = tx.tables()
    found = row_loads.apply_defaults(history.missing_current_rates(db, rate_feed), "funding_rates", RUN_TIME)
    return tx.append("funding_rates", assign_ids(found, "funding_rate_id", [F.col("market_id")], db.max_id("funding_rates")))


def run_missing_rate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "rate-backfill")
    with wh.transaction() as tx:
        added = backfill_rates_in(tx, tx.read("rate_feed"))
    return added


def price_load_in(tx: Transaction, quotes: DataFrame) -> DataFrame:
    load = ingest.load_prices(tx.tables(), quotes)
    added = tx.append("market_prices", load.accepted)
    keep_rejected(tx, "price_feed", load.rejected)
    return added


def run_price_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "price-load")
    with wh.transaction() as tx:
        added = price_load_in(tx, tx.read("price_feed"))
    return added


def strict_append(wh: Warehouse, quotes: DataFrame) -> DataFrame:
    """Appends ``quotes`` as one batch when no quote breaks a rule; returns the violations."""
    db = wh.tables()
    violations = ingest.strict_price_violations(db, quotes).checkpoint(eager=True)
    if violations.isEmpty():
        with wh.transaction() as tx:
            start = db.max_id("market_prices")
            tx.append("market_prices", ingest.strict_price_rows(db, quotes, start))
    return violations


def run_price_strict_append(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the whole price batch; the batch is appended only when there are none."""
    wh = open_warehouse(spark, folder, "price-strict")
    return strict_append(wh, wh.tables().price_feed)


def run_surrogate_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    db = folder_tables(spark, folder)
    messages = feeds.distinct_messages(db.price_feed, "price_feed").select("feed_id", "sent_at")
    start = db.max_id("market_prices")
    ids = ingest.assign_ids(messages, "new_id", [F.col("sent_at"), F.col("feed_id")], start)
    return ids.select("feed_id", "new_id")


def run_market_data_load(spark: SparkSession, folder: str) -> DataFrame:
    """All three feeds into the tables in dependency order; one row of counts per table."""
    wh = open_warehouse(spark, folder, "market-data-load")
    before = wh.tables()
    with wh.transaction() as tx:
        loads = market_data_load_in(tx)
    after = wh.tables()
    return load_summary(before, after, loads)


def market_data_load_in(tx: Transaction) -> dict[str, DataFrame]:
    """Runs the listing, rate and price loads; returns the rejects of each step by table."""
    listings = tx.read("listing_feed")
    rejects = {}
    venues = ingest.load_exchanges(tx.tables(), listings)
    tx.append("exchanges", venues.accepted)
    rejects["exchanges"] = venues.rejected
    tokens = ingest.load_tokens(tx.tables(), listings)
    tx.append("tokens", tokens.accepted)
    rejects["tokens"] = tokens.rejected
    markets = ingest.load_listed_markets(tx.tables(), listings)
    tx.append("markets", markets.accepted)
    rejects["markets"] = markets.rejected
    rates = ingest.load_funding_rates(tx.tables(), tx.read("rate_feed"))
    tx.append("funding_rates", rates.accepted)
    rejects["funding_rates"] = rates.rejected
    prices = ingest.load_prices(tx.tables(), tx.read("price_feed"))
    tx.append("market_prices", prices.accepted)
    rejects["market_prices"] = prices.rejected
    for table, rejected in rejects.items():
        feed = "listing_feed" if table in ("exchanges", "tokens", "markets") else table_feed(table)
        keep_rejected(tx, feed, rejected)
    return rejects


def table_feed(table: str) -> str:
    return {"funding_rates": "rate_feed", "market_prices": "price_feed"}.get(table, "listing_feed")


def load_summary(before: Tables, after: Tables, rejects: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, rejected in rejects.items():
        feed_key = ID_COLUMN[table_feed(table)]
        name = F.lit(table).alias("table_name")
        counts = (
            before[table].agg(name, F.count(F.lit(1)).alias("rows_before"))
            .join(after[table].agg(name, F.count(F.lit(1)).alias("_rows_after")), "table_name")
            .join(rejected.agg(name, F.countDistinct(feed_key).alias("rows_rejected")), "table_name")
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.col("rows_before").cast("bigint"),
                (F.col("_rows_after") - F.col("rows_before")).cast("bigint").alias("rows_added"),
                F.col("rows_rejected").cast("bigint"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


# -- funding-rate history ----------------------------------------------------


def scd2_apply_in(tx: Transaction, rate_feed: DataFrame) -> DataFrame:
    """Folds observations into funding_rates; returns the versions read and added, as they are now.

    Markets folded before are listed in ``rate_month_starts``; of these only the months next to an
    observation are read and, where a version changed, rewritten.  A market's first fold reads all
    of its versions, as they may overlap or leave gaps.  The first fold over a table that is not
    stored by month rewrites it whole, once.
    """
    db = tx.tables()
    forget_stale_starts(tx)
    observations = history.rate_observations(db, rate_feed).checkpoint(eager=True)
    touched = observations.select("market_id").distinct()
    if not tx.sliced("funding_rates"):
        new_history = history.scd2_apply(db, rate_feed).checkpoint(eager=True)
        tx.replace("funding_rates", history.merged_history(db, new_history), new_rows=new_history)
        keep_month_starts(tx, history.month_starts(new_history))
        return new_history

    starts = tx.read("rate_month_starts").join(touched, "market_id", "left_semi").checkpoint(eager=True)
    months = history.months_to_read(observations, starts)
    folded_before = starts.select("market_id").distinct()
    stored = tx.read_slices("funding_rates", months).join(folded_before, "market_id", "left_semi")
    first_folds = touched.join(folded_before, "market_id", "left_anti")
    if not first_folds.isEmpty():
        stored = stored.unionByName(db.funding_rates.join(first_folds, "market_id", "left_semi"))
    unread = starts.where(~F.col("month").isin(months))
    next_id = db.max_id("funding_rates")
    new_history = history.fold_observations(stored, observations, unread, next_id).checkpoint(eager=True)

    changed = history.changed_starts(stored, new_history)
    rewritten = sorted(r[0] for r in changed.select(month_of("effective_from").alias("m")).distinct().collect())
    if rewritten:
        month = month_of("effective_from")
        replaced = new_history.select("market_id", month.alias("_month")).union(stored.select("market_id", month)).distinct()
        others = tx.read_slices("funding_rates", rewritten).withColumn("_month", month).join(replaced, ["market_id", "_month"], "left_anti")
        fresh = new_history.where(month.isin(rewritten))
        tx.replace_slices("funding_rates", rewritten, others.select(*fresh.columns).unionByName(fresh), new_rows=new_history)
    keep_month_starts(tx, history.month_starts(new_history).unionByName(unread))
    return new_history


def forget_stale_starts(tx: Transaction) -> None:
    """Empty ``rate_month_starts`` if another job has changed funding_rates since the last fold."""
    if tx.marker("folded:funding_rates") != _listing(tx, "funding_rates"):
        tx.replace("rate_month_starts", tx.read("rate_month_starts").limit(0))


def keep_month_starts(tx: Transaction, starts: DataFrame) -> None:
    """Replace the month starts of the markets in ``starts``, and note which files they describe."""
    update_market_rows(tx, "rate_month_starts", starts)
    tx.set_marker("folded:funding_rates", _listing(tx, "funding_rates"))


def _listing(tx: Transaction, table: str) -> str:
    return hashlib.sha256("\n".join(tx.paths(table)).encode()).hexdigest()


def update_market_rows(
    tx: Transaction, table: str, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None
) -> None:
    """Put ``changes`` in place of their markets' rows in a table that holds state by market.

    ``merge``, if given, makes the new rows from the stored rows of these markets and the
    changes.  Only the groups of markets that the changes belong to are read and written.
    """
    changes = changes.checkpoint(eager=True)
    groups = sorted(r[0] for r in changes.select(market_group()).distinct().collect())
    if not groups:
        return
    stored, markets = tx.read_slices(table, groups), changes.select("market_id").distinct()
    rows = merge(stored.join(markets, "market_id", "left_semi"), changes) if merge else changes
    others = stored.join(markets, "market_id", "left_anti")
    tx.replace_slices(table, groups, others.select(*stored.columns).unionByName(rows.select(*stored.columns)))


def rate_rejects(tx: Transaction, rate_feed: DataFrame, step: str) -> DataFrame:
    """Rate messages that cannot become history observations, with the first rule they break."""
    split = feeds.with_resolution(feeds.distinct_messages(rate_feed, "rate_feed"), tx.tables())
    rate = F.round(F.col("rate_value"), 6)
    rule = feeds.first_failure(
        [
            ("unresolved", ~F.col("_resolved")),
            ("null_rate", F.col("rate_value").isNull()),
            ("rate_range", ~rate.between(-1, 1)),
        ]
    )
    return (
        split.withColumn("rule", rule)
        .where(F.col("rule").isNotNull())
        .drop("_resolved")
        .withColumn("step", F.lit(step))
    )


def price_load_with_state(tx: Transaction, quotes: DataFrame) -> DataFrame:
    """price_load, then the per-market newest price advanced by the added ticks."""
    ensure_market_state(tx)
    added = price_load_in(tx, quotes)
    update_market_rows(tx, "latest_price_state", state.newest_ticks(added), state.advance_latest_prices)
    return added


def scd2_apply_with_state(tx: Transaction, rate_feed: DataFrame) -> DataFrame:
    """scd2_apply, then the per-market current rate of the re-chained markets."""
    ensure_market_state(tx)
    new_history = scd2_apply_in(tx, rate_feed)
    update_market_rows(tx, "current_rate_state", new_history.where("is_current"))
    return new_history


def ensure_market_state(tx: Transaction) -> None:
    """Build the per-market state tables from the stored tables, once."""
    ensure_price_state(tx)
    if not tx.has("current_rate_state"):
        tx.replace("current_rate_state", state.current_rate_rows(tx.tables()))


def ensure_price_state(tx: Transaction) -> None:
    if not tx.has("latest_price_state"):
        tx.replace("latest_price_state", state.latest_price_rows(tx.tables()))


def maintained_state(tx_or_wh) -> DataFrame:
    """Market state from the maintained per-market tables."""
    db = tx_or_wh.tables()
    return state.state_from_parts(db, tx_or_wh.read("current_rate_state"), tx_or_wh.read("latest_price_state"))


def run_scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, "scd2-apply")
    with wh.transaction() as tx:
        new_history = scd2_apply_in(tx, tx.read("rate_feed"))
    touched = new_history.select("market_id").distinct()
    rates = wh.tables().funding_rates
    return rates.join(touched, "market_id", "left_semi").select(*rates.columns)


def run_scd2_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    db = folder_tables(spark, folder)
    target = scratch_dir(spark, "scd2-rebuild")
    history.scd2_rebuild(db, db.rate_feed).sortWithinPartitions("market_id", "effective_from").write.parquet(
        target
    )
    return spark.read.parquet(target)


def run_ingest_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """New prices, then rolled-forward rates, then the refresh; all published together."""
    wh = open_warehouse(spark, folder, "ingest-refresh")
    with wh.transaction() as tx:
        price_load_in(tx, tx.read("price_feed"))
        rates = tx.read("rate_feed")
        keep_rejected(tx, "rate_feed", rate_rejects(tx, rates, "scd2_apply"))
        scd2_apply_in(tx, rates)
        added = refresh_in(tx, RUN_TIME)
    return added


# -- deletes -----------------------------------------------------------------


def run_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Removes the configured venues and tokens and all dependants; returns removed rows."""
    wh = open_warehouse(spark, folder, "cascade-delete")
    db = wh.tables()
    reduced, removed = quality.cascade_delete(db, DELETED_VENUES, DELETED_TOKENS)
    with wh.transaction() as tx:
        for table in STORED:
            tx.replace(table, reduced[table])
    return removed
