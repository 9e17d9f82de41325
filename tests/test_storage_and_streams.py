"""Conflict skipping, surrogate ids, the warehouse commit and stream restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from spreadscope.functions.ids import assign_ids
from spreadscope.operators import quality
from spreadscope.schema import ALL_TABLES, PRICE_FEED
from spreadscope.sources.tables import SchemaMismatch, read_table
from spreadscope.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 5, 28, 12, 0)


def test_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g")
    )
    outcomes = []
    for parts in (1, 3, 17):
        df = base.repartition(parts)
        ids = assign_ids(df, "new_id", [F.col("g"), F.col("k")], 100)
        outcomes.append(sorted((r.g, r.k, r.new_id) for r in ids.collect()))
    assert outcomes[0] == outcomes[1] == outcomes[2]
    ordered = [row[2] for row in outcomes[0]]
    assert ordered == list(range(101, 5101))


def test_failed_step_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    rows = spark.createDataFrame([(1, "Venue", "VEN", None)], ALL_TABLES["exchanges"])
    with wh.transaction() as tx:
        tx.append("exchanges", rows)
    with pytest.raises(RuntimeError):
        with wh.transaction() as tx:
            tx.append("exchanges", rows)
            raise RuntimeError("a later step failed")
    reopened = Warehouse(spark, root)
    assert reopened.version == 1
    assert reopened.read("exchanges").count() == 1


def test_schema_mismatch_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "exchange_id int, name string").write.parquet(f"{folder}/exchanges.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{folder}/exchanges.parquet", "exchanges")


def _price_world(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    tables = {
        "exchanges": [(1, "Alpha", "ALPHA", None)],
        "tokens": [(1, "BTC", "Bitcoin", "coin")],
        "markets": [(10, 1, 1, "BTCUSDT", 8)],
        "market_prices": [(1, 10, D("100"), T0 - dt.timedelta(hours=1))],
    }
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _quotes(ids, shift=0):
    # Quotes made up for the test; id 3 repeats id 2 exactly (a redelivery).
    out = []
    for i in ids:
        when = T0 + dt.timedelta(minutes=i if i != 3 else 2)
        fid = i if i != 3 else 2
        out.append((fid, "ALPHA", "BTC", D("100") + i, when, 0))
    out.append((99, "alpha", "BTC", D("1"), T0, 0))  # wrong case: unresolved
    return out


def test_cascade_leaves_no_new_orphans(spark, sf001):
    from spreadscope.sources.tables import folder_tables

    db = folder_tables(spark, sf001)
    reduced, removed = quality.cascade_delete(db, ["NUVOLA"], ["ZELQ"])
    before = {(r.table_name, r.rule, r.row_key) for r in quality.check_foreign_keys(db).collect()}
    after_db = db.replace(**reduced)
    after = {(r.table_name, r.rule, r.row_key) for r in quality.check_foreign_keys(after_db).collect()}
    assert after <= before
    assert removed.where(F.col("table_name") == "markets").count() > 0


def test_rate_folds_rewrite_only_changed_months(spark):
    from spreadscope.plans import loading
    from spreadscope.sources.warehouse import slice_of

    folder = tempfile.mkdtemp(prefix="seed-")
    month = [dt.datetime(2026, m, 10) for m in (1, 2, 3)]
    tables = {
        "exchanges": [(1, "Alpha", "ALPHA", None)],
        "tokens": [(1, "BTC", "Bitcoin", "coin")],
        "markets": [(10, 1, 1, "BTCUSDT", 8), (11, 1, 1, "BTC-PERP", 8)],
        "funding_rates": [
            (1, 10, D("0.0001"), month[0], month[1], False),
            (2, 10, D("0.0002"), month[1], month[2], False),
            (3, 10, D("0.0003"), month[2], None, True),
            (4, 11, D("0.0004"), month[0], None, True),
        ],
    }
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")

    def observation(feed_id, when, rate):
        # An observation made up for the test.
        row = (feed_id, "ALPHA", "BTC", D(rate), when, None, True, when)
        return spark.createDataFrame([row], ALL_TABLES["rate_feed"])

    first = observation(1, month[2] + dt.timedelta(days=1), "0.0005")
    second = observation(2, month[2] + dt.timedelta(days=2), "0.0006")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=folder)
    with wh.transaction() as tx:
        loading.scd2_apply_in(tx, first)
    sliced = wh.paths("funding_rates")
    assert sorted(slice_of(p) for p in sliced) == ["2026-01", "2026-02", "2026-03"]
    with wh.transaction() as tx:
        loading.scd2_apply_in(tx, second)
    after = wh.paths("funding_rates")
    assert {slice_of(p) for p in set(sliced) & set(after)} == {"2026-01", "2026-02"}

    whole = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=folder)
    with whole.transaction() as tx:
        loading.scd2_apply_in(tx, first.unionByName(second))
    columns = ["market_id", "rate_value", "effective_from", "effective_to", "is_current"]
    split = Counter(tuple(r) for r in wh.read("funding_rates").select(*columns).collect())
    joint = Counter(tuple(r) for r in whole.read("funding_rates").select(*columns).collect())
    assert split == joint and sum(split.values()) == 8


def test_strict_append_is_all_or_nothing(spark):
    from spreadscope.plans import loading

    seed = _price_world(spark)
    clean = spark.createDataFrame(
        [(1, "ALPHA", "BTC", D("101.123456789"), T0, 0), (2, "ALPHA", "BTC", D("102"), T0, 60000)], PRICE_FEED
    )
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=seed)
    assert loading.strict_append(wh, clean).count() == 0
    wh.refresh()
    prices = sorted((r.price_id, r.price) for r in wh.read("market_prices").collect())
    assert prices == [(1, D("100.00000000")), (2, D("101.12345679")), (3, D("102.00000000"))]

    # One quote of the batch is made up with an unknown venue, one repeats a stored key.
    dirty = clean.unionByName(
        spark.createDataFrame(
            [(3, "NOPE", "BTC", D("5"), T0, 0), (4, "ALPHA", "BTC", D("7"), T0 + dt.timedelta(hours=-1), 0)],
            PRICE_FEED,
        )
    )
    again = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=seed)
    got = {(r.feed_id, r.rule) for r in loading.strict_append(again, dirty).collect()}
    assert got == {(3, "unresolved"), (4, "duplicate_key")}
    again.refresh()
    assert again.version == 0 and again.read("market_prices").count() == 1


def test_quarantine_passes_loadable_rows_on_unchanged(spark, sf001):
    from spreadscope.plans import checks
    from spreadscope.sources.tables import folder_tables

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=sf001)
    held_ids = {r.feed_id for r in checks.quarantine_in(wh, "price_feed").collect()}
    feed = folder_tables(spark, sf001).price_feed
    loadable = Counter(tuple(r) for r in feed.collect() if r.feed_id not in held_ids)
    assert held_ids and max(loadable.values()) > 1  # redelivered copies pass too
    assert Counter(tuple(r) for r in wh.read("price_feed").select(*feed.columns).collect()) == loadable
    kept = [r.feed_id for r in wh.read("price_feed_rejected").collect()]
    assert len(kept) == len(held_ids) and set(kept) == held_ids


def test_market_data_load_adds_nothing_on_a_rerun(spark, sf001):
    from spreadscope.plans import loading

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=sf001)
    with wh.transaction() as tx:
        loading.market_data_load_in(tx)
    first = {t: wh.read(t).count() for t in ("exchanges", "tokens", "markets", "funding_rates", "market_prices")}
    with wh.transaction() as tx:
        loading.market_data_load_in(tx)
    second = {t: wh.read(t).count() for t in first}
    assert first == second
    rejected = wh.read("price_feed_rejected")
    assert rejected.count() == rejected.select("feed_id", "step").distinct().count()


def test_created_tables_and_row_loads(spark):
    from spreadscope.operators import rows
    from spreadscope.plans import loading

    wh = loading.create_tables(spark, tempfile.mkdtemp(prefix="wh-"))
    assert wh.version == 1
    assert all(wh.read(name).count() == 0 for name in ("exchanges", "markets", "funding_rates"))

    venues = spark.createDataFrame(
        [(1, "Alpha", "ALPHA", None), (2, "Alpha", "ALP", None), (3, "Beta", "BETA", "https://b.example")],
        "n long, name string, code string, api_url string",
    )
    tokens = spark.createDataFrame([(1, "BTC", "Bitcoin", "coin")], "n long, symbol string, name string, asset_type string")
    with wh.transaction() as tx:
        loading.load_dimensions(tx, venues, tokens, ["n"])
    assert sorted((r.exchange_id, r.code) for r in wh.read("exchanges").collect()) == [(1, "ALPHA"), (2, "BETA")]

    market = spark.createDataFrame([(1, 1, 1, "BTCUSDT", 8)], ALL_TABLES["markets"])
    with wh.transaction() as tx:
        loading.append_rows(tx, "markets", market)
    # A made-up batch: an unknown venue and an interval outside the allowed set.
    bad = spark.createDataFrame([(2, 9, 1, "BTC-PERP", 3)], ALL_TABLES["markets"])
    with pytest.raises(rows.BatchRejected) as failure:
        with wh.transaction() as tx:
            loading.append_rows(tx, "markets", bad)
    assert {v[1] for v in failure.value.violations} == {"fk(markets.exchange_id)", "funding_interval"}
    assert wh.read("markets").count() == 1

    rates = spark.createDataFrame(
        [(1, 1, D("0.0001"), T0, None), (2, 1, D("0.0002"), T0 + dt.timedelta(hours=8), None)],
        "n long, market_id long, rate_value decimal(9,6), effective_from timestamp, effective_to timestamp",
    )
    filled = rows.apply_defaults(rates, "funding_rates", T0)
    with wh.transaction() as tx:
        added = rows.insert_ignore(tx.tables(), "funding_rates", filled, ["n"])
        tx.append("funding_rates", added)
    kept = wh.read("funding_rates").collect()
    assert [(r.funding_rate_id, r.rate_value, r.is_current) for r in kept] == [(1, D("0.000100"), True)]

    # Made-up versions: the first is not current, the others would give market 1 more current rates.
    later = spark.createDataFrame(
        [(k, 1, D("0.0003"), T0 + dt.timedelta(hours=8 * k), None, k > 2) for k in (2, 3, 4)], ALL_TABLES["funding_rates"])
    with pytest.raises(rows.BatchRejected) as failure:
        with wh.transaction() as tx:
            loading.append_rows(tx, "funding_rates", later)
    assert failure.value.count == 2
    assert {v[1:] for v in failure.value.violations} == {("one_current", "3"), ("one_current", "4")}
    with wh.transaction() as tx:
        loading.append_rows(tx, "funding_rates", later.where("not is_current"))
    assert wh.read("funding_rates").count() == 2


def test_commit_moves_past_a_stopped_one(spark, sf001):
    import os

    from spreadscope.session import scratch_dir
    from spreadscope.sources.warehouse import Warehouse

    root = scratch_dir(spark, "stopped")
    wh = Warehouse(spark, root, sf001)
    venues = wh.tables().exchanges
    stored = venues.count()
    local = root.removeprefix("file:")
    os.makedirs(f"{local}/_manifest/version=1/_temporary")  # what a job that stopped while publishing leaves
    with wh.transaction() as tx:
        tx.append("exchanges", venues.limit(2))
    assert Warehouse(spark, root, sf001).tables().exchanges.count() == stored + 2
    assert Warehouse(spark, root, sf001).version == 2


def test_data_load_counts_what_was_stored_before(spark, sf001):
    from spreadscope.plans.loading import run_market_data_load
    from spreadscope.sources.tables import folder_tables

    db = folder_tables(spark, sf001)
    counts = {r.table_name: r for r in run_market_data_load(spark, sf001).collect()}
    assert all(r.rows_before == db[name].count() for name, r in counts.items())
    assert counts["market_prices"].rows_added > 0


def test_files_with_other_types_are_an_error(spark):
    import pytest

    from spreadscope.session import scratch_dir
    from spreadscope.sources.tables import SchemaMismatch, read_table

    folder = scratch_dir(spark, "mixed")
    spark.sql("select 1L token_id, 'A' symbol, 'a' name, 'coin' asset_type").write.parquet(folder)
    spark.sql("select 2 token_id, 'B' sign, 'b' name, 'coin' asset_type").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "tokens")
