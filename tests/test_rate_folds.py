"""Rate folds in many steps equal a plain loop over everything, and read only the months they need."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spreadscope.operators import ingest
from spreadscope.plans import loading
from spreadscope.schema import ALL_TABLES
from spreadscope.session import scratch_dir
from spreadscope.sources.warehouse import Warehouse, slice_of

START = dt.datetime(2026, 1, 1)
MARKETS = [10, 11, 12]


def seed(spark, versions) -> str:
    folder = scratch_dir(spark, "seed")
    tables = {
        "exchanges": [(1, "Alpha", "ALPHA", None)],
        "tokens": [(k, f"T{k}", f"Token {k}", "coin") for k in MARKETS],
        "markets": [(k, 1, k, f"T{k}USDT", 8) for k in MARKETS],
        "funding_rates": versions,
    }
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def observations(spark, rows):
    """Messages made up for the tests, from (feed_id, market, hour, rate)."""
    made = [(i, "ALPHA", f"T{m}", D(rate), START + dt.timedelta(hours=h), None, True, START) for i, m, h, rate in rows]
    return spark.createDataFrame(made, ALL_TABLES["rate_feed"]).coalesce(1)


def folded(stored, observed):
    """Every market's versions as (market, start, rate, end, current); stored rows win, then the lowest id."""
    by_start = {}
    for source, rows in enumerate((stored, observed)):
        for number, market, start, rate in sorted(rows):
            by_start.setdefault((market, start), (source, number, rate))
    keys, touched = sorted(by_start), {m for _, m, _, _ in observed}
    ends = {k: n[1] if n and n[0] == k[0] else None for k, n in zip(keys, [*keys[1:], None], strict=True)}
    return {(*k, by_start[k][2], ends[k], ends[k] is None) for k in keys if k[0] in touched}


def test_many_folds_equal_one_loop(spark):
    draw = random.Random(6)
    hours = lambda h: START + dt.timedelta(hours=h)
    # Overlapping, repeated and wrongly flagged versions, over half a year.
    versions = [(k, draw.choice(MARKETS[:2]), D(k) / 10000, hours(draw.randrange(0, 4300, 8)), hours(draw.randrange(0, 4300, 8)), k % 2 == 0) for k in range(1, 60)]
    wh = Warehouse(spark, scratch_dir(spark, "folds"), seed(spark, versions))
    rows = [(i, draw.choice(MARKETS), draw.randrange(0, 4800, 8), f"0.00{draw.randrange(10, 99)}") for i in range(1, 41)]
    for part in (rows[:3], rows[3:10], rows[10:11], rows[11:]):
        with wh.transaction() as tx:
            loading.scd2_apply_in(tx, observations(spark, part))
    want = folded([(n, m, s, r) for n, m, r, s, _, _ in versions], [(i, m, hours(h), D(r)) for i, m, h, r in rows])
    got = wh.read("funding_rates").collect()
    assert {(r.market_id, r.effective_from, r.rate_value, r.effective_to, r.is_current) for r in got} == want
    assert len(got) == len(want) == len({r.funding_rate_id for r in got})


def test_a_fold_opens_only_the_months_next_to_its_observations(spark, monkeypatch):
    versions = [(k, 10, D("0.0001") * k, dt.datetime(2026, k, 5), None, False) for k in range(1, 7)]
    wh = Warehouse(spark, scratch_dir(spark, "bounded"), seed(spark, versions))
    with wh.transaction() as tx:
        loading.scd2_apply_in(tx, observations(spark, [(1, 10, 0, "0.0009")]))
    opened, read = set(), Warehouse.read

    def watched(self, name, paths=None):
        found = read(self, name, paths)
        if name == "funding_rates":
            opened.update(slice_of(p) for p in (self.paths(name) if paths is None else paths))
        return found

    with wh.transaction() as tx:
        late = observations(spark, [(2, 10, 24 * 60, "0.0008")])  # 2 March: before that month's first version
        tables = tx.tables()
        monkeypatch.setattr(tx, "tables", lambda: tables.replace(funding_rates=None))  # the whole table is not to be used
        monkeypatch.setattr(type(tables), "max_id", lambda self, name: 100)
        monkeypatch.setattr(Warehouse, "read", watched)
        loading.scd2_apply_in(tx, late)
    monkeypatch.undo()
    assert opened == {"2026-02", "2026-03"}
    rows = wh.read("funding_rates").where("month(effective_from) in (2, 3)").orderBy("effective_from").collect()
    assert [(r.effective_from.day, r.effective_to.month) for r in rows] == [(5, 3), (2, 3), (5, 4)]


def test_a_load_between_folds_is_noticed(spark):
    """A version that another job appends is chained by the next fold of its market."""
    wh = Warehouse(spark, scratch_dir(spark, "between"), seed(spark, [(1, 10, D("0.0001"), START, None, True)]))
    with wh.transaction() as tx:
        loading.scd2_apply_in(tx, observations(spark, [(1, 10, 8, "0.0002")]))
    with wh.transaction() as tx:
        other = spark.createDataFrame([(50, 10, D("0.0005"), START + dt.timedelta(hours=4), None, False)], ALL_TABLES["funding_rates"])
        tx.append("funding_rates", other)
    with wh.transaction() as tx:
        loading.scd2_apply_in(tx, observations(spark, [(2, 10, 2000, "0.0003")]))
    rows = wh.read("funding_rates").orderBy("effective_from").collect()
    assert [r.effective_to for r in rows] == [r.effective_from for r in rows[1:]] + [None]


def test_given_files_are_checked_once(spark, monkeypatch):
    folder = seed(spark, [(1, 10, D("0.0001"), START, None, True)])
    root = scratch_dir(spark, "checked")
    first = Warehouse(spark, root, folder)
    with first.transaction() as tx:
        tx.append("markets", tx.read("markets").limit(0))

    def refuse(*_):
        raise AssertionError("the footers were read again")

    monkeypatch.setattr("spreadscope.sources.warehouse.read_table", refuse)
    assert first.read("markets").count() == Warehouse(spark, root, folder).read("markets").count() == 3


def test_tables_created_from_nothing(spark, sf001):
    report = loading.run_create_load_and_refresh(spark, sf001).collect()
    assert [r.table_name for r in report] == ["exchanges", "tokens", "markets", "funding_rates", "market_prices", "arbitrage_opportunities"]
    assert {r.table_name for r in report if r.description} == {"funding_rates", "arbitrage_opportunities"}
    names, codes = set(), set()  # venues, message by message
    for m in spark.read.parquet(f"{sf001}/listing_feed.parquet").dropDuplicates(["listing_id"]).orderBy("listing_id").collect():
        sound = m.exchange_name and m.exchange_code and len(m.exchange_name) <= 100 and len(m.exchange_code) <= 10 and len(m.api_url or "") <= 255
        if sound and m.exchange_name not in names and m.exchange_code not in codes:
            names.add(m.exchange_name)
            codes.add(m.exchange_code)
    counts = {r.table_name: r.row_count for r in report}
    assert counts.pop("exchanges") == len(names)
    assert all(n > 0 for table, n in counts.items() if table != "arbitrage_opportunities")  # no pair of so few need pay


def test_tables_are_created_anew(spark, sf001):
    root = scratch_dir(spark, "anew")
    wh = loading.create_tables(spark, root, feeds=sf001)
    with wh.transaction() as tx:
        venues = ingest.load_exchanges(tx.tables(), tx.read("listing_feed")).accepted
        tx.append("exchanges", venues)
    assert wh.read("exchanges").count() > 0
    again = loading.create_tables(spark, root)
    assert again.read("exchanges").count() == 0 and re.search("SCD Type 2", again.description("funding_rates"))
    assert loading.table_report(again).agg(F.sum("row_count")).first()[0] == 0


@pytest.mark.parametrize("table", ["funding_rates", "arbitrage_opportunities"])
def test_omitted_columns_take_their_defaults(spark, table):
    from spreadscope.operators.rows import apply_defaults

    row = apply_defaults(spark.createDataFrame([(1,)], "market_id long"), table, START).first().asDict()
    want = {"is_current": True, "effective_to": None} if table == "funding_rates" else {"calculated_at": START}
    assert row == {"market_id": 1, **want}
