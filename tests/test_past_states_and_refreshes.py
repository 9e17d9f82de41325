"""Point-in-time views, the replay and the refreshing jobs, row for row against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from market_rows import data_root
from test_pairs_bruteforce import rounded, state_by_loop

from spreadscope.plans import analytics, events, loading

TABLES = ("exchanges", "tokens", "markets", "funding_rates", "market_prices", "arbitrage_opportunities", "rate_feed", "price_feed")
RUN_TIME = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="module")
def tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in TABLES}


def names_of(tables):
    """(venue, token) of each listed market."""
    venues = {r.exchange_id: r.code for r in tables["exchanges"]}
    symbols = {r.token_id: r.symbol for r in tables["tokens"]}
    return {m.market_id: (venues[m.exchange_id], symbols[m.token_id]) for m in tables["markets"] if m.exchange_id in venues and m.token_id in symbols}


def rates_at(tables, at):
    found = {}
    for r in sorted(tables["funding_rates"], key=lambda r: (r.effective_from, r.funding_rate_id)):
        if r.effective_from <= at and (r.effective_to is None or at < r.effective_to):
            found[r.market_id] = r.rate_value
    return found


def prices_at(tables, at):
    usable = (r for r in tables["market_prices"] if r.price is not None and r.price > 0 and r.last_update <= at)
    return {r.market_id: r.price for r in sorted(usable, key=lambda r: (r.last_update, r.price_id))}


def state_of(names, rates, prices):
    return [(m, *names[m], rates[m], prices[m]) for m in names if m in rates and m in prices]


def scored(state):
    """All directed pairs of a token with a higher second rate: both rows, exact gap and exact profit."""
    by_token = defaultdict(list)
    for row in state:
        by_token[row[2]].append(row)
    for rows in by_token.values():
        for a in rows:
            for b in rows:
                if a[0] != b[0] and b[3] > a[3]:
                    gap = (Fraction(b[4]) / Fraction(a[4]) - 1) * 100
                    yield a, b, gap, Fraction(b[3] - a[3]) * 100 - abs(gap)


def saved(state, at):
    """What a refresh at ``at`` saves, but for the ids."""
    return [(a[0], b[0], at, a[3], b[3], a[4], b[4], b[3] - a[3], rounded(gap), rounded(profit)) for a, b, gap, profit in scored(state) if profit > 0]


def test_views_of_a_past_instant(spark, folder, tables):
    at = dt.datetime(2026, 5, 20, 12)
    names, rates, prices = names_of(tables), rates_at(tables, at), prices_at(tables, at)
    state = state_of(names, rates, prices)
    assert Counter(map(tuple, analytics.run_market_state_as_of(spark, folder).collect())) == Counter(state)
    want = Counter((a[2], a[0], b[0], a[1], b[1], a[3], b[3], a[4], b[4], b[3] - a[3], rounded(gap), rounded(profit)) for a, b, gap, profit in scored(state))
    assert want and Counter(map(tuple, analytics.run_opportunities_as_of(spark, folder).collect())) == want

    pairs = [(i, j) for i in names for j in names if i < j and names[i][1] == names[j][1]]
    want = Counter(
        (names[i][1], i, j, names[i][0], names[j][0], rates[i], rates[j], rates[j] - rates[i])
        for i, j in pairs if i in rates and j in rates and abs(rates[j] - rates[i]) > Decimal("0.00005"))
    assert want and Counter(map(tuple, analytics.run_funding_pairs_as_of(spark, folder).collect())) == want
    want = Counter(
        (names[i][1], i, j, names[i][0], names[j][0], prices[i], prices[j], rounded((Fraction(prices[j]) / Fraction(prices[i]) - 1) * 100))
        for i, j in pairs if i in prices and j in prices)
    assert want and Counter(map(tuple, analytics.run_price_pairs_as_of(spark, folder).collect())) == want


def test_replayed_refreshes(spark, folder, tables):
    names, want = names_of(tables), Counter()
    for run in range(82):
        at = dt.datetime(2026, 5, 2) + run * dt.timedelta(hours=8)
        want.update((at, *r[:2], *r[3:]) for r in saved(state_of(names, rates_at(tables, at), prices_at(tables, at)), at))
    assert want and Counter(map(tuple, analytics.run_opportunity_backtest(spark, folder).collect())) == want


def reported(tables, rows):
    """Rows of the report, but for the ids, of (market1, market2, time, ..., spread, gap, profit)."""
    venues = {r.exchange_id: r.code for r in tables["exchanges"]}
    legs = {m.market_id: venues[m.exchange_id] for m in tables["markets"] if m.exchange_id in venues}
    names = names_of(tables)
    return Counter((names[r[0]][1], legs[r[0]], legs[r[1]], *r[-3:], r[2]) for r in rows if r[0] in names and r[1] in legs)


def test_reports(spark, folder, tables):
    stored = [tuple(r)[1:] for r in tables["arbitrage_opportunities"]]
    report = loading.run_opportunity_report(spark, folder).collect()
    assert Counter(tuple(r)[1:] for r in report) == reported(tables, stored)
    assert report == sorted(report, key=lambda r: (-r.expected_profit_pct, r.arbitrage_id))
    new = saved(state_by_loop(spark, folder), RUN_TIME)
    after = loading.run_refresh_and_report(spark, folder).collect()
    assert new and Counter(tuple(r)[1:] for r in after) == reported(tables, stored + new)


def test_refresh_over_events(spark, folder):
    state = [tuple(r) for r in events.run_events_market_state(spark, folder).collect()]
    got = [tuple(r)[1:] for r in events.run_events_refresh_opportunities(spark, folder).collect()]
    assert Counter((r[0], r[1], *r[3:]) for r in got) == Counter((r[0], r[1], *r[3:]) for r in saved(state, None))


def named_markets(tables, feed):
    """Messages of a feed in the order of their ids, each with every market it names."""
    markets = defaultdict(list)
    for market, name in names_of(tables).items():
        markets[name].append(market)
    for r in sorted({r.feed_id: r for r in tables[feed]}.values(), key=lambda r: r.feed_id):
        for market in markets[r.exchange_code, r.token_symbol]:
            yield market, r


def loaded_prices(tables):
    """Each market's newest usable price after the price feed has been loaded."""
    taken = {(r.market_id, r.last_update) for r in tables["market_prices"]}
    ticks = [(r.last_update, r.price_id, r.market_id, r.price) for r in tables["market_prices"] if r.price is not None and r.price > 0]
    for market, r in named_markets(tables, "price_feed"):
        if r.price is not None and r.delay_ms is not None:
            at, price = r.sent_at - dt.timedelta(milliseconds=r.delay_ms), r.price.quantize(Decimal("1e-8"), ROUND_HALF_UP)
            if 0 < price < 10**12 and (market, at) not in taken:
                taken.add((market, at))
                ticks.append((at, 0, market, price))
    return {market: price for _, _, market, price in sorted(ticks)}


def current_rates(tables):
    flagged = (r for r in tables["funding_rates"] if r.is_current)
    return {r.market_id: r.rate_value for r in sorted(flagged, key=lambda r: (r.effective_from, r.funding_rate_id))}


def versions_by_start(tables):
    """{market: {start: rate}} after the rate feed has been folded in, and the markets it names."""
    versions, observed = defaultdict(dict), set()
    for r in sorted(tables["funding_rates"], key=lambda r: r.funding_rate_id):
        versions[r.market_id].setdefault(r.effective_from, r.rate_value)
    for market, r in named_markets(tables, "rate_feed"):
        rate = None if r.rate_value is None else r.rate_value.quantize(Decimal("1e-6"), ROUND_HALF_UP)
        if rate is not None and abs(rate) <= 1:
            versions[market].setdefault(r.effective_from, rate)
            observed.add(market)
    return versions, observed


def test_rebuilt_history(spark, folder, tables):
    versions, want = versions_by_start(tables)[0], Counter()
    for market in {m.market_id for m in tables["markets"]} & versions.keys():
        starts = sorted(versions[market])
        for start, end in zip(starts, [*starts[1:], None], strict=True):
            want[market, versions[market][start], start, end, end is None] += 1
    assert Counter(map(tuple, loading.run_scd2_rebuild(spark, folder).collect())) == want


def test_suite_counts_each_result(spark, folder):
    counts = {r.query_name: r.row_count for r in analytics.run_analytics_suite(spark, folder).collect()}
    assert len(counts) == 6
    for name, rows in counts.items():
        assert getattr(analytics, f"run_{name}")(spark, folder).count() == rows


def test_prices_one_tick_apart_keep_their_order(spark):
    """Made-up prices whose gaps differ by about 2e-18 percent: beyond 17 places of the quotient."""
    from spreadscope.operators import pairs

    rows = [(1, "A", "X", "65000.00000000"), (2, "B", "X", "65000.00000001"), (3, "A", "Y", "65000.00000001"), (4, "B", "Y", "65000.00000002")]
    prices = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows], "market_id long, exchange string, token string, price decimal(20,8)")
    keys = {r.token: r._abs_ratio for r in pairs.price_spread_pairs(prices).collect()}
    assert keys["X"] > keys["Y"]
