"""Gap history, funding totals, backtest outcomes, kept prices and rate backfill against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd
import pytest

from spreadscope.plans import analytics, loading

from market_rows import data_root, rows_of

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request) -> str:
    return f"{data_root()}/{request.param}"


def table(folder: str, name: str) -> list[dict]:
    found = pd.read_parquet(f"{folder}/{name}.parquet", dtype_backend="pyarrow")
    return found.astype(object).where(found.notna(), None).to_dict("records")


def round6(value: Fraction) -> Decimal:
    units = abs(value) * 10**6
    whole = int(units + Fraction(1, 2))
    return Decimal(-whole if value < 0 else whole).scaleb(-6)


def listed(folder: str) -> dict[int, dict]:
    venues = {r["exchange_id"] for r in table(folder, "exchanges")}
    symbols = {r["token_id"]: r["symbol"] for r in table(folder, "tokens")}
    return {m["market_id"]: m | {"token": symbols[m["token_id"]]} for m in table(folder, "markets") if m["exchange_id"] in venues and m["token_id"] in symbols}


def valid_rates(folder: str):
    """A function of market and instant: the rate valid then, or None."""
    versions = defaultdict(list)
    for r in sorted(table(folder, "funding_rates"), key=lambda r: (r["effective_from"], r["funding_rate_id"]), reverse=True):
        versions[r["market_id"]].append(r)

    def rate(market: int, at: dt.datetime) -> Decimal | None:
        fitting = (r["rate_value"] for r in versions[market] if r["effective_from"] <= at and (r["effective_to"] is None or at < r["effective_to"]))
        return next(fitting, None)

    return rate


def test_price_gap_history(spark, folder):
    markets, closes = listed(folder), {}
    for r in sorted(table(folder, "market_prices"), key=lambda r: (r["last_update"], r["price_id"])):
        if r["market_id"] in markets and r["price"] is not None and r["price"] > 0:
            closes[r["market_id"], r["last_update"].replace(minute=0, second=0, microsecond=0)] = r["price"]
    hours = defaultdict(dict)
    for (market, hour), price in closes.items():
        hours[market][hour] = price
    want = Counter()
    for a, first in hours.items():
        for b, second in hours.items():
            common = sorted(first.keys() & second.keys())
            if a < b and common and markets[a]["token"] == markets[b]["token"]:
                gaps = [round6((Fraction(second[h]) / Fraction(first[h]) - 1) * 100) for h in common]
                mean = round6(sum(map(Fraction, gaps)) / len(gaps))
                want[markets[a]["token"], a, b, len(gaps), min(gaps), max(gaps), mean, common[-1].replace(tzinfo=None), gaps[-1], sum(g <= gaps[-1] for g in gaps)] += 1
    assert rows_of(analytics.run_price_gap_history(spark, folder)) == want and want


def test_daily_funding_totals(spark, folder):
    rate, want = valid_rates(folder), Counter()
    for market, m in listed(folder).items():
        total = Decimal(0)
        for day in range(28 if m["funding_interval"] >= 1 else 0):
            start = dt.datetime(2026, 5, 1 + day, tzinfo=dt.timezone.utc)
            due = [rate(market, start + h * HOUR) for h in range(0, 24, m["funding_interval"])]
            paid = [r for r in due if r is not None]
            if paid:
                total += 100 * sum(paid)
                want[market, start.date(), 100 * sum(paid), len(paid), len(due) - len(paid), total] += 1
    assert rows_of(analytics.run_daily_funding_totals(spark, folder)) == want and want


def test_backtest_outcomes(spark, folder):
    rate, intervals = valid_rates(folder), {m["market_id"]: m["funding_interval"] for m in table(folder, "markets")}
    ticks = defaultdict(list)
    for r in sorted(table(folder, "market_prices"), key=lambda r: (r["last_update"], r["price_id"])):
        if r["price"] is not None and r["price"] > 0:
            ticks[r["market_id"]].append((r["last_update"], r["price"]))
    newest = max(r["last_update"] for r in table(folder, "market_prices"))

    def funding(market: int, start: dt.datetime) -> Decimal | None:
        every = intervals[market]
        due = [rate(market, start + h * HOUR) for h in range(24) if every >= 1 and (start + h * HOUR).hour % every == 0]
        return sum(due) if due and None not in due else None

    want = Counter()
    for r in analytics.run_opportunity_backtest(spark, folder).toPandas().itertuples():
        start = r.calculated_at.to_pydatetime().replace(tzinfo=dt.timezone.utc)
        end = start + 24 * HOUR
        if end <= newest:
            exits = [Fraction([p for t, p in ticks[m] if t <= end][-1]) for m in (r.market1_id, r.market2_id)]
            spread = round6((exits[1] / exits[0] - 1) * 100)
            paid = [funding(m, start) for m in (r.market1_id, r.market2_id)]
            earned = None if None in paid else 100 * (paid[1] - paid[0])
            realised = None if earned is None else earned - (spread - r.price_spread_pct)
            want[start.replace(tzinfo=None), r.market1_id, r.market2_id, r.expected_profit_pct, r.price_spread_pct, spread, earned, realised] += 1
    assert rows_of(analytics.run_backtest_outcomes(spark, folder)) == want and want


def resolved(folder: str, feed: str):
    """Distinct messages of a feed with each market that they name."""
    codes = defaultdict(list)
    venues = {r["exchange_id"]: r["code"] for r in table(folder, "exchanges")}
    symbols = {r["token_id"]: r["symbol"] for r in table(folder, "tokens")}
    for m in table(folder, "markets"):
        codes[venues.get(m["exchange_id"]), symbols.get(m["token_id"])].append(m["market_id"])
    for r in {r["feed_id"]: r for r in table(folder, feed)}.values():
        for market in codes.get((r["exchange_code"], r["token_symbol"]), []):
            yield market, r


def test_missing_rate_backfill(spark, folder):
    stored, best = defaultdict(list), {}
    for r in table(folder, "funding_rates"):
        stored[r["market_id"]].append(r)
    for market, r in resolved(folder, "rate_feed"):
        rate = None if r["rate_value"] is None else r["rate_value"].quantize(Decimal("1e-6"), ROUND_HALF_UP)
        if rate is None or abs(rate) > 1 or any(s["is_current"] or s["effective_from"] >= r["effective_from"] for s in stored[market]):
            continue
        found = (r["effective_from"], -r["feed_id"], rate)
        best[market] = max(found, best.get(market, found))
    wh = loading.open_warehouse(spark, folder, "backfill")
    with wh.transaction() as tx:
        added = loading.backfill_rates_in(tx, tx.read("rate_feed")).collect()
    start = max(r["funding_rate_id"] for r in table(folder, "funding_rates"))
    assert sorted(r.funding_rate_id for r in added) == list(range(start + 1, start + 1 + len(added)))
    got = {r.market_id: (r.effective_from.replace(tzinfo=None), r.rate_value, r.effective_to, r.is_current) for r in added}
    assert got == {m: (t.replace(tzinfo=None), rate, None, True) for m, (t, _, rate) in best.items()}
    with wh.transaction() as tx:
        assert loading.backfill_rates_in(tx, tx.read("rate_feed")).count() == 0
