"""Loaders equal a plain sequential insert-or-skip loop over the same feed.

The loops below process messages one by one in the stated order, exactly as
a row-at-a-time database insert with conflict skipping would; the Spark
loaders must accept the same rows (ids compared by order, not value).
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from spreadscope.plans import loading

from market_rows import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return f"{data_root()}/{request.param}"


def _read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _messages(df: pd.DataFrame, key: str) -> list[dict]:
    first = df.drop_duplicates(subset=[key]).sort_values(key)
    return [{k: (None if pd.isna(v) else v) for k, v in row.items()} for row in first.to_dict("records")]


def _len(value) -> int:
    return -1 if value is None else len(value)


def _round(value, places: int):
    return Decimal(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_exchange_load_matches_loop(spark, folder):
    stored = _read(folder, "exchanges")
    names, codes = set(stored["name"]), set(stored["code"])
    accepted = []
    for m in _messages(_read(folder, "listing_feed"), "listing_id"):
        name, code, url = m["exchange_name"], m["exchange_code"], m["api_url"]
        if name is None or code is None or len(name) > 100 or len(code) > 10 or _len(url) > 255:
            continue
        if name in names or code in codes:
            continue
        names.add(name)
        codes.add(code)
        accepted.append((name, code, url))
    got = loading.run_exchange_load(spark, folder).orderBy("exchange_id").collect()
    assert [(r.name, r.code, r.api_url) for r in got] == accepted
    assert all(r.exchange_id > stored["exchange_id"].max() for r in got)


def test_token_load_matches_loop(spark, folder):
    stored = _read(folder, "tokens")
    symbols = set(stored["symbol"])
    accepted = []
    for m in _messages(_read(folder, "listing_feed"), "listing_id"):
        sym, name, kind = m["token_symbol"], m["token_name"], m["asset_type"]
        if sym is None or name is None or len(sym) > 10 or len(name) > 50:
            continue
        if kind is not None and kind not in ("coin", "stablecoin", "token"):
            continue
        if sym in symbols:
            continue
        symbols.add(sym)
        accepted.append((sym, name, kind))
    got = loading.run_token_load(spark, folder).orderBy("token_id").collect()
    assert [(r.symbol, r.name, r.asset_type) for r in got] == accepted


def _market_loop(markets: pd.DataFrame, candidates: list[tuple]) -> list[tuple]:
    pairs = set(zip(markets["exchange_id"], markets["token_id"]))
    symbols = set(zip(markets["exchange_id"], markets["symbol"]))
    accepted = []
    for exchange_id, token_id, symbol, interval in candidates:
        if (exchange_id, token_id) in pairs or (exchange_id, symbol) in symbols:
            continue
        pairs.add((exchange_id, token_id))
        symbols.add((exchange_id, symbol))
        accepted.append((exchange_id, token_id, symbol, interval))
    return accepted


def test_market_listing_load_matches_loop(spark, folder):
    exchanges = dict(zip(_read(folder, "exchanges")["code"], _read(folder, "exchanges")["exchange_id"]))
    tokens = dict(zip(_read(folder, "tokens")["symbol"], _read(folder, "tokens")["token_id"]))
    candidates = []
    for m in _messages(_read(folder, "listing_feed"), "listing_id"):
        ex, tok = exchanges.get(m["exchange_code"]), tokens.get(m["token_symbol"])
        if ex is None or tok is None:
            continue
        if _len(m["market_symbol"]) > 20 or m["funding_interval"] not in (1, 4, 8, 12, 24):
            continue
        candidates.append((ex, tok, m["market_symbol"], m["funding_interval"]))
    want = _market_loop(_read(folder, "markets"), candidates)
    got = loading.run_market_listing_load(spark, folder).orderBy("market_id").collect()
    assert [(r.exchange_id, r.token_id, r.symbol, r.funding_interval) for r in got] == want


def test_market_generation_matches_loop(spark, folder):
    exchanges = _read(folder, "exchanges")
    tokens = _read(folder, "tokens").sort_values("token_id")
    chosen = sorted(exchanges[exchanges["code"].isin(loading.GENERATED_VENUES)]["exchange_id"])
    candidates = [
        (ex, tok, sym + loading.GENERATED_QUOTE, loading.GENERATED_INTERVAL)
        for ex in chosen
        for tok, sym in zip(tokens["token_id"], tokens["symbol"])
        if len(sym + loading.GENERATED_QUOTE) <= 20
    ]
    want = _market_loop(_read(folder, "markets"), candidates)
    got = loading.run_market_generation(spark, folder).orderBy("market_id").collect()
    assert [(r.exchange_id, r.token_id, r.symbol, r.funding_interval) for r in got] == want
    assert len(want) > 0


def _resolver(folder: str):
    ex = _read(folder, "exchanges")
    tok = _read(folder, "tokens")
    mk = _read(folder, "markets")
    by_code = dict(zip(ex["code"], ex["exchange_id"]))
    by_symbol = dict(zip(tok["symbol"], tok["token_id"]))
    markets: dict[tuple, list] = {}
    for mid, e, t in zip(mk["market_id"], mk["exchange_id"], mk["token_id"]):
        markets.setdefault((e, t), []).append(mid)

    def resolve(code, symbol):
        e, t = by_code.get(code), by_symbol.get(symbol)
        return sorted(markets.get((e, t), [])) if e is not None and t is not None else []

    return resolve


def _utc(ts) -> dt.datetime:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def test_price_load_matches_loop(spark, folder):
    resolve = _resolver(folder)
    stored = _read(folder, "market_prices")
    keys = {(m, _utc(u)) for m, u in zip(stored["market_id"], stored["last_update"])}
    accepted = []
    for m in _messages(_read(folder, "price_feed"), "feed_id"):
        for market in resolve(m["exchange_code"], m["token_symbol"]):
            if m["price"] is None or m["delay_ms"] is None:
                continue
            price = _round(m["price"], 8)
            if not price > 0 or price >= Decimal(10) ** 12:
                continue
            when = _utc(m["sent_at"]) - dt.timedelta(milliseconds=int(m["delay_ms"]))
            if (market, when) in keys:
                continue
            keys.add((market, when))
            accepted.append((market, price, when))
    got = loading.run_price_load(spark, folder).orderBy("price_id").collect()
    assert [(r.market_id, r.price, r.last_update) for r in got] == accepted


def test_funding_rate_load_matches_loop(spark, folder):
    resolve = _resolver(folder)
    stored = _read(folder, "funding_rates")
    keys = {(m, _utc(f)) for m, f in zip(stored["market_id"], stored["effective_from"])}
    current = set(stored[stored["is_current"].eq(True)]["market_id"])
    accepted = []
    for m in _messages(_read(folder, "rate_feed"), "feed_id"):
        for market in resolve(m["exchange_code"], m["token_symbol"]):
            if m["rate_value"] is None or m["is_current"] is None:
                continue
            rate = _round(m["rate_value"], 6)
            if not (-1 <= rate <= 1):
                continue
            start = _utc(m["effective_from"])
            end = None if m["effective_to"] is None else _utc(m["effective_to"])
            if end is not None and not end > start:
                continue
            if (market, start) in keys or (m["is_current"] and market in current):
                continue
            keys.add((market, start))
            if m["is_current"]:
                current.add(market)
            accepted.append((market, rate, start, end, bool(m["is_current"])))
    got = loading.run_funding_rate_load(spark, folder).orderBy("funding_rate_id").collect()
    assert [(r.market_id, r.rate_value, r.effective_from, r.effective_to, r.is_current) for r in got] == accepted


@pytest.mark.parametrize("job", ["run_scd2_apply"])
def test_scd2_apply_matches_loop(spark, folder, job):
    resolve = _resolver(folder)
    stored = _read(folder, "funding_rates")
    observed: dict[int, dict] = {}
    for m in _messages(_read(folder, "rate_feed"), "feed_id"):
        if m["rate_value"] is None:
            continue
        rate = _round(m["rate_value"], 6)
        if not (-1 <= rate <= 1):
            continue
        for market in resolve(m["exchange_code"], m["token_symbol"]):
            observed.setdefault(market, {}).setdefault(_utc(m["effective_from"]), rate)
    want = set()
    for market, obs in observed.items():
        versions = {}
        rows = stored[stored["market_id"] == market].sort_values("funding_rate_id")
        for start, rate in zip(rows["effective_from"], rows["rate_value"]):
            versions.setdefault(_utc(start), rate)
        for start, rate in obs.items():
            versions.setdefault(start, rate)
        starts = sorted(versions)
        for i, start in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            want.add((market, versions[start], start, end, end is None))
    got = {
        (r.market_id, r.rate_value, r.effective_from, r.effective_to, r.is_current)
        for r in getattr(loading, job)(spark, folder).collect()
    }
    assert got == want
