"""Market state and pair queries equal plain loops over the stored rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from market_rows import data_root

from spreadscope.operators import pairs
from spreadscope.plans import analytics


def rounded(value: Fraction) -> Decimal:
    with localcontext() as context:
        context.prec = 80
        return (Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def state_by_loop(spark, folder):
    rows = {t: spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("exchanges", "tokens", "markets", "funding_rates", "market_prices")}
    venues = {r.exchange_id: r.code for r in rows["exchanges"]}
    tokens = {r.token_id: r.symbol for r in rows["tokens"]}
    rates, prices = {}, {}
    for r in rows["funding_rates"]:
        if r.is_current and (r.market_id not in rates or rates[r.market_id][:2] < (r.effective_from, r.funding_rate_id)):
            rates[r.market_id] = (r.effective_from, r.funding_rate_id, r.rate_value)
    for r in rows["market_prices"]:
        if r.price is not None and r.price > 0 and (r.market_id not in prices or prices[r.market_id][:2] < (r.last_update, r.price_id)):
            prices[r.market_id] = (r.last_update, r.price_id, r.price)
    return [
        (m.market_id, venues[m.exchange_id], tokens[m.token_id], rates[m.market_id][2], prices[m.market_id][2])
        for m in rows["markets"]
        if m.exchange_id in venues and m.token_id in tokens and m.market_id in rates and m.market_id in prices]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_state_and_ranked_pairs(spark, name):
    folder = f"{data_root()}/{name}"
    state = state_by_loop(spark, folder)
    assert Counter(map(tuple, analytics.run_market_state(spark, folder).collect())) == Counter(state)
    by_token, want = defaultdict(list), Counter()
    for row in state:
        by_token[row[2]].append(row)
    for token, rows in by_token.items():
        for i, venue1, _, rate1, price1 in rows:
            for j, venue2, _, rate2, price2 in rows:
                if i != j and rate2 > rate1:
                    gap = (Fraction(price2) - Fraction(price1)) / Fraction(price1) * 100
                    profit = Fraction(rate2 - rate1) * 100 - abs(gap)
                    want[token, i, j, venue1, venue2, rate1, rate2, price1, price2, rate2 - rate1, rounded(gap), rounded(profit)] += 1
    assert want and Counter(map(tuple, analytics.run_ranked_opportunities(spark, folder).collect())) == want


def test_huge_and_close_spreads_are_exact(spark):
    # Made-up prices: a spread far above 9e12 percent, and two pairs one price tick apart.
    rows = [(1, "A", "X", "0.0001", "0.00000003"), (2, "B", "X", "0.0002", "99999999999.00000001"),
            (3, "A", "Y", "0.0001", "65000.00000000"), (4, "B", "Y", "0.0002", "65001.00000000"), (5, "C", "Y", "0.0002", "65001.00000001")]
    state = spark.createDataFrame([(*r[:3], Decimal(r[3]), Decimal(r[4])) for r in rows], "market_id long, exchange string, token string, rate_value decimal(9,6), price decimal(20,8)")
    scored = pairs.scored_pairs(state).orderBy("_profit_key").collect()
    assert [(r.market1_id, r.market2_id) for r in scored] == [(1, 2), (3, 5), (3, 4)]
    gap = (Fraction("99999999999.00000001") - Fraction("0.00000003")) / Fraction("0.00000003") * 100
    assert scored[0].price_spread_pct == rounded(gap)


def test_long_user_ids_keep_their_own_tokens(spark):
    # Made-up events of two users whose ids have seven digits.
    from spreadscope.sources.events import events_market_state

    events = spark.read.parquet(f"{data_root()}/sf0.001/events.parquet")
    moved = events.withColumn("user_id", events.user_id + 1234567)
    tokens = {r.token for r in events_market_state(moved).select("token").collect()}
    assert tokens and tokens == {f"T{r[0]}" for r in moved.select("user_id").distinct().collect()} & tokens


def test_episodes_join_consecutive_runs(spark):
    folder, step = f"{data_root()}/sf0.001", dt.timedelta(hours=8)
    runs = defaultdict(dict)
    for r in analytics.run_opportunity_backtest(spark, folder).collect():
        runs[r.market1_id, r.market2_id][r.calculated_at] = r.expected_profit_pct
    final = spark.sql("SELECT timestamp'2026-05-29 00:00:00'").first()[0]
    want = Counter()
    for pair, profits in runs.items():
        for first in profits:
            if first - step not in profits:
                last = first
                while last + step in profits:
                    last += step
                own = [p for t, p in profits.items() if first <= t <= last]
                want[*pair, first, last, len(own), max(own), last == final] += 1
    got = Counter(map(tuple, analytics.run_opportunity_episodes(spark, folder).collect()))
    assert got == want and any(key[4] > 1 for key in want)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hourly_bars(spark, name):
    folder = f"{data_root()}/{name}"
    markets = {r.market_id for r in spark.read.parquet(f"{folder}/markets.parquet").collect()}
    newest, hours, want = {}, defaultdict(list), Counter()
    for r in spark.read.parquet(f"{folder}/market_prices.parquet").collect():
        if r.market_id in markets and r.price is not None and r.price > 0:
            key = (r.market_id, r.last_update)
            newest[key] = max(newest.get(key, (-1, None)), (r.price_id, r.price))
    for (market, at), (_, price) in sorted(newest.items()):
        hours[market, at.replace(minute=0, second=0, microsecond=0)].append(price)
    for key, prices in hours.items():
        want[*key, prices[0], max(prices), min(prices), prices[-1], len(prices)] += 1
    assert want and Counter(map(tuple, analytics.run_market_price_bars(spark, folder).collect())) == want
