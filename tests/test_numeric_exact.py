"""Spread and profit rounding equal exact Decimal arithmetic on generated pairs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from spreadscope.functions.numeric import exact_terms, expected_profit_pct, price_spread_pct, scored_columns

SIX = Decimal("0.000001")


def _exact(r1, r2, p1, p2):
    with localcontext() as ctx:
        ctx.prec = 80
        pct = (p2 - p1) / p1 * 100
        profit = (r2 - r1) * 100 - abs(pct)
        return pct.quantize(SIX, rounding=ROUND_HALF_UP), profit.quantize(SIX, rounding=ROUND_HALF_UP), profit > 0


def _pairs(count: int = 3000, seed: int = 11):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        p1 = Decimal(rng.randint(1, 10**16)) / Decimal(10**8)
        if rng.random() < 0.3:
            # Put p2 next to a half-way point of the rounded spread, where double rounding would show.
            steps = Decimal(rng.randint(-10**6, 10**6)) + Decimal("0.5")
            p2 = (p1 * (1 + steps * SIX / 100)).quantize(Decimal("0.00000001"))
        else:
            p2 = p1 + Decimal(rng.randint(-10**8, 10**8)) / Decimal(10**8)
        if p2 <= 0:
            p2 = Decimal("0.00000001")
        r1 = Decimal(rng.randint(-10**6, 10**6)) / Decimal(10**6)
        r2 = Decimal(rng.randint(-10**6, 10**6)) / Decimal(10**6)
        rows.append((r1, r2, p1, p2))
    return rows


def test_rounded_spread_and_profit_are_exact(spark):
    rows = _pairs()
    df = spark.createDataFrame(rows, "r1 decimal(9,6), r2 decimal(9,6), p1 decimal(20,8), p2 decimal(20,8)")
    r1, r2, p1, p2 = F.col("r1"), F.col("r2"), F.col("p1"), F.col("p2")
    scores = scored_columns()
    got = df.select("*", *exact_terms(r1, r2, p1, p2)).select(
        "r1", "r2", "p1", "p2",
        price_spread_pct(p1, p2).alias("pct"),
        expected_profit_pct(r1, r2, p1, p2).alias("profit"),
        scores["_profitable"].alias("profitable"),
    ).collect()
    mismatches = [
        (row, _exact(row.r1, row.r2, row.p1, row.p2))
        for row in got
        if (row.pct, row.profit, row.profitable) != _exact(row.r1, row.r2, row.p1, row.p2)
    ]
    assert not mismatches, mismatches[:3]
