"""Exact decimal arithmetic for spreads and expected profit.

Spark divides decimals to at most 38 digits, so a ratio such as
``(p2 - p1) / p1 * 100`` is rounded to 13 places before it can be rounded to
the 6 places we report.  Near a half-way point that double rounding can be
off by one unit.  The helpers here avoid it: prices become exact integers
(units of 1e-8), the quotient is an integral division, and rounding half
away from zero happens on integers.  Everything is a built-in expression, so
whole-stage code generation covers it and no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_UNITS = Decimal(100_000_000)  # one price unit is 1e-8
RATE_UNITS = Decimal(1_000_000)  # one rate unit is 1e-6
MICRO = Decimal("0.000001")  # one reported unit is 1e-6


def round_half_away(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP on decimals)."""
    return F.round(value, scale)


def price_units(price: Column) -> Column:
    """A price with at most 8 places as an exact integer count of 1e-8 units."""
    return (price * F.lit(PRICE_UNITS)).cast("decimal(30,0)")


def rate_units(rate: Column) -> Column:
    """A rate or rate spread with at most 6 places as an exact count of 1e-6 units."""
    return (rate * F.lit(RATE_UNITS)).cast("decimal(16,0)")


def _quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator without its fraction, for integer decimals of any size."""
    # The remainder leaves a division without a fraction, which decimals give exactly.
    return ((numerator - numerator % denominator) / denominator).cast("decimal(31,0)")


def _integral(numerator: Column, denominator: Column) -> Column:
    """round_half_away(numerator / denominator) for integer decimals and denominator > 0."""
    magnitude = _quotient(F.abs(numerator) * F.lit(2) + denominator, denominator * F.lit(2))
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def _micro(units: Column) -> Column:
    """A count of 1e-6 units as decimal(38,6)."""
    return (units.cast("decimal(31,0)") * F.lit(MICRO)).cast("decimal(38,6)")


def pct_from_units(a: Column, b: Column) -> Column:
    """(b - a) / a * 100 rounded half away to 6 places, from prices in 1e-8 units."""
    return _micro(_integral((b - a) * F.lit(PRICE_UNITS), a))


def exact_order(numerator: Column, denominator: Column) -> Column:
    """Sorts as numerator / denominator: whole part, then 51 places, 17 at a time.

    Fractions of denominators below 10**20 that differ at all do so within 40 places, so the
    order is exact.
    """
    rest = F.pmod(numerator, denominator)
    digits = [_quotient(numerator - rest, denominator).alias("whole")]
    for name in ("places", "more_places", "last_places"):
        digits.append(_quotient(rest * F.lit(Decimal(10**17)), denominator).alias(name))
        rest = rest * F.lit(Decimal(10**17)) % denominator
    return F.struct(*digits)


def mean_of(total: Column, n: Column) -> Column:
    """total / n of a decimal total with 6 places, exact, rounded half away from zero to 6 places."""
    units = (total * F.lit(RATE_UNITS)).cast("decimal(37,0)")
    return _micro(_integral(units, n.cast("decimal(20,0)")))


def profit_units(a: Column, b: Column, g: Column) -> Column:
    """Expected profit times leg-1 price, as an integer: its sign is the sign of profit.

    profit = g / 1e6 * 100 - |b - a| / a * 100 with g the rate spread in 1e-6
    units; multiplying by a and scaling by 1e6 keeps every term an integer.
    """
    return g * F.lit(100) * a - F.abs(b - a) * F.lit(PRICE_UNITS)


def profit_from_units(a: Column, b: Column, g: Column) -> Column:
    return _micro(_integral(profit_units(a, b, g), a))


def price_spread_pct(price1: Column, price2: Column) -> Column:
    """(p2 - p1) / p1 * 100, exact, rounded half away from zero to 6 places."""
    return pct_from_units(price_units(price1), price_units(price2))


def price_gap_order(price1: Column, price2: Column) -> Column:
    """Sorts as |(p2 - p1) / p1|, unrounded."""
    a = price_units(price1)
    return exact_order(F.abs(price_units(price2) - a) * F.lit(PRICE_UNITS), a)


def expected_profit_pct(rate1: Column, rate2: Column, price1: Column, price2: Column) -> Column:
    """(r2 - r1) * 100 - |(p2 - p1) / p1 * 100|, exact, rounded half away to 6 places."""
    return profit_from_units(price_units(price1), price_units(price2), rate_units(rate2 - rate1))


def scored_columns() -> dict[str, Column]:
    """Spread, profit, profitability and profit order of a pair whose exact terms are columns _a, _b, _g.

    Callers first add ``exact_terms`` as columns, so each term is computed
    once per row and the expressions stay small.
    """
    a, b, g = F.col("_a"), F.col("_b"), F.col("_g")
    return {
        "price_spread_pct": pct_from_units(a, b),
        "expected_profit_pct": profit_from_units(a, b, g),
        "_profitable": profit_units(a, b, g) > F.lit(0),
        "_profit_key": exact_order(profit_units(a, b, g), a),
    }


def exact_terms(rate1: Column, rate2: Column, price1: Column, price2: Column) -> list[Column]:
    """Both prices in 1e-8 units and the rate spread in 1e-6 units, as _a, _b, _g."""
    return [
        price_units(price1).alias("_a"),
        price_units(price2).alias("_b"),
        rate_units(rate2 - rate1).alias("_g"),
    ]
