"""Integrity rules of the stored tables, run as distributed data-quality jobs.

Every check returns violations as (table_name, rule, row_key) rows, where
row_key is the offending row's id as a decimal string.  Checks scan each
table once, evaluate all of its rules in that scan, and explode only the
failures; duplicate detection aggregates keys with map-side partial counts,
so a key held by a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscope.functions.numeric import expected_profit_pct, price_spread_pct
from spreadscope.functions.ordered import with_earlier_max, with_next
from spreadscope.schema import (
    ASSET_TYPES,
    FOREIGN_KEYS,
    FUNDING_INTERVALS,
    ID_COLUMN,
    NULLABLE,
    STORED,
    UNIQUE_KEYS,
)
from spreadscope.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _key_string(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)").cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _failures(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows of ``df`` failing any rule, one output row per (row, failed rule).

    A rule is a condition that must hold; null counts as holding.
    """
    tags = F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules])
    return (
        df.select(_key_string(ID_COLUMN[table]).alias("row_key"), F.explode(tags).alias("rule"))
        .where(F.col("rule").isNotNull())
        .select(F.lit(table).alias("table_name"), "rule", "row_key")
    )


def check_not_null(db: Tables) -> DataFrame:
    """Nulls in required columns: every column except the declared nullable ones."""
    parts = []
    for table, schema in STORED.items():
        required = [f.name for f in schema.fields if f.name not in NULLABLE.get(table, set())]
        rules = [(f"not_null({c})", F.col(c).isNotNull()) for c in required]
        parts.append(_failures(db[table], table, rules))
    return _union(parts).distinct()


def unique_rules(table: str) -> list[tuple[str, list[str]]]:
    """Name and columns of the primary key and of every unique key."""
    return [("primary_key", [ID_COLUMN[table]])] + [(f"unique({','.join(cols)})", cols) for cols in UNIQUE_KEYS[table]]


def repeated_keys(stored: DataFrame, cols: list[str], batch: DataFrame | None = None) -> DataFrame:
    """Whole key values that more than one row holds, ``batch`` counted as appended.

    With a batch, only its own keys are looked up among the stored rows.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    held = stored.where(whole).select(*cols)
    if batch is not None:
        own = batch.where(whole).select(*cols)
        held = held.join(own, cols, "left_semi").unionByName(own)
    return held.groupBy(*cols).count().where(F.col("count") > 1).select(*cols)


def check_unique(db: Tables) -> DataFrame:
    """Every row whose primary or unique key value occurs more than once in its table."""
    parts = []
    for table in STORED:
        for rule, cols in unique_rules(table):
            parts.append(
                db[table].join(repeated_keys(db[table], cols), cols, "left_semi").select(
                    F.lit(table).alias("table_name"),
                    F.lit(rule).alias("rule"),
                    _key_string(ID_COLUMN[table]).alias("row_key"),
                )
            )
    return _union(parts).distinct()


def check_one_current(db: Tables) -> DataFrame:
    """Markets (known or not) with two or more rows flagged current."""
    return (
        db.funding_rates.where(F.col("is_current") == F.lit(True))
        .groupBy("market_id")
        .agg(F.count(F.lit(1)).alias("current_rows"))
        .where(F.col("current_rows") >= 2)
        .select(F.col("market_id").cast("bigint"), F.col("current_rows").cast("bigint"))
    )


def check_conditions() -> dict[str, list[tuple[str, Column]]]:
    """The declared check rules of each table, as conditions that must hold."""
    return {
        "tokens": [("asset_type", F.col("asset_type").isNull() | F.col("asset_type").isin(ASSET_TYPES))],
        "markets": [("funding_interval", F.col("funding_interval").isin(FUNDING_INTERVALS))],
        "funding_rates": [
            ("period", F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from"))),
            ("rate_range", F.col("rate_value").between(-1, 1)),
        ],
        "market_prices": [("price_positive", F.col("price") > F.lit(0))],
        "arbitrage_opportunities": [("different_markets", F.col("market1_id") != F.col("market2_id"))],
    }


def check_rules(db: Tables) -> DataFrame:
    """Rows that break a declared check rule; a rule that evaluates to null passes."""
    return _union([_failures(db[t], t, rules) for t, rules in check_conditions().items()]).distinct()


def check_foreign_keys(db: Tables) -> DataFrame:
    """Child rows whose non-null reference matches no parent id."""
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = db[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
        orphans = db[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(f"fk({child}.{column})").alias("rule"),
                _key_string(ID_COLUMN[child]).alias("row_key"),
            )
        )
    return _union(parts).distinct()


def table_violations(db: Tables, table: str, batch: DataFrame | None = None) -> DataFrame:
    """Every not-null, check, reference and uniqueness violation of one table in one pass.

    References and repeated keys become flags through left joins against
    derived sets (parent ids; key values held more than once, found by a
    partially aggregated count), so the table is read once for the row rules
    plus once per unique key for its count.  With ``batch``, its rows are
    checked instead, as if they had been appended to the table.
    """
    df = db[table] if batch is None else batch
    schema = STORED[table]
    rules: list[tuple[str, Column]] = []
    required = [f.name for f in schema.fields if f.name not in NULLABLE.get(table, set())]
    rules += [(f"not_null({c})", F.col(c).isNotNull()) for c in required]
    rules += [(name, F.coalesce(cond, F.lit(True))) for name, cond in check_conditions().get(table, [])]
    for index, (child, column, parent, parent_column) in enumerate(FOREIGN_KEYS):
        if child != table:
            continue
        flag = f"_parent{index}"
        parents = (
            db[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
            .distinct().withColumn(flag, F.lit(True))
        )
        df = df.join(parents, column, "left")
        rules.append((f"fk({child}.{column})", F.col(column).isNull() | F.col(flag).isNotNull()))
    for index, (rule, cols) in enumerate(unique_rules(table)):
        flag = f"_repeated{index}"
        df = df.join(repeated_keys(db[table], cols, batch).withColumn(flag, F.lit(True)), cols, "left")
        rules.append((rule, F.col(flag).isNull()))
    return _failures(df, table, rules)


def integrity_report(db: Tables) -> DataFrame:
    """All stored-table checks as one list of distinct violations."""
    one_current = check_one_current(db).select(
        F.lit("funding_rates").alias("table_name"),
        F.lit("one_current").alias("rule"),
        _key_string("market_id").alias("row_key"),
    )
    return _union([table_violations(db, t) for t in STORED] + [one_current]).distinct()


def opportunity_audit(db: Tables) -> DataFrame:
    """Saved opportunities checked against their own inputs and their legs' markets."""
    markets = db.markets.select("market_id", "token_id")
    leg1 = markets.select(F.col("market_id").alias("market1_id"), F.col("token_id").alias("_token1"),
                          F.lit(True).alias("_known1"))
    leg2 = markets.select(F.col("market_id").alias("market2_id"), F.col("token_id").alias("_token2"),
                          F.lit(True).alias("_known2"))
    opp = db.arbitrage_opportunities.join(leg1, "market1_id", "left").join(leg2, "market2_id", "left")
    r1, r2 = F.col("funding_rate1"), F.col("funding_rate2")
    p1, p2 = F.col("price1"), F.col("price2")
    priced = p1 > F.lit(0)
    rules = [
        ("unknown_leg", F.col("_known1").isNull() | F.col("_known2").isNull()),
        ("cross_token", F.col("_known1").isNotNull() & F.col("_known2").isNotNull()
         & ~F.col("_token1").eqNullSafe(F.col("_token2"))),
        ("same_market", F.col("market1_id") == F.col("market2_id")),
        ("spread", F.col("funding_spread") != (r2 - r1)),
        ("price_spread", priced & (F.col("price_spread_pct") != price_spread_pct(p1, p2))),
        ("profit", priced & (F.col("expected_profit_pct") != expected_profit_pct(r1, r2, p1, p2))),
        ("not_long_short", ~(r2 > r1)),
    ]
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (
        opp.select("arbitrage_id", F.explode(tags).alias("rule"))
        .where(F.col("rule").isNotNull())
        .distinct()
    )


def scd2_audit(db: Tables) -> DataFrame:
    """Rate versions whose flag disagrees with their period, or that overlap or leave gaps.

    Versions of one market are ordered by (effective_from, funding_rate_id);
    a version overlaps when any earlier one ends after it starts (an open
    end never ends), and leaves a gap when it ends before the next starts.
    Both look across a market's whole history, computed per (market, day)
    plus a per-market pass over day summaries, so no market sits in one task.
    """
    order = ["effective_from", "funding_rate_id"]
    open_end = F.col("effective_to").isNull()
    base = db.funding_rates.select("funding_rate_id", "market_id", "effective_from", "effective_to", "is_current")
    versions = with_earlier_max(
        with_next(base, "market_id", order, "effective_from", "_next_from"),
        "market_id", order, "effective_to", "_earlier_end", "_earlier_open",
    )
    is_current = F.col("is_current") == F.lit(True)
    rules = [
        ("flag_mismatch", (is_current & ~open_end) | (~F.coalesce(is_current, F.lit(False)) & open_end)),
        ("overlap", (F.col("_earlier_open") == 1) | (F.col("_earlier_end") > F.col("effective_from"))),
        ("gap", ~open_end & (F.col("effective_to") < F.col("_next_from"))),
    ]
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (
        versions.select("funding_rate_id", "market_id", F.explode(tags).alias("rule"))
        .where(F.col("rule").isNotNull())
        .select("funding_rate_id", "market_id", "rule")
    )


def cascade_delete(
    db: Tables, venue_codes: list[str], token_symbols: list[str]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove venues and tokens and every row that depends on them.

    Markets of a removed venue or token go, then their rates and prices and
    every opportunity with either leg among them.  The ids of
    removed markets are worked out once.  Rows that were orphans already stay.
    Returns the reduced tables and the removed (table, id) rows.
    """
    gone_venues = db.exchanges.where(F.col("code").isin(list(venue_codes))).select("exchange_id")
    gone_tokens = db.tokens.where(F.col("symbol").isin(list(token_symbols))).select("token_id")
    gone_markets = (
        db.markets.join(gone_venues, "exchange_id", "left_semi")
        .unionByName(db.markets.join(gone_tokens, "token_id", "left_semi"))
        .select("market_id")
        .distinct()
        .checkpoint()
    )
    opp = db.arbitrage_opportunities
    leg1 = gone_markets.select(F.col("market_id").alias("market1_id"))
    leg2 = gone_markets.select(F.col("market_id").alias("market2_id"))
    removed = {
        "exchanges": db.exchanges.join(gone_venues, "exchange_id", "left_semi"),
        "tokens": db.tokens.join(gone_tokens, "token_id", "left_semi"),
        "markets": db.markets.join(gone_markets, "market_id", "left_semi"),
        "funding_rates": db.funding_rates.join(gone_markets, "market_id", "left_semi"),
        "market_prices": db.market_prices.join(gone_markets, "market_id", "left_semi"),
        "arbitrage_opportunities": opp.join(leg1, "market1_id", "left_semi").unionByName(
            opp.join(leg2, "market2_id", "left_semi")
        ),
    }
    reduced = {
        "exchanges": db.exchanges.join(gone_venues, "exchange_id", "left_anti"),
        "tokens": db.tokens.join(gone_tokens, "token_id", "left_anti"),
        "markets": db.markets.join(gone_markets, "market_id", "left_anti"),
        "funding_rates": db.funding_rates.join(gone_markets, "market_id", "left_anti"),
        "market_prices": db.market_prices.join(gone_markets, "market_id", "left_anti"),
        "arbitrage_opportunities": opp.join(leg1, "market1_id", "left_anti").join(
            leg2, "market2_id", "left_anti"
        ),
    }
    listed = _union(
        [
            df.select(F.lit(t).alias("table_name"), _key_string(ID_COLUMN[t]).alias("row_key"))
            for t, df in removed.items()
        ]
    ).distinct()
    return reduced, listed
