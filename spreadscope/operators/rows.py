"""Generic row loads into any stored table: defaults, insert-or-skip and validated append.

These are the building blocks the feed loaders specialise: a caller with
rows already in table form (for example venues and tokens from a partner's
file) fills defaults, then either skips rows that collide on a unique key
or appends the whole batch after every declared rule has been checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscope.functions.conflicts import accept_first
from spreadscope.functions.ids import assign_ids
from spreadscope.functions.instants import instant
from spreadscope.operators.quality import repeated_keys, table_violations
from spreadscope.schema import ID_COLUMN, MAX_LENGTH, NULLABLE, STORED, UNIQUE_KEYS
from spreadscope.sources.tables import Tables

# Keys that only some rows take part in: at most one current rate per market.
CONDITIONAL_KEYS = {
    "funding_rates": ("_current_market", lambda: F.when(F.col("is_current") == F.lit(True), F.col("market_id"))),
}


class BatchRejected(ValueError):
    """A batch breaks a declared rule, so none of it was written."""

    def __init__(self, table: str, count: int, violations: list[tuple]):
        self.count = count
        self.violations = violations  # the first few
        super().__init__(f"{table}: {count} violation(s), among them {violations[:5]}")


def apply_defaults(batch: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Add omitted columns with their default, or null where the table allows it; an explicit null is kept."""
    defaults: dict[str, dict[str, Column]] = {
        "funding_rates": {"is_current": F.lit(True)},
        "arbitrage_opportunities": {"calculated_at": instant(now)},
    }
    for column, value in defaults.get(table, {}).items():
        if column not in batch.columns:
            batch = batch.withColumn(column, value)
    for field in STORED[table].fields:
        if field.name in NULLABLE.get(table, ()) and field.name not in batch.columns:
            batch = batch.withColumn(field.name, F.lit(None).cast(field.dataType))
    return batch


def _with_conditional_key(df: DataFrame, table: str) -> tuple[DataFrame, list[list[str]]]:
    keys = [list(k) for k in UNIQUE_KEYS[table]]
    if table in CONDITIONAL_KEYS:
        name, expression = CONDITIONAL_KEYS[table]
        df = df.withColumn(name, expression())
        keys.append([name])
    return df, keys


def insert_ignore(db: Tables, table: str, batch: DataFrame, order: list[str]) -> DataFrame:
    """Rows of ``batch`` an insert-or-skip accepts, first wins in ``order``, with new ids.

    ``batch`` has the table's columns except the id.  A row is skipped when
    any unique key (including the one-current-rate rule) matches a stored
    row or an earlier accepted row; skipped rows block nothing.
    """
    candidates, keys = _with_conditional_key(batch, table)
    stored, _ = _with_conditional_key(db[table], table)
    key_columns = sorted({c for k in keys for c in k})
    accepted = accept_first(candidates, order, keys, stored.select(*key_columns))
    numbered = assign_ids(accepted, ID_COLUMN[table], [F.col(c) for c in order], db.max_id(table))
    return numbered.select(*[f.name for f in STORED[table].fields])


def batch_violations(db: Tables, table: str, batch: DataFrame) -> DataFrame:
    """(table_name, rule, row_key) for every declared rule the batch's rows break.

    The batch's rows are checked as if they had been appended, so a row that
    repeats a stored key, points to no parent, or is a second current rate of
    its market is caught; over-long text is checked too (decimal overflow
    fails the cast itself).
    """
    typed = batch.select(*[F.col(f.name).cast(f.dataType) for f in STORED[table].fields])
    found = table_violations(db, table, typed)
    if table in CONDITIONAL_KEYS:
        key, expression = CONDITIONAL_KEYS[table]
        own = typed.withColumn(key, expression())
        twice = repeated_keys(db[table].withColumn(key, expression()), [key], own)
        found = found.unionByName(
            own.join(twice, key, "left_semi").select(
                F.lit(table).alias("table_name"),
                F.lit("one_current").alias("rule"),
                F.col(ID_COLUMN[table]).cast("decimal(38,0)").cast("string").alias("row_key"),
            )
        )
    lengths = [
        typed.where(F.char_length(column) > limit).select(
            F.lit(table).alias("table_name"),
            F.lit(f"length({column})").alias("rule"),
            F.col(ID_COLUMN[table]).cast("decimal(38,0)").cast("string").alias("row_key"),
        )
        for (name, column), limit in MAX_LENGTH.items()
        if name == table
    ]
    for part in lengths:
        found = found.unionByName(part)
    return found.distinct()
