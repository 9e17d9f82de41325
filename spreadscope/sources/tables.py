"""Reading the stored tables and feeds from a folder of Parquet datasets.

A folder holds one dataset per table, named ``<table>.parquet`` (a file or a
folder of part files).  Reads are lazy and column-pruned by Catalyst; the
declared schema is checked against the file footer first, so a file with a
renamed or retyped column fails loudly instead of being cast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadscope.schema import ALL_TABLES, ID_COLUMN


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless names and types match in order (nullability aside)."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: declared {_shape(declared)} but the file holds {_shape(found)}"
        )


def read_table(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Read one table, failing unless its files carry the declared columns and types.

    Spark merges the schemas of all file footers in a distributed job, so a file
    with other columns or types is found too.
    """
    declared = ALL_TABLES[name]
    paths = [path] if isinstance(path, str) else list(path)
    if not paths:
        return spark.createDataFrame([], declared)
    try:
        found = spark.read.option("mergeSchema", True).parquet(*paths).schema
    except Exception as err:  # Spark cannot merge files whose types differ
        if "CANNOT_MERGE" not in str(err):
            raise
        raise SchemaMismatch(f"{name}: its files hold different types") from err
    check_schema(name, found, declared)
    return spark.read.schema(found).parquet(*paths)


class Tables(Mapping):
    """A bundle of the tables one job reads, loaded on first use.

    ``db.markets`` and ``db["markets"]`` return the same DataFrame; a loader
    callback decides where the data lives, so operators never see paths.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        overrides: dict | None = None,
        id_marks: Callable[[str], int | None] | None = None,
    ):
        self._loader = loader
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._id_marks = id_marks
        self._given = set(self._cache)  # frames that may not be what is stored

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in ALL_TABLES:
                raise KeyError(name)
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as err:
            raise AttributeError(name) from err

    def __iter__(self):
        return iter(ALL_TABLES)

    def __len__(self) -> int:
        return len(ALL_TABLES)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle that returns the given frames in place of some tables."""
        merged = Tables(self._loader, {**self._cache, **frames}, self._id_marks)
        merged._given = self._given | set(frames)
        return merged

    def max_id(self, name: str) -> int:
        """The largest id stored in ``name`` (0 when empty).

        A warehouse keeps this as a high-water mark updated on every append,
        so no scan is needed; otherwise the id column is aggregated once.
        """
        if self._id_marks is not None and name not in self._given:
            mark = self._id_marks(name)
            if mark is not None:
                return mark
        value = self[name].agg(F.max(ID_COLUMN[name])).first()[0]
        return int(value or 0)


def folder_tables(spark: SparkSession, folder: str) -> Tables:
    """The tables stored in ``folder`` as ``<table>.parquet`` datasets."""
    root = folder.rstrip("/")
    return Tables(lambda name: read_table(spark, f"{root}/{name}.parquet", name))


def read_report(db: Tables, names: list[str] | None = None) -> DataFrame:
    """One row per table: every row counted, and distinct non-null first-column values.

    Each table is reduced by its own aggregate (partial counts before the
    shuffle); the union of the nine one-row results is tiny.
    """
    parts = []
    for name in names or list(ALL_TABLES):
        first = ID_COLUMN[name]
        parts.append(
            db[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct(F.col(first)).alias("distinct_first"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        F.col("table_name").cast("string"),
        F.col("row_count").cast("bigint"),
        F.col("distinct_first").cast("bigint"),
    )


# The singular table names of the source schema, so SQL written against it
# runs through spark.sql unchanged.
SINGULAR_NAMES = {
    "exchanges": "exchange",
    "tokens": "token",
    "markets": "market",
    "funding_rates": "funding_rate",
    "market_prices": "market_price",
    "arbitrage_opportunities": "arbitrage_opportunity",
}


def register_views(db: Tables, names: list[str] | None = None, singular: bool = True) -> list[str]:
    """Register the tables as temporary views for ``spark.sql``; returns the view names.

    Views are lazy: a query reads only the columns and row groups it needs,
    with the same pushdown as the DataFrame API.
    """
    registered = []
    for name in names or list(ALL_TABLES):
        df = db[name]
        df.createOrReplaceTempView(name)
        registered.append(name)
        if singular and name in SINGULAR_NAMES:
            df.createOrReplaceTempView(SINGULAR_NAMES[name])
            registered.append(SINGULAR_NAMES[name])
    return registered
