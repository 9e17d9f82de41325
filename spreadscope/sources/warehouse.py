"""Stored tables as Parquet folders, published together through a manifest.

Parquet folders cannot be updated in place, so every write goes to a new
folder and a commit publishes a new manifest version that lists, for each
table, the folders that make it up.  This gives the jobs what they need:

* appends add a folder; replacements (a merged rate history, a reduced
  table after a delete) point the table at a new folder, never overwriting
  a path that the same plan reads;
* a job with several steps publishes all of them or none: a failure before
  the commit leaves the previous version in force;
* a stream records the last micro-batch it applied in the same commit as
  that batch's rows, so a replayed batch is recognised and skipped.

Files written here carry the declared columns, and those of a given folder are checked
once, so that a later job does not open the footers of old files again.

The manifest itself is a small Parquet dataset partitioned by version,
written and read with Spark, so the root may be on any file system the
cluster can reach; finding the newest version reads footers only.  Seed folders (read-only tables laid
out as ``<table>.parquet``) can serve as the first version without copying.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadscope.schema import ALL_TABLES, ID_COLUMN, MARKET_STATE_TABLES, REJECTED
from spreadscope.sources.tables import Tables, read_table

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Sort order of rows within written files, so Parquet min/max statistics let
# scans skip row groups by market and time.
WRITE_ORDER = {
    "funding_rates": ["market_id", "effective_from"],
    "market_prices": ["market_id", "last_update"],
    "arbitrage_opportunities": ["calculated_at", "market1_id"],
}

KNOWN_SCHEMAS = {**ALL_TABLES, **REJECTED, **MARKET_STATE_TABLES}

MARKET_GROUPS = 16


def month_of(column: str) -> Column:
    """The 'yyyy-MM' slice of a timestamp column, in the session time zone (UTC)."""
    return F.date_format(F.col(column), "yyyy-MM")


def market_group(column: str = "market_id") -> Column:
    """The slice of a market's rows in the tables that hold state by market."""
    return F.concat(F.lit("group-"), F.pmod(F.col(column), F.lit(MARKET_GROUPS)))


# Tables stored in slices, so that a change rewrites only the slices it touches: rate history
# by month (UTC), and what is kept for each market by groups of markets.
SLICES = {"funding_rates": lambda: month_of("effective_from"), **dict.fromkeys(MARKET_STATE_TABLES, market_group)}
SLICE_DIR = "_slice"


def slice_of(path: str) -> str | None:
    """The slice that a folder holds, or None for a folder with rows of any slice."""
    marker = f"/{SLICE_DIR}="
    return path.rsplit(marker, 1)[1] if marker in path else None


class CommitConflict(RuntimeError):
    """Another writer published the same manifest version first."""


class Warehouse:
    """The tables below ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self._version: int | None = None
        self._tables: dict[str, list[str]] = {}
        self._markers: dict[str, str] = {}
        self._checked: set[str] = set()  # given folders whose files carry the declared columns
        self.refresh()

    # -- manifest -----------------------------------------------------------

    @property
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def refresh(self) -> None:
        """Load the newest published manifest (or the seed when there is none)."""
        newest = self._newest()
        self._tables, self._markers = {}, {}
        if newest is None:
            self._version = 0
            if self.seed:
                self._tables = {name: [f"{self.seed}/{name}.parquet"] for name in ALL_TABLES}
            return
        self._version = newest
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self._manifest_dir}/version={newest}")
        for kind, name, value in manifest.select("kind", "name", "value").collect():
            if kind == "table":
                self._tables[name] = json.loads(value)
            else:
                self._markers[name] = value
        self._checked.update(json.loads(self._markers.get("checked", "[]")))

    def _newest(self) -> int | None:
        """The highest version with a written manifest; empty folders do not count."""
        log = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("version", T.IntegerType())])
        try:
            # Only the partition column is needed, so this reads file footers, not rows.
            return self.spark.read.schema(log).parquet(self._manifest_dir).agg(F.max("version")).first()[0]
        except Exception as err:  # no manifest written yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return None

    @property
    def version(self) -> int:
        return self._version or 0

    def marker(self, name: str) -> str | None:
        return self._markers.get(name)

    def description(self, name: str) -> str | None:
        return self._markers.get(f"description:{name}")

    def paths(self, name: str) -> list[str]:
        return list(self._tables.get(name, []))

    def has(self, name: str) -> bool:
        return name in self._tables

    # -- reading ------------------------------------------------------------

    def read(self, name: str, paths: Iterable[str] | None = None) -> DataFrame:
        paths = list(self.paths(name) if paths is None else paths)
        schema = KNOWN_SCHEMAS.get(name)
        if schema is None:
            raise KeyError(f"unknown table {name}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        unchecked = [p for p in paths if p not in self._checked and not p.startswith(f"{self.root}/")]
        if unchecked:
            read_table(self.spark, unchecked, name)
            self._checked.update(unchecked)
        return self.spark.read.schema(schema).parquet(*paths)

    def tables(self) -> Tables:
        """The tables as they are stored now; later commits do not change them."""
        paths, markers = {n: list(p) for n, p in self._tables.items()}, dict(self._markers)

        def id_mark(name: str) -> int | None:
            value = markers.get(f"max_id:{name}")
            return None if value is None else int(value)

        return Tables(lambda name: self.read(name, paths.get(name, [])), id_marks=id_mark)

    def transaction(self) -> "Transaction":
        return Transaction(self)

    # -- writing ------------------------------------------------------------

    def _write(self, name: str, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder; returns the folders that now hold its rows."""
        path = f"{self.root}/{name}/part-{uuid.uuid4().hex}"
        schema = KNOWN_SCHEMAS[name]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        order = WRITE_ORDER.get(name, [])
        if name not in SLICES:
            if order:
                out = out.sortWithinPartitions(*order)
            out.write.mode("errorifexists").parquet(path)
            return [path]
        # Rebalancing brings the rows of a slice together and still splits large slices.
        out = out.withColumn(SLICE_DIR, SLICES[name]()).hint("rebalance", SLICE_DIR).sortWithinPartitions(SLICE_DIR, *order)
        out.write.mode("errorifexists").partitionBy(SLICE_DIR).parquet(path)
        listing = self.spark.read.schema(
            T.StructType(schema.fields + [T.StructField(SLICE_DIR, T.StringType())])
        ).parquet(path)
        slices = sorted(r[0] for r in listing.select(SLICE_DIR).distinct().collect())
        return [f"{path}/{SLICE_DIR}={s}" for s in slices]

    def _publish(self, tables: dict[str, list[str]], markers: dict[str, str]) -> None:
        version = self.version + 1
        markers = {**markers, "checked": json.dumps(sorted(self._checked))}
        rows = [("table", n, json.dumps(p)) for n, p in sorted(tables.items())]
        rows += [("marker", n, v) for n, v in sorted(markers.items())]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
        while True:
            try:
                manifest.write.mode("errorifexists").parquet(f"{self._manifest_dir}/version={version}")
                break
            except Exception as err:
                if "already exists" not in str(err) and "PATH_ALREADY_EXISTS" not in str(err):
                    raise
                if (self._newest() or 0) >= version:
                    raise CommitConflict(f"manifest version {version} exists") from err
            version += 1  # a job that stopped while publishing left an empty folder
        self._version = version
        self._tables = {n: list(p) for n, p in tables.items()}
        self._markers = dict(markers)


class Transaction:
    """Pending writes to a warehouse, published together by commit()."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._tables = {n: list(p) for n, p in warehouse._tables.items()}
        self._markers = dict(warehouse._markers)
        self.written: dict[str, list[str]] = {}

    def read(self, name: str) -> DataFrame:
        """The table as this transaction would publish it."""
        return self.warehouse.read(name, self._tables.get(name, []))

    def has(self, name: str) -> bool:
        return name in self._tables

    def tables(self) -> Tables:
        return Tables(self.read, id_marks=self._id_mark)

    def _id_mark(self, name: str) -> int | None:
        value = self._markers.get(f"max_id:{name}")
        return None if value is None else int(value)

    def _raise_mark(self, name: str, written: DataFrame, known_before: bool) -> None:
        """Keep the id high-water mark: the previous mark or the new rows' largest id."""
        if name not in ID_COLUMN or not known_before:
            return
        new = written.agg(F.max(ID_COLUMN[name])).first()[0]
        if new is not None:
            self._markers[f"max_id:{name}"] = str(max(int(new), self._id_mark(name) or 0))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as new rows of ``name``; returns the rows as written."""
        known = self._ensure_mark(name)
        paths = self.warehouse._write(name, df)
        self._tables.setdefault(name, []).extend(paths)
        self.written.setdefault(name, []).extend(paths)
        written = self.warehouse.read(name, paths)
        self._raise_mark(name, written, known)
        return written

    def sliced(self, name: str) -> bool:
        """Whether every folder of ``name`` holds a single slice, so that slices can be replaced."""
        paths = self._tables.get(name, [])
        return name in SLICES and all(slice_of(p) for p in paths)

    def read_slices(self, name: str, slices: list[str]) -> DataFrame:
        """The rows of ``name`` stored in the given slices; no other file is opened."""
        wanted = set(slices)
        return self.warehouse.read(name, [p for p in self._tables.get(name, []) if slice_of(p) in wanted])

    def replace_slices(
        self, name: str, slices: list[str], df: DataFrame, new_rows: DataFrame | None = None
    ) -> DataFrame:
        """Make ``df`` the whole content of the given slices of ``name``; other slices stay."""
        known = self._ensure_mark(name)
        wanted = set(slices)
        paths = self.warehouse._write(name, df)
        stray = {slice_of(p) for p in paths} - wanted
        if stray:
            raise ValueError(f"rows outside the replaced slices: {sorted(stray)}")
        kept = [p for p in self._tables.get(name, []) if slice_of(p) not in wanted]
        self._tables[name] = kept + paths
        self.written.setdefault(name, []).extend(paths)
        written = self.warehouse.read(name, paths)
        self._raise_mark(name, new_rows if new_rows is not None else written, known)
        return written

    def paths(self, name: str) -> list[str]:
        return list(self._tables.get(name, []))

    def replace(self, name: str, df: DataFrame, new_rows: DataFrame | None = None) -> DataFrame:
        """Make ``df`` the whole content of ``name``; returns it as written.

        ``new_rows``, when given, are the rows whose ids are new; the id mark
        is raised from them alone.  Ids never go below the previous mark, so
        removed ids are not reused.
        """
        known = self._ensure_mark(name)
        paths = self.warehouse._write(name, df)
        self._tables[name] = paths
        self.written.setdefault(name, []).extend(paths)
        written = self.warehouse.read(name, paths)
        self._raise_mark(name, new_rows if new_rows is not None else written, known)
        return written

    def link(self, name: str, path: str) -> None:
        """Read ``name`` from a given folder, which is never written."""
        self._tables[name] = [path]

    def describe(self, name: str, text: str | None) -> None:
        """Keep a description with a table; None removes it."""
        self._markers.pop(f"description:{name}", None)
        if text is not None:
            self._markers[f"description:{name}"] = text

    def _ensure_mark(self, name: str) -> bool:
        """Record the current largest id once (one aggregate) before the first write."""
        if name not in ID_COLUMN or name not in self._tables:
            return False
        if self._id_mark(name) is None:
            self._markers[f"max_id:{name}"] = str(self.tables().max_id(name))
        return True

    def marker(self, name: str) -> str | None:
        return self._markers.get(name)

    def set_marker(self, name: str, value) -> None:
        self._markers[name] = str(value)

    def commit(self) -> None:
        self.warehouse._publish(self._tables, self._markers)

    def __enter__(self) -> "Transaction":
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        if exc_type is None:
            self.commit()
        return False
