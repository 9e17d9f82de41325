"""Links between embedding vectors of one label that point the same way.

Vectors are placed under spherical-cap filters: random directions built as a product
code, one short code for each block of dimensions, so that all directions a vector
comes close to can be listed without trying every one.  A fixed random rotation first
spreads every vector's weight over all blocks.  Vectors that share a filter are compared.  The height of the caps follows the number of vectors, so the expected size of
a filter stays the same; the number of filters is set so that a pair just at the
threshold is missed with a chance of about ``miss``.  A vector that few directions come
close to is placed under its nearest ones instead.

Vectors that are null, zero, or hold null or non-finite components link with nothing,
and so do vectors without a label or of different lengths.  Equal vectors are compared
once.  Rows that share an id are one node.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.components import connected_components
from spreadscope.session import checkpoint_dir

FILTER_SIZE = 12  # vectors expected under one filter
TILE = 1000  # members compared with as many others at once
BLOCKS = 3
LEAST_FILTERS = 128  # a vector under fewer caps gets lower ones, or it may share none with a near one
CAP_STEP = 0.02
HALF_ERROR = 0.002  # cosine error of half-precision copies


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, miss: float = 1e-5,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept (smallest id of its component)."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    sound = rows.where("vec_id is not null and label is not null and v is not null").where(usable)
    classes = sound.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()

    pairs = _linked(classes, threshold, miss).checkpoint()
    both = pairs.union(pairs.select("b", "a"))
    near = both.join(classes.select(F.col("first").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("near"))
    groups = connected_components(pairs)
    heads = (
        classes.join(near, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("node"), "left")
        .select("label", "v", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    joined = rows.join(heads, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked(classes: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Pairs (a, b) of first ids whose vectors reach the threshold, a < b."""
    sizes = classes.groupBy("label", F.size("v").alias("d")).count().groupBy("d").agg(F.max("count")).collect()
    plans = {d: _plan(d, n, threshold, miss) for d, n in sizes}

    def place(batches):
        for batch in batches:
            ids, labels, filters, halves = [], [], [], []
            for k, value in enumerate(batch["v"]):
                x = np.array(value.as_py())
                x /= np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max()
                codes, cap, turn = plans[len(x)]
                turned = turn @ x
                found = _caps(turned, codes, cap)
                while len(found) < LEAST_FILTERS and cap > -1:
                    cap -= CAP_STEP
                    found = _caps(turned, codes, cap)
                half = x.astype(np.float16).tobytes()
                ids += [batch["first"][k].as_py()] * len(found)
                labels += [k] * len(found)
                filters += found.tolist()
                halves += [half] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), batch["label"].take(pa.array(labels, pa.int64())), pa.array(filters, pa.int64()), pa.array(halves, pa.binary())],
                ["id", "label", "filter", "half"])

    kind = classes.schema["label"].dataType.simpleString()
    placed = classes.repartition("first").mapInArrow(place, f"id long, label {kind}, filter long, half binary").withColumn("d", F.length("half"))
    cell = ["label", "d", "filter"]
    tiles = placed.groupBy(cell).agg(F.ceil(F.count("*") / TILE).alias("tiles")).where("tiles > 1")
    # A filter with many vectors is cut into tiles, and every pair of tiles is a group of its own.
    placed = placed.join(tiles, cell, "left").withColumn("tile", F.pmod(F.xxhash64("id"), F.coalesce("tiles", F.lit(1))))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("tiles", F.lit(1)).cast("long") - 1)))
    placed = placed.select(*cell, "id", "half", "tile", F.least("tile", "other").alias("t"), F.greatest("tile", "other").alias("u"))

    def compare(table: pa.Table) -> pa.Table:
        ids, tile = table["id"].to_numpy(), table["tile"].to_numpy()
        x = np.frombuffer(b"".join(v.as_py() for v in table["half"]), np.float16).reshape(len(ids), -1).astype(np.float32)
        t, u = table["t"][0].as_py(), table["u"][0].as_py()
        left, right = np.flatnonzero(tile == t), np.flatnonzero(tile == u)
        near = np.argwhere(x[left] @ x[right].T >= threshold - HALF_ERROR)
        a, b = ids[left[near[:, 0]]], ids[right[near[:, 1]]]
        keep = a != b if t != u else a < b
        return pa.table({"a": np.minimum(a, b)[keep], "b": np.maximum(a, b)[keep]})

    candidates = placed.groupBy(*cell, "t", "u").applyInArrow(compare, "a long, b long").distinct()
    full = classes.select("first", "v")
    both = (
        candidates.join(full.select(F.col("first").alias("a"), F.col("v").alias("x")), "a")
        .join(full.select(F.col("first").alias("b"), F.col("v").alias("y")), "b").select("a", "b", "x", "y")
    )

    def verify(batches):
        for batch in batches:
            x, y = (np.array(batch[k].flatten()) for k in ("x", "y"))
            starts = batch["x"].offsets.to_numpy()[:-1] - batch["x"].offsets[0].as_py()
            if not len(starts):
                continue
            total = lambda values, starts=starts: np.add.reduceat(values, starts)
            cosine = total(x * y) / np.sqrt(total(x * x)) / np.sqrt(total(y * y))
            yield batch.select(["a", "b"]).filter(pa.array(cosine >= threshold))

    return both.mapInArrow(verify, "a long, b long")


def _plan(d: int, n: int, threshold: float, miss: float) -> tuple[list[np.ndarray], float, np.ndarray]:
    """Codes for each block of dimensions, the cap height and the rotation, for n vectors of one label."""
    rng = np.random.default_rng(d)
    blocks = np.array_split(np.arange(d), min(BLOCKS, d))
    x, y, z = (_unit(rng.normal(size=(400, d))) for _ in range(3))
    y = threshold * x + math.sqrt(1 - threshold**2) * _unit(y - (x * y).sum(1, keepdims=True) * x) if d > 1 else x
    z = np.concatenate([_unit(rng.normal(size=(20_000, len(b)))) for b in blocks], 1) / math.sqrt(len(blocks))
    share = min(0.25, max(FILTER_SIZE / n, 1e-5))
    one, two = x @ z.T, y @ z.T
    cap = float(np.quantile(one, 1 - share))
    together = max(1e-7, float(((one >= cap) & (two >= cap)).mean()))
    # Filters of a product code are not independent, hence twice the number.
    filters = 2 * math.log(1 / miss) / together
    codes = [_unit(rng.normal(size=(max(2, math.ceil(filters ** (1 / len(blocks)))), len(b)))) / math.sqrt(len(blocks)) for b in blocks]
    return codes, cap, np.linalg.qr(rng.normal(size=(d, d)))[0]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _caps(x: np.ndarray, codes: list[np.ndarray], cap: float) -> np.ndarray:
    """Numbers of all filters whose direction x exceeds; block by block, dropping prefixes
    that even the best codes of the remaining blocks cannot lift over the cap."""
    borders = np.cumsum([0] + [c.shape[1] for c in codes])
    scores = [c @ x[a:b] for c, a, b in zip(codes, borders[:-1], borders[1:], strict=True)]
    best = np.cumsum([0] + [s.max() for s in scores[::-1]])[::-1]
    names, sums = np.zeros(1, np.int64), np.zeros(1)
    for score, rest in zip(scores, best[1:], strict=True):
        grid = sums[:, None] + score[None, :]
        k, j = np.nonzero(grid >= cap - rest)
        names, sums = names[k] * len(score) + j, grid[k, j]
    return names
