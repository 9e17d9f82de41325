"""Embedding vectors as whole numbers, so that sums over any number of rows are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2**25  # magnitude below which squared distances of 2,000 components fit 64 bits


def usable_vectors(vectors: DataFrame, key: str, vector: str, label: str | None = None) -> DataFrame:
    """(vec_id, v[, label]) of the rows whose vector is neither null nor empty and has only finite components."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    columns = [F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v")]
    columns += [F.col(label).alias("label")] if label else []
    return vectors.select(*columns).where(F.size("v") > 0).where(finite)


def whole_numbers(column: pa.Array, size: int, scale: int = 1024) -> np.ndarray:
    """floor(scale * component) of vectors with ``size`` components, a row each."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * float(scale))
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a vector component lies beyond {LARGEST // scale}")
    return values.astype(np.int64).reshape(len(column), size)
