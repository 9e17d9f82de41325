"""Removal of passages that repeat an earlier passage word for word.

Every run of ``window`` consecutive words gets a rolling Rabin-Karp hash.  Spark
counts the hashes over the whole corpus: a run is repeated if the same words also
start earlier, in a document with a smaller id or earlier in the same one.
Overlapping repeated runs merge into maximal intervals, and the words in them go.
Two different runs share a 64-bit hash with a chance of about n * n / 2**65.

Null and empty texts have no words and stay as empty texts.  Rows that share an id
count as one document after another, in the order of their texts.  A null id comes first.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.lookup import ask_and_answer, chunks_for, text_volume
from spreadscope.llm.words import distinct, find_words, slices

BYTES_PER_WORD = 6


def remove_repeats(documents: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, words before, words removed, intervals removed, kept text.

    Intervals are [first word, word after the last one] pairs.
    """
    volume = text_volume(documents, text)
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    chunked = _in_id_order(rows, chunks_for(volume))

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = distinct(_window_hashes(_ordered(table), window))
        return hashes, np.zeros(len(hashes), bool)

    def starts_earlier(keys: np.ndarray, notes: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        _, first = np.unique(keys, return_index=True)  # the lowest chunk that has the key
        repeated = np.ones(len(keys), bool)
        repeated[first] = False
        return repeated

    def finish(table: pa.Table, answers: np.ndarray) -> pa.Table:
        table = _ordered(table)
        hashes = _window_hashes(table, window)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = np.ones(len(hashes), bool)
        repeated[first] = False
        repeated |= answers[which] if len(hashes) else False
        return _without(table, repeated, window)

    return ask_and_answer(
        chunked, keys_of, starts_earlier, finish,
        "doc_id long, n_words long, n_removed long, removed array<array<int>>, kept string",
        volume // BYTES_PER_WORD,
    )


def _in_id_order(rows: DataFrame, chunks: int) -> DataFrame:
    """Number chunks so that a smaller id never has a higher chunk."""
    ranges = (
        rows.select("doc_id").where("doc_id is not null").repartitionByRange(chunks, "doc_id")
        .groupBy(F.spark_partition_id()).agg(F.min("doc_id").cast("double").alias("low"))
    )
    lows = sorted({row.low for row in ranges.select("low").collect()})[1:]
    if not lows:
        return rows.withColumn("chunk", F.lit(0).cast("long"))
    cut = Bucketizer(splits=[-float("inf"), *lows, float("inf")], inputCol="place", outputCol="range")
    placed = cut.transform(rows.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.7e308))))
    return placed.select("doc_id", "text", F.col("range").cast("long").alias("chunk"))


def _ordered(table: pa.Table) -> pa.Table:
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    return table.take(pc.sort_indices(table, keys, null_placement="at_start"))


def _window_hashes(table: pa.Table, window: int) -> np.ndarray:
    parts = [find_words(part["text"]).windows(window)[1] for part in slices(table, "text")]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _without(table: pa.Table, repeated: np.ndarray, window: int) -> pa.Table:
    """Cut the words under repeated windows; windows are numbered through the table."""
    n_words, n_removed, removed, kept = [], [], [], []
    at = 0
    for value in table["text"]:
        words = (value.as_py() or "").encode().split()
        windows = max(0, len(words) - window + 1)
        own = repeated[at : at + windows]
        at += windows
        spans: list[list[int]] = []
        if own.any():
            edges = np.zeros(len(words) + 1, np.int64)
            hits = np.flatnonzero(own)
            edges[hits] += 1
            np.subtract.at(edges, hits + window, 1)
            covered = np.cumsum(edges[:-1]) > 0
            borders = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
            spans = borders.reshape(-1, 2).tolist()
            n_removed.append(int(covered.sum()))
            rest = compress(words, (~covered).tolist())
        else:
            n_removed.append(0)
            rest = words
        n_words.append(len(words))
        removed.append(spans)
        kept.append(b" ".join(rest).decode())
    return pa.table({
        "doc_id": table["doc_id"],
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "removed": pa.array(removed, pa.list_(pa.list_(pa.int32()))),
        "kept": pa.array(kept, pa.string()),
    })
