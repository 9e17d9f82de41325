"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

The result is exact: every pair at or above the threshold is linked.

1. Every document is reduced to its set of shingle hashes, and the corpus counts in
   how many documents each shingle occurs.  A pair above the threshold must share one
   of the rarest shingles of both documents, so a document whose rarest shingles are
   its own has no partner and drops out.
2. Equal sets collapse to one representative.
3. Representatives that share a rare shingle and a size band are first compared with
   one hub each, which joins large groups of near copies with few comparisons.
4. What may still be linked, documents that share a rare shingle and a tile of
   neighbouring sizes but not a component, is compared in full.  Bit counts of hashed
   bitmaps bound the overlap from above before the sorted sets are intersected.

Null and blank texts have an empty set and link with nothing.  Texts shorter than a
shingle count as one shingle.  Rows that share an id are one node; a null id links
with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.components import connected_components, tasks_for
from spreadscope.llm.lookup import ask_and_answer, by_hash, chunks_for, text_volume
from spreadscope.llm.words import U64, find_words, slices
from spreadscope.session import scratch_dir

BYTES_PER_WORD = 6
BITMAP_LONGS = 8
HUB_ROUNDS = 2

_PROFILE = pa.schema([
    ("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()),
    ("rare", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64())), ("shingles", pa.binary()),
])


def near_duplicate_groups(
    documents: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its group's smallest id)."""
    spark = documents.sparkSession
    folder = scratch_dir(spark, "shingles")
    _profiles(documents, percent, words, key, text).write.parquet(folder)
    profiles = spark.read.parquet(folder)

    open_sets = profiles.where("digest is not null and doc_id is not null")
    classes = open_sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = open_sets.select("doc_id", "digest").join(classes, "digest").select("doc_id", "first")
    heads = open_sets.join(copies.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")

    links = _links(heads, percent, tasks_for(profiles))
    groups = connected_components(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).union(links))
    return (
        profiles.join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def _profiles(documents: DataFrame, percent: int, words: int, key: str, text: str) -> DataFrame:
    """Set sizes of all documents, and sets with their rare shingles where a partner is possible."""
    volume = text_volume(documents, text)
    expected = volume // BYTES_PER_WORD
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Counting needs no full hashes: a chance match only makes a shingle look less rare.
    dropped = U64(max(0, 64 - 14 - math.ceil(math.log2(expected + 2))))

    def shortened(hashes: np.ndarray) -> np.ndarray:
        return hashes >> dropped << dropped

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = _sets(table, words)
        keys, counts = np.unique(shortened(hashes), return_counts=True)
        return keys, np.minimum(counts, 65_535).astype(np.uint16)

    def documents_with(keys: np.ndarray, notes: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        _, which = np.unique(keys, return_inverse=True)
        return np.minimum(np.bincount(which, notes), 65_535).astype(np.uint16)[which]

    def finish(table: pa.Table, answers: np.ndarray) -> pa.Table:
        hashes, borders = _sets(table, words)
        _, which = np.unique(shortened(hashes), return_inverse=True)
        spread = answers[which]
        out = [_profile(hashes[a:b], spread[a:b], percent) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        columns = [table["doc_id"].combine_chunks(), *(list(x) for x in zip(*out, strict=True))]
        return pa.Table.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, _PROFILE, strict=True)], schema=_PROFILE)

    return ask_and_answer(
        by_hash(rows, "doc_id", chunks_for(volume)), keys_of, documents_with, finish,
        "doc_id long, n long, digest binary, rare array<long>, bits array<long>, shingles binary", expected,
    )


def _sets(table: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document in ascending order, end to end, with borders."""
    parts, sizes = [], []
    for part in slices(table, "text"):
        found = find_words(part["text"], lower=True)
        first, hashes = found.windows(words)
        owner = np.searchsorted(found.borders, first, "right") - 1
        short = np.flatnonzero((found.counts > 0) & (found.counts < words))
        whole = found.sequences(found.borders[short], found.counts[short]) if len(short) else np.zeros(0, U64)
        owner, hashes = np.concatenate((owner, short)), np.concatenate((hashes, whole))
        order = np.argsort(hashes)
        order = order[np.argsort(owner[order], kind="stable")]
        owner, hashes = owner[order], hashes[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        parts.append(hashes[fresh])
        sizes.append(np.bincount(owner[fresh], minlength=part.num_rows))
    borders = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))) if sizes else np.zeros(1, np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0, U64)), borders


def _profile(shingles: np.ndarray, spread: np.ndarray, percent: int) -> tuple:
    """Size, and for sets that can have a partner: digest, rare shared shingles, bitmap, set."""
    n = len(shingles)
    rarest = n - -(-percent * n // 100) + 1
    if not n or np.count_nonzero(spread == 1) >= rarest:
        return n, None, None, None, None
    order = np.lexsort((shingles, spread))[:rarest]
    rare = shingles[order[spread[order] > 1]]
    places = np.bincount((shingles % U64(64 * BITMAP_LONGS)).astype(np.int64), minlength=64 * BITMAP_LONGS) & 1
    bits = np.packbits(places.astype(np.uint8)).view(np.int64)
    digest = np.array([n, shingles.sum(), np.bitwise_xor.reduce(shingles * (shingles >> U64(7) | U64(1)))], U64)
    return n, digest.tobytes(), rare.view(np.int64).tolist(), bits.tolist(), shingles.tobytes()


def _links(heads: DataFrame, percent: int, tasks: int) -> DataFrame:
    """All links between different sets, but for those inside an already linked group, stored by so many tasks."""
    places = heads.select("doc_id", "n", F.explode("rare").alias("shingle"))
    found = None
    for _ in range(HUB_ROUNDS):
        placed = _with_component(places, found)
        pairs = _hub_pairs(placed, percent)
        linked = _verified(pairs, heads, percent, tasks)
        found = linked if found is None else found.union(linked)
    rest = _tile_pairs(_with_component(places, found), heads.select("doc_id", "bits"), percent)
    return found.union(_verified(rest, heads, percent, tasks))


def _with_component(places: DataFrame, links: DataFrame | None) -> DataFrame:
    if links is None:
        return places.withColumn("component", F.col("doc_id"))
    groups = connected_components(links)
    joined = places.join(groups, F.col("doc_id") == F.col("node"), "left")
    return joined.select("doc_id", "n", "shingle", F.coalesce("component", "doc_id").alias("component"))


def _band(percent: int, shift: float = 0.0):
    """Number of a size band; linked sets lie in the same band or in neighbouring ones."""
    return F.floor(F.log(F.col("n")) / math.log(100 / percent) + shift).cast("int")


def _hub_pairs(places: DataFrame, percent: int) -> DataFrame:
    """Each document with the hub that most of its rare shingles name.

    A hub is the first member of the smallest component with that shingle and size band.
    Two overlapping sets of bands keep groups of similar sizes together.
    """
    banded = places.withColumn("band", F.explode(F.array(_band(percent) * 2, _band(percent, 0.5) * 2 + 1)))
    hubs = banded.groupBy("shingle", "band").agg(F.min(F.struct("component", "doc_id")).alias("hub"))
    named = (
        banded.join(hubs, ["shingle", "band"]).where("hub.component != component")
        .groupBy("doc_id", F.col("hub.doc_id").alias("hub")).count()
    )
    return named.groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("b")).withColumnRenamed("doc_id", "a")


def _tile_pairs(places: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a rare shingle and may reach the threshold.

    Members of a shingle's largest component are not compared with each other, so only
    the others are matched against all members in neighbouring size bands.
    """
    sizes = places.groupBy("shingle", "component").count()
    mixed = sizes.groupBy("shingle").agg(F.count("*").alias("parts"), F.max_by("component", F.struct("count", "component")).alias("main"))
    members = places.join(mixed.where("parts > 1"), "shingle").join(bitmaps, "doc_id").withColumn("band", _band(percent))
    left = members.where("component != main").alias("x")
    right = members.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))).alias("y")
    differing = sum((F.bit_count(F.col("x.bits")[k].bitwiseXOR(F.col("y.bits")[k])) for k in range(BITMAP_LONGS)), F.lit(0))
    total = F.col("x.n") + F.col("y.n")
    return (
        left.join(right, ["shingle", "band"])
        .where((F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))))
        # overlap <= (total - differing) / 2, and a link needs (100 + percent) * overlap >= percent * total
        .where((100 + percent) * (total - differing) >= 2 * percent * total)
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, tasks: int) -> DataFrame:
    """The pairs whose exact similarity reaches the threshold, checkpointed."""
    sets = sets.select("doc_id", "shingles")
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    )

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                common = len(x) + len(y) - len(np.union1d(x, y)) if _comparable(len(x), len(y), percent) else 0
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(check, "a long, b long").repartition(tasks).checkpoint()


def _comparable(x: int, y: int, percent: int) -> bool:
    return 100 * min(x, y) >= percent * max(x, y)
