"""Packing documents into training sequences of a fixed number of tokens.

Documents that fit a sequence stay whole.  Longer ones are cut into full pieces, and only
their first piece may be shorter.  Pieces are packed by length alone:

1. Spark counts the pieces of each length.
2. The driver plans sequences for these counts, of which there are at most as many as a
   sequence has tokens.  Pieces above a third of a sequence fit at most twice: each piece
   above a half, the longest first, is matched with the longest partner that fits, which
   leaves the fewest sequences.  Shorter pieces, longest first, then go where they leave the
   smallest gap.  A step of the plan places a whole run of equal pieces in a run of sequences.
3. Every piece finds its place from its length and its rank among the pieces of that length.
   Ranks are counted within each task first, so that no task needs all pieces of a length.

Null and empty texts hold the end id alone.  Rows that share an id, or have none, are
documents of their own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscope.llm.token_files import LETTER, PUNCTUATION, WordEncoder, letters
from spreadscope.llm.words import slices
from spreadscope.session import scratch_dir

_PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, place long"


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut documents into pieces and give each piece its place in a sequence of ``capacity`` tokens.

    ``tokenizer`` is the JSON of a byte-level tokenizer; ``end_id`` closes every document.
    Returns a row for each piece: doc_id, piece (from 0), start (its document's ids before
    it), length, ids (little-endian unsigned 32-bit numbers), sequence_id, offset.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "packed-pieces")
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.mapInArrow(lambda batches: _cut(batches, tokenizer, end_id, capacity), _PIECES).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    shares.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")  # stored, so that Spark knows its size when it picks the join
    plan = plan_sequences(dict(shares.groupBy("length").agg(F.sum("n")).collect()), capacity)

    # Steps in the order of length and rank, so that one search finds a piece's step.
    steps = np.array(sorted(plan), np.int64).reshape(-1, len(Step._fields))
    order = steps[:, 0] << 48 | steps[:, 1]

    @F.arrow_udf("sequence_id long, offset int")
    def find_place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy().astype(np.int64), rank.to_numpy()
        _, first, sequence, each, offset = steps[np.searchsorted(order, length << 48 | rank, "right") - 1].T
        found = sequence + (rank - first) // each, offset + (rank - first) % each * length
        return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1], pa.int32())], ["sequence_id", "offset"])

    placed = pieces.join(shares.drop("n"), ["task", "length"]).withColumn("found", find_place("length", F.col("before") + F.col("place")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "found.sequence_id", "found.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ids of all pieces in their order, n_tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part.ids))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"), F.sum("length").alias("n_tokens"))


class Step(NamedTuple):
    """Pieces of one length, from ``rank`` on, go to the sequences from ``sequence`` on, ``each`` to each."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Step]:
    """Places for counts[length] pieces of every length."""
    steps: list[Step] = []
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = {}  # runs of sequences (first, number) by the room left
    open_gaps: list[int] = []  # the keys of gaps, rising
    opened = 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        steps.append(Step(length, placed[length], sequence, each, offset))
        placed[length] += n

    def leave(gap: int, sequence: int, n: int) -> None:
        if n and gap:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((sequence, n))

    partners = sorted(x for x in counts if capacity < 3 * x and 2 * x <= capacity)
    left = {x: counts[x] for x in partners}
    for length in sorted((x for x in counts if 2 * x > capacity), reverse=True):
        n = counts[length]
        while n:
            fitting = next((x for x in reversed(partners) if left[x] and x <= capacity - length), 0)
            run = min(n, left[fitting]) if fitting else n
            place(length, run, opened, 1, 0)
            if fitting:
                place(fitting, run, opened, 1, length)
                left[fitting] -= run
            leave(capacity - length - fitting, opened, run)
            opened, n = opened + run, n - run
    single = 0  # a piece of the last length that found no equal
    for length in reversed(partners):
        if single and left[length]:
            place(single, 1, opened, 1, 0)
            place(length, 1, opened, 1, single)
            leave(capacity - single - length, opened, 1)
            opened, single, left[length] = opened + 1, 0, left[length] - 1
        pairs, odd = divmod(left[length], 2)
        if pairs:
            place(length, 2 * pairs, opened, 2, 0)
            leave(capacity - 2 * length, opened, pairs)
            opened += pairs
        single = length if odd else single
    if single:
        place(single, 1, opened, 1, 0)
        leave(capacity - single, opened, 1)
        opened += 1

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                fresh = -(-n // (capacity // length))
                leave(capacity, opened, fresh)
                opened += fresh
            gap = open_gaps[at]
            sequence, run = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = min(n, gap // length)
            used = min(run, n // each)
            place(length, used * each, sequence, each, capacity - gap)
            leave(gap - each * length, sequence, used)
            leave(gap, sequence + used, run - used)
            n -= used * each
    return steps


def _cut(batches, tokenizer: str, end_id: int, capacity: int):
    """Encode texts and cut them into pieces, each with its rank among the task's pieces of its length."""
    encode, task, ranks = ByteLevelEncoder(tokenizer, np.uint32), TaskContext.get().partitionId(), [0] * (capacity + 1)
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for part in slices(batch, "text"):
            out = []
            encoded = encode([x or "" for x in part["text"].to_pylist()])
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoded, strict=True):
                ids += end
                total, start, piece = len(ids) // 4, 0, 0
                stop = total % capacity or capacity
                while start < total:
                    length = stop - start
                    out.append((doc_id, piece, start, length, ids[4 * start : 4 * stop], task, ranks[length]))
                    ranks[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
            columns = [pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "task", "place"])


class ByteLevelEncoder(WordEncoder):
    """Ids of texts for a byte-level tokenizer, whose tokens may begin with blanks but never hold one after a letter."""

    def word(self, part: bytes) -> str:
        return part.decode()

    def cuts(self, data: np.ndarray, whole: bool) -> np.ndarray:
        """Such tokenizers split a text before the white space that follows a word, and after a single line feed before a letter."""
        # Characters that begin with these bytes may be white space too.
        wide = np.isin(data, [0xE1, 0xE2, 0xE3])
        solid = data > 32
        solid[1:] &= data[:-1] != 0xC2
        solid[2:] &= ~wide[:-2]
        letter, cuts = letters(data), np.zeros(len(data), bool)
        cuts[1:] = (data[1:] == 32) & solid[:-1]
        if not whole:
            cuts[1:] |= (PUNCTUATION[data[1:]] | (data[1:] == 10)) & letter[:-1]
            cuts[2:] |= LETTER[data[2:]] & (data[1:-1] == 10) & solid[:-2]
        return cuts
