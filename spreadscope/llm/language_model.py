"""Scores texts with a hashed maximum-entropy language model learnt from the corpus.

Word counts come from every training document.  Words fall into classes by how often
they occur; very frequent words are spread over classes of a few words each.  The
probability of a word is that of its class after the preceding words, a softmax over
hashed n-gram and skip features, times its share of the class.  A word that no
training document holds is the one unknown word of class 0.  While training, each word
counts as often as it occurs elsewhere, so the class of rare words is learnt as it
will be met in new texts.

The softmax is trained by rounds of distributed gradient updates: every task starts
from the shared weights, updates them over its documents in small steps, and the
results are averaged row by row.

A text is its lower-cased (A-Z) words and one end mark; null and blank texts are the
end mark alone.  Rows that share an id are scored each on its own; a null id belongs
to the training documents unless the caller says otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.lookup import ask_and_answer, by_hash, chunks_for, text_volume
from spreadscope.llm.words import U64, find_words, mix, slices
from spreadscope.session import scratch_dir

CLASSES = 64
RARE_CLASSES = 24  # the other classes hold frequent words, dealt out by hash
FREQUENT = 2.0**-13  # share of all training words from which a word is frequent
ROWS = 4096  # hashed weights for each kind of feature
FEATURES = 4  # previous word, the one before, the one before that, and the previous pair
STEP_WORDS = 8192
BYTES_PER_WORD = 6
END = mix(np.array([7], U64))[0]
OWNED = U64(1 << 63)

_ENCODED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, new_types long, "
    "log_plus_one double, log_count double, levels binary, marks binary"
)


@dataclass
class Model:
    """Weights of the class softmax and the number of training words in each class."""

    total: int = 0
    types: int = 0
    bias: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES * ROWS, CLASSES), np.float32))
    class_words: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES))


def score_texts(
    documents: DataFrame, held_out: Column, rounds: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every text after learning from the rows where ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known (words seen in training), train_tokens,
    base_score (add-one unigram log10 probability) and score (the model's).
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "encoded")
    _encoded(documents, held_out, key, text).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)
    model = _prior(encoded)
    for _ in range(rounds if model.total else 0):
        model = _trained(encoded.where("not held_out"), model)
    log_all = float(np.log10(model.total + model.types + 1))
    scored = encoded.select("doc_id", "held_out", "n_tokens", "n_known", "log_plus_one", "log_count", "levels", "marks").mapInArrow(
        _scorer(model), "doc_id long, held_out boolean, n_tokens long, n_known long, log_plus_one double, score double")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("log_plus_one") - F.col("n_tokens") * F.lit(log_all)).alias("base_score"), "score",
    )


def _encoded(documents: DataFrame, held_out: Column, key: str, text: str) -> DataFrame:
    """Each document's words as frequency levels and 16-bit marks, with its count sums."""
    volume = text_volume(documents, text)
    rows = documents.select(
        F.col(key).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, borders = _tokens(table)
        keys, which = np.unique(hashes, return_inverse=True)
        learnt = np.repeat(~table["held_out"].to_numpy(), np.diff(borders))
        return keys, np.bincount(which[learnt], minlength=len(keys)).astype(np.uint32)

    def totals(keys: np.ndarray, notes: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(which, notes).astype(U64)
        out = counts[which]
        out[first] |= np.where(counts > 0, OWNED, U64(0))
        return out

    def finish(table: pa.Table, answers: np.ndarray) -> pa.Table:
        hashes, borders = _tokens(table)
        _, which = np.unique(hashes, return_inverse=True)
        new_types = np.zeros(table.num_rows, np.int64)
        new_types[0] = np.count_nonzero(answers & OWNED)
        counts = (answers & ~OWNED)[which]
        levels, marks = _levels(counts), (hashes & U64(0xFFFF)).astype(np.uint16)
        parts = list(zip(borders[:-1], borders[1:], strict=True))
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(borders),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), borders[:-1]), "new_types": new_types,
            "log_plus_one": np.add.reduceat(np.log10(counts + 1.0), borders[:-1]),
            "log_count": np.add.reduceat(np.log10(np.maximum(counts, 1).astype(float)), borders[:-1]),
            "levels": pa.array([levels[a:b].tobytes() for a, b in parts], pa.binary()),
            "marks": pa.array([marks[a:b].tobytes() for a, b in parts], pa.binary()),
        })

    return ask_and_answer(by_hash(rows, "doc_id", chunks_for(volume)), keys_of, totals, finish, _ENCODED, volume // BYTES_PER_WORD)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each document, and the documents' borders."""
    parts, sizes = [], []
    for part in slices(table, "text"):
        found = find_words(part["text"], lower=True)
        parts.append(np.insert(found.hashes, found.borders[1:], END))
        sizes.append(found.counts + 1)
    return np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def _levels(counts: np.ndarray) -> np.ndarray:
    """0 to 8 for these counts, then two levels for each doubling."""
    high = 9 + np.floor(2 * np.log2(np.maximum(counts, 9) / 9.0))
    return np.where(counts < 9, counts, high).astype(np.uint8)


def _classes(levels: np.ndarray, marks: np.ndarray, total: int) -> np.ndarray:
    """Class of each word from its level, and for frequent words from its mark."""
    frequent = max(9, 9 + int(np.floor(2 * np.log2(max(total * FREQUENT, 9) / 9))))
    of_level = np.arange(256)
    of_level[9:] = 9 + np.minimum((of_level[9:] - 9) * (RARE_CLASSES - 9) // max(1, frequent - 9), RARE_CLASSES - 10)
    spread = RARE_CLASSES + marks.astype(np.int64) % (CLASSES - RARE_CLASSES)
    return np.where(levels >= frequent, spread, of_level[levels])


def _features(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Weight rows (one column for each kind of feature) from the words before each word."""
    before = []
    at = np.arange(len(marks))
    since = at - np.repeat(starts, np.diff(np.append(starts, len(marks))))
    for back in (1, 2, 3):
        before.append(np.where(since >= back, marks[np.maximum(at - back, 0)].astype(np.int64) + 1, 0))
    pair = (before[0] * 1_000_003 + before[1]) * 7919 >> 7
    return np.stack([(x % ROWS) + k * ROWS for k, x in enumerate((*before, pair))], 1)


def _prior(encoded: DataFrame) -> Model:
    """Corpus totals, class sizes, and class frequencies as the starting weights."""
    types, total = encoded.agg(F.sum("new_types"), F.sum(F.when(~F.col("held_out"), F.col("n_tokens")))).first()
    model = Model(total=total or 0, types=types or 0)
    if not model.total:
        return model

    def count(batches):
        met, as_new = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for levels, marks, _ in _streams(batches):
            met += np.bincount(_classes(levels, marks, model.total), minlength=CLASSES)
            as_new += np.bincount(_classes(_elsewhere(levels), marks, model.total), minlength=CLASSES)
        yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES), "met": met, "as_new": as_new})

    learnt = encoded.where("not held_out").select("levels", "marks")
    sums = learnt.mapInArrow(count, "class long, met long, as_new long").groupBy("class").sum("met", "as_new").collect()
    as_new = np.zeros(CLASSES)
    for k, met, new in sums:
        model.class_words[k], as_new[k] = met, new
    model.bias = np.log((as_new + 0.5) / (as_new + 0.5).sum()).astype(np.float32)
    return model


def _elsewhere(levels: np.ndarray) -> np.ndarray:
    """Levels that the words have without the present occurrence."""
    return np.where((levels > 0) & (levels < 9), levels - 1, levels).astype(np.uint8)


def _streams(batches):
    """Levels, marks and document starts of a few documents at a time."""
    for batch in batches:
        sizes = np.array([len(x.as_buffer()) for x in batch["levels"]], np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 1_000_000, "right")))
            rows = batch.slice(start, stop - start)
            own = sizes[start:stop]
            yield (
                np.frombuffer(b"".join(x.as_py() for x in rows["levels"]), np.uint8),
                np.frombuffer(b"".join(x.as_py() for x in rows["marks"]), np.uint16),
                np.cumsum(own) - own,
            )
            start = stop


def _chances(model_weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Class probabilities for each line of feature rows."""
    logits = model_weights[rows[:, 0]] + bias
    for k in range(1, FEATURES):
        logits += model_weights[rows[:, k]]
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def _trained(encoded: DataFrame, model: Model, rate: float = 0.1) -> Model:
    """One round of gradient updates over all training documents."""

    def update(batches):
        weights = model.weights.copy()
        squares = np.full(len(weights), 1.0, np.float32)
        met = np.zeros(len(weights), np.float32)
        for levels, marks, starts in _streams(batches):
            rows, classes = _features(marks, starts), _classes(_elsewhere(levels), marks, model.total)
            for at in range(0, len(rows), STEP_WORDS):
                own, right = rows[at : at + STEP_WORDS], classes[at : at + STEP_WORDS]
                slope = _chances(weights, model.bias, own)
                slope[np.arange(len(right)), right] -= 1
                for k in range(FEATURES):
                    order = np.argsort(own[:, k], kind="stable")
                    line = own[order, k]
                    first = np.flatnonzero(np.diff(line, prepend=-1))
                    change, line = np.add.reduceat(slope[order], first), line[first]
                    squares[line] += (change * change).mean(1)
                    weights[line] -= rate * change / np.sqrt(squares[line])[:, None]
                    met[line] += np.diff(np.append(first, len(own)))
        used = np.flatnonzero(met)
        for part in np.array_split(used, max(1, len(used) // 256)):
            sums = np.column_stack((weights[part] * met[part, None], met[part])).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"line": part, "sums": pa.array(list(sums), pa.list_(pa.float64()))})

    sums = encoded.select("levels", "marks").mapInArrow(update, "line long, sums array<double>")
    lines = sums.groupBy("line").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(CLASSES + 1))).alias("sums"))
    weights = model.weights.copy()
    for line, total in lines.toLocalIterator():
        weights[line] = np.array(total[:-1]) / total[-1]
    return Model(model.total, model.types, model.bias, weights, model.class_words)


def _scorer(model: Model):
    log_class = np.log10(np.maximum(model.class_words, 1))
    log_class[0] = 0

    def score(batches):
        for batch in batches:
            scores = []
            for levels, marks, starts in _streams([batch]):
                rows, classes = _features(marks, starts), _classes(levels, marks, model.total)
                logs = np.empty(len(rows))
                for at in range(0, len(rows), STEP_WORDS):
                    own = classes[at : at + STEP_WORDS]
                    chances = _chances(model.weights, model.bias, rows[at : at + STEP_WORDS])
                    logs[at : at + STEP_WORDS] = np.log10(np.maximum(chances[np.arange(len(own)), own], 1e-30))
                scores.append(np.add.reduceat(logs - log_class[classes], starts))
            total = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in ("doc_id", "held_out", "n_tokens", "n_known", "log_plus_one")),
                 pa.array(total + batch["log_count"].to_numpy())],
                ["doc_id", "held_out", "n_tokens", "n_known", "log_plus_one", "score"])

    return score
