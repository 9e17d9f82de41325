"""Character n-gram classifier for toxic texts.

A text is the set of its character n-grams (as UTF-8 bytes, A-Z lower-cased, blanks as
one space).  Each n-gram is scaled by its naive Bayes log-count ratio, the log of how
much more often toxic than other training texts hold it, and a logistic regression
weighs the scaled features.  It is fitted by Spark jobs that add up the gradient over the
training texts; the driver only holds a number for each n-gram.  N-grams whose ratio says little are left out, so that a
single telling word is seen in a very long text too.

Null and empty texts have no features and get the score of the intercept.  Every row is
scored on its own, so repeated ids are no concern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.words import LOWER, byte_grams, distinct, slices, text_bytes
from spreadscope.session import checkpoint_dir

BITS = 22
SIZES = (5, 6, 7, 8)
BLOCKS = 1024
SAMPLE_ROWS = 60_000
FIT_TASKS = 8
PART_BYTES = 200_000  # texts worked on at once; each byte starts several n-grams
SENT_BLOCKS = 64  # blocks of counts that leave a task at once


@dataclass
class Classifier:
    """Weights of the n-gram hashes that carry one, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def sample_labels(labels: DataFrame, rows: int = SAMPLE_ROWS, key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """About ``rows`` labelled keys at most, chosen by hash, to be joined to the texts.

    The sample is small enough to broadcast, so the join does not shuffle the texts.
    """
    labels = labels.select(key, label).where(F.col(label).isin(0, 1))
    share = rows / max(1, labels.count())
    return F.broadcast(labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < min(1_000_000, int(share * 1_000_000))))


def learn_toxicity(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, least_ratio: float = 2.0, least_texts: int = 5,
    text: str = "text", label: str = "toxic",
) -> Classifier:
    """Fit the classifier on rows of text and label (1 toxic, 0 not; others are ignored).

    At most about ``sample_rows`` rows are used, chosen by a hash of their text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = dict(rows.groupBy("toxic").count().collect())
    share = sample_rows / max(1, sum(sizes.values()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
        sizes = dict(rows.groupBy("toxic").count().collect())
    base = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    intercept = float(np.log(base / (1 - base)))

    def spread(batches):
        counts = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                owner, grams = _grams(part["text"], None)
                toxic = part["toxic"].to_numpy()[owner]
                for k in (0, 1):
                    np.add.at(counts[k], grams[toxic == k], 1)
        if counts.any():
            blocks = counts.reshape(2, BLOCKS, -1).transpose(1, 0, 2)
            for own in np.split(np.arange(BLOCKS), BLOCKS // SENT_BLOCKS):
                yield pa.RecordBatch.from_pydict({"block": own, "counts": pa.array([_planes(blocks[k]) for k in own], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        other, toxic = sum(_from_planes(x.as_py()).astype(np.int64) for x in table["counts"]).reshape(2, -1)
        met = np.flatnonzero(other + toxic >= least_texts)
        return pa.table({"gram": met + table["block"][0].as_py() * len(other), "t": toxic[met], "o": other[met]})

    counts = rows.mapInArrow(spread, "block long, counts binary").groupBy("block").applyInArrow(gather, "gram long, t long, o long")
    ratio = F.log((F.col("t") + 1) / (sizes.get(1, 0) + 2)) - F.log((F.col("o") + 1) / (sizes.get(0, 0) + 2))
    telling = counts.withColumn("ratio", ratio).where(F.abs("ratio") >= least_ratio)
    # No more rows than hash values, whatever the size of the corpus.
    chosen = telling.select("gram", "ratio").orderBy("gram").toPandas()
    grams, ratios = chosen["gram"].to_numpy(np.int64), chosen["ratio"].to_numpy(float)
    if not len(grams):
        return Classifier(grams, ratios, intercept)

    def present(batches):
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                owner, found = _grams(part["text"], _table(grams))
                own = np.split(np.searchsorted(grams, found), np.searchsorted(owner, np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_arrays([pa.array(part["toxic"].to_numpy(), pa.int32()), pa.array([x.astype(np.int32).tobytes() for x in own], pa.binary())], ["toxic", "features"])

    checkpoint_dir(labelled.sparkSession)
    sample = rows.mapInArrow(present, "toxic int, features binary").checkpoint().coalesce(FIT_TASKS)
    weights, intercept = _fit(sample, ratios, intercept)
    return Classifier(grams, weights * ratios, intercept)


def score_toxicity(documents: DataFrame, model: Classifier, text: str = "text", into: str = "toxicity") -> DataFrame:
    """All columns of ``documents`` and the estimated chance that the text is toxic."""
    names = [c for c in documents.columns if c != into]
    schema = documents.select(*names, F.lit(0.0).alias(into)).schema

    def score(batches):
        table = _table(model.grams)
        for batch in batches:
            sums = []
            for part in slices(batch, text, PART_BYTES):
                owner, found = _grams(part[text], table)
                weights = model.weights[np.searchsorted(model.grams, found)] if len(found) else np.zeros(0)
                sums.append(np.bincount(owner, weights, minlength=part.num_rows))
            total = np.concatenate(sums) if sums else np.zeros(0)
            chance = 1 / (1 + np.exp(-np.clip(total + model.intercept, -50, 50)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(chance, pa.float64())], [*names, into])

    return documents.mapInArrow(score, schema)


def _planes(counts: np.ndarray) -> bytes:
    """32-bit counts as byte planes, of which all but the first are mostly zero."""
    return np.ascontiguousarray(np.ascontiguousarray(counts).view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _table(grams: np.ndarray) -> np.ndarray:
    known = np.zeros(1 << BITS, bool)
    known[grams] = True
    return known


def _grams(texts: pa.Array, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes (only the known ones if a table is given), by text."""
    data, borders = text_bytes(texts)
    data = LOWER[data]
    data[data < 33] = 32
    data, borders = np.insert(data, borders[:-1], 32), borders + np.arange(len(borders))
    found = []
    for size, grams in zip(SIZES, byte_grams(data, SIZES, BITS), strict=True):
        first = np.arange(len(grams)) if known is None else np.flatnonzero(known[grams])
        owner = np.searchsorted(borders, first, "right") - 1
        inside = first + size <= borders[owner + 1]
        found.append((owner[inside] << BITS) | grams[first[inside]])
    both = distinct(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


def _fit(sample: DataFrame, ratios: np.ndarray, intercept: float, steps: int = 25, decay: float = 0.2) -> tuple[np.ndarray, float]:
    """Weights of a ridge-penalised logistic regression, by a quasi-Newton method (L-BFGS).

    Each trial of weights is one Spark job over the sample.
    """
    point = np.append(np.zeros(len(ratios)), intercept)
    loss, slope = _loss(sample, ratios, point, decay)
    moves: list[tuple[np.ndarray, np.ndarray]] = []  # latest steps and the changes of slope along them
    for _ in range(steps):
        step = -slope
        shares = []
        for move, change in reversed(moves):
            shares.append(move @ step / (move @ change))
            step = step - shares[-1] * change
        step *= moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(1.0, np.linalg.norm(slope))
        for (move, change), share in zip(moves, reversed(shares), strict=True):
            step = step + (share - change @ step / (move @ change)) * move
        size = 1.0
        while size > 1e-4:
            new_loss, new_slope = _loss(sample, ratios, point + size * step, decay)
            if new_loss <= loss + 1e-4 * size * (slope @ step):
                break
            size /= 4
        else:
            break
        move, change = size * step, new_slope - slope
        gain, loss, slope, point = loss - new_loss, new_loss, new_slope, point + move
        if move @ change > 1e-12:
            moves = [*moves[-7:], (move, change)]
        if gain < 1e-4 * loss:
            break
    return point[:-1], float(point[-1])


def _loss(sample: DataFrame, ratios: np.ndarray, point: np.ndarray, decay: float) -> tuple[float, np.ndarray]:
    """Loss and its slope at ``point``, the weights followed by the intercept."""
    weights, intercept = point[:-1] * ratios, point[-1]

    def add_up(batches):
        loss, slope = 0.0, np.zeros(len(point))
        for batch in batches:
            for part in slices(batch, "features"):
                column = np.frombuffer(b"".join(part["features"].to_pylist()), np.int32)
                owner = np.repeat(np.arange(part.num_rows), pc.binary_length(part["features"]).to_numpy() // 4)
                total = intercept + np.bincount(owner, weights[column], minlength=part.num_rows)
                toxic = part["toxic"].to_numpy()
                loss += float((np.logaddexp(0, total) - toxic * total).sum())
                miss = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - toxic
                slope[:-1] += np.bincount(column, miss[owner], minlength=len(ratios))
                slope[-1] += miss.sum()
        yield pa.RecordBatch.from_pydict({"loss": [loss], "slope": [slope.tobytes()]})

    parts = sample.mapInArrow(add_up, "loss double, slope binary").collect()  # a row for each of FIT_TASKS tasks
    slope = sum(np.frombuffer(r.slope) for r in parts) * np.append(ratios, 1.0)
    slope[:-1] += decay * point[:-1]
    return sum(r.loss for r in parts) + decay / 2 * float(point[:-1] @ point[:-1]), slope
