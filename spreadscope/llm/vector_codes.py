"""Short codes for embedding vectors, learnt from all of them without rounding.

Vectors are cut into equal parts, and each part position has a codebook.  A round gives
every part to its nearest entry and moves each entry to the mean of its parts, in whole
numbers throughout, so the result does not depend on how the rows are spread.

The rounds do not compare every part with every entry.  Each chunk of vectors keeps a tree
of balls for each part position.  It is built from the middle out: about sqrt(n) anchor
points first, each owning the points nearest to it; then the anchors' own points are split
in the same way, and the anchors are merged upwards into ever larger balls.  A ball knows
the sum and the number of its points.  On the way down a ball inherits its parent's list of
entries and strikes out those that can own none of its points; when one entry is left, it
takes the whole ball at once.  Trees are built once and written to the checkpoint folder.
Only codebooks travel between rounds, and their size does not depend on the table.

Rows whose vector is null, empty or holds null or non-finite components get no code, nor do
vectors of another length than the one with the smallest id.  Repeated rows each get their
code.  An entry equal to an earlier one owns nothing, as ties go to the first.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.vectors import usable_vectors, whole_numbers
from spreadscope.session import checkpoint_dir

CHUNK_VALUES = 500_000  # components of the vectors that share a set of trees
LEAF = 24  # points of a ball that is not split further


class VectorCodes(NamedTuple):
    codes: DataFrame  # vec_id, label, code (entry of each part), error (squared distance to the entries)
    codebooks: np.ndarray  # part, entry, position within the part


def encode_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> VectorCodes:
    """Learn ``parts`` codebooks of ``entries`` entries and encode every vector with them.

    Components become floor(scale * component).  The codebooks start from the vectors with
    the smallest ids; there are fewer entries if there are fewer vectors.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = usable_vectors(vectors, key, vector, label)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(entries).collect()
    size = len(first[0].v) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    start = [r.v for r in first if len(r.v) == size]
    books = whole_numbers(pa.array(start, pa.list_(pa.float64())), size, scale).reshape(len(start), parts, size // parts).transpose(1, 0, 2)

    kind = vectors.schema[label].dataType.simpleString()
    planted = rows.where(F.size("v") == size).mapInArrow(
        lambda batches: _plant(batches, parts, size, scale), f"vec_id array<long>, label array<{kind}>, trees array<binary>")
    planted = planted.checkpoint()
    for _ in range(rounds if start else 0):
        books = _moved(planted, books)
    codes = planted.mapInArrow(lambda batches: _assign(batches, books), f"vec_id long, label {kind}, code array<int>, error long")
    return VectorCodes(codes, books)


def _moved(planted: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def add_up(batches):
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, stored in enumerate(trees):
                    _load(stored.as_py()).add_up(books[part], sums[part], counts[part])
        part, entry = np.nonzero(counts)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    shares = planted.mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
    totals = shares.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums"))
    moved = books.copy()
    for part, entry, n, sums in totals.collect():  # at most one row per entry
        moved[part, entry] = [s // n for s in sums]
    return moved


def _plant(batches: Iterator[pa.RecordBatch], parts: int, size: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors with a tree for each part."""
    for chunk in _chunks(batches):
        values = whole_numbers(chunk["v"].combine_chunks(), size, scale)
        trees = [_store(_Tree.grow(x)) for x in np.split(values, parts, axis=1)]
        columns = [_one_list(chunk["vec_id"]), _one_list(chunk["label"]), pa.array([trees], pa.list_(pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "trees"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, values = [], 0
    for batch in batches:
        width = max(1, len(batch["v"].flatten()) // max(1, len(batch)))
        step = max(1, CHUNK_VALUES // width)
        for at in range(0, len(batch), step):
            held.append(batch.slice(at, step))
            values += len(held[-1]) * width
            if values >= CHUNK_VALUES:
                yield pa.Table.from_batches(held)
                held, values = [], 0
    if values:
        yield pa.Table.from_batches(held)


def _one_list(column: pa.ChunkedArray) -> pa.Array:
    values = column.combine_chunks()
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = len(books)
    for batch in batches:
        for k, trees in enumerate(batch["trees"]):
            found = [_load(stored.as_py()).nearest(book) for stored, book in zip(trees, books, strict=True)]
            codes = np.stack([code for code, _ in found], 1)
            ends = pa.array(np.arange(0, codes.size + 1, parts), pa.int32())
            columns = [batch["vec_id"][k].values, batch["label"][k].values, pa.ListArray.from_arrays(ends, pa.array(codes.ravel(), pa.int32())), pa.array(sum(error for _, error in found))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])


class _Tree(NamedTuple):
    """Balls of points, parents before children and children of one ball side by side.

    A ball's points lie side by side too, from ``low`` to ``high``.
    """

    points: np.ndarray
    order: np.ndarray  # place of each point in the chunk
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray  # first of two children, 0 for none
    centre: np.ndarray
    radius: np.ndarray
    sums: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray) -> _Tree:
        balls, child, span = [_split(points.astype(float), np.arange(len(points)))], [], []
        order, low = [], 0
        stack = [balls[0]]
        while stack:  # leaves from left to right give the order of the points
            ball = stack.pop()
            if isinstance(ball, tuple):
                stack += ball[::-1]
            else:
                order.append(ball)
        for ball in balls:  # grows while it is read
            child.append(len(balls) if isinstance(ball, tuple) else 0)
            balls += ball if isinstance(ball, tuple) else ()
        sizes = [0 if isinstance(ball, tuple) else len(ball) for ball in balls]
        for k in range(len(balls) - 1, -1, -1):
            if child[k]:
                sizes[k] = sizes[child[k]] + sizes[child[k] + 1]
        span = np.zeros(len(balls), np.int64)
        for k, first in enumerate(child):
            if first:
                span[first], span[first + 1] = span[k], span[k] + sizes[first]
        order, low, high = np.concatenate(order), span, span + np.array(sizes)
        points = points[order]
        before = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)))
        sums = before[high] - before[low]
        centre = sums / (high - low)[:, None]
        radius = np.array([_distance(points[a:b], c).max() for a, b, c in zip(low, high, centre, strict=True)])
        return cls(points, order, low, high, np.array(child), centre, radius, sums)

    def add_up(self, book: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> None:
        """Add the points nearest to each entry to its sum and count."""
        balls, owners, places, nearest, _ = self._owners(book)
        np.add.at(sums, owners, self.sums[balls])
        np.add.at(counts, owners, (self.high - self.low)[balls])
        np.add.at(sums, nearest, self.points[places])
        np.add.at(counts, nearest, 1)

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point of the chunk, and its squared distance."""
        balls, owners, places, nearest, _ = self._owners(book)
        code = np.zeros(len(self.points), np.int64)
        for ball, owner in zip(balls, owners, strict=True):
            code[self.low[ball] : self.high[ball]] = owner
        code[places] = nearest
        error = ((self.points - book[code]) ** 2).sum(1)
        back = np.argsort(self.order)
        return code[back], error[back]

    def _owners(self, book: np.ndarray) -> tuple[np.ndarray, ...]:
        """Balls with a single owner and their owners, then the other points and their nearest entries.

        Also returns the number of point-entry pairs compared, as a measure of the work.
        """
        lengths = (book**2).sum(1)
        apart = np.sqrt(_squares(book.astype(float), book.astype(float)))
        listed = np.zeros((1, len(book)), bool)
        listed[0, np.unique(book, axis=0, return_index=True)[1]] = True  # equal entries: only the first
        level, whole, owners, points, nearest, compared = np.zeros(1, np.int64), [], [], [], [], 0
        while len(level):
            gap = np.where(listed, _squares(self.centre[level], book.astype(float)), np.inf)
            best = gap.argmin(1)
            least = gap[np.arange(len(level)), best]
            # No point of the ball is nearer to an entry than to the best one if the entry is
            # farther from the centre by more than the radius can make good.
            reach = 2 * self.radius[level, None] * apart[best] + 1e-9 * (1 + lengths.max() + least[:, None])
            listed &= gap - least[:, None] <= reach
            alone = listed.sum(1) == 1
            whole.append(level[alone])
            owners.append(best[alone])
            leaf = ~alone & (self.child[level] == 0)
            if leaf.any():
                sizes = (self.high - self.low)[level[leaf]]
                places = np.repeat(self.low[level[leaf]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                open_to = np.repeat(listed[leaf], sizes, axis=0)
                distance = _squares(*_exact(self.points[places], book))
                points.append(places)
                nearest.append(np.where(open_to, distance, np.iinfo(np.int64).max).argmin(1))
                compared += int(open_to.sum())
            inner = ~alone & ~leaf
            level = (self.child[level[inner], None] + np.arange(2)).ravel()
            listed = np.repeat(listed[inner], 2, axis=0)
        join = lambda found: np.concatenate(found) if found else np.zeros(0, np.int64)
        return join(whole), join(owners), join(points), join(nearest), compared


def _exact(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same numbers as floats if their squared distances are exact as floats."""
    largest = max(int(np.abs(points).max()), int(np.abs(book).max()), 1)
    return (points.astype(float), book.astype(float)) if 4 * largest**2 * points.shape[1] < 2**53 else (points, book)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x from all rows of y."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1), 0)


def _distance(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - other) ** 2).sum(1))


def _split(points: np.ndarray, members: np.ndarray) -> np.ndarray | tuple:
    """A ball of the members as a pair of smaller balls, or the members themselves if they are few or equal."""
    if len(members) <= LEAF:
        return members
    own = points[members]
    anchors, owner, distance = _anchors(own, round(len(members) ** 0.5))
    if len(anchors) == 1:
        return members
    balls = [_split(points, members[owner == k]) for k in range(len(anchors))]
    radius = np.zeros(len(anchors))
    np.maximum.at(radius, owner, distance)
    return _merge(balls, own[anchors], radius, np.bincount(owner).astype(float))


def _anchors(points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor points, the anchor that owns each point, and the distance to it.

    The next anchor is the point farthest from its owner.  It takes over the points nearer to
    it; only those farther from their owner than half the way between the anchors can be.
    """
    anchors, owner = [0], np.zeros(len(points), np.int64)
    distance = _distance(points, points[0])
    while len(anchors) < wanted and distance.max() > 0:
        new = int(distance.argmax())
        half = _distance(points[anchors], points[new]) / 2
        near = np.flatnonzero(distance > half[owner])
        gap = _distance(points[near], points[new])
        won = near[gap < distance[near]]
        distance[won] = gap[gap < distance[near]]
        owner[won] = len(anchors)
        anchors.append(new)
    return np.array(anchors), owner, distance


def _merge(balls: list, centres: np.ndarray, radius: np.ndarray, sizes: np.ndarray) -> tuple:
    """Join the two balls that fit the smallest common ball until one is left."""
    centres, radius, balls = centres.copy(), radius.copy(), list(balls)
    common = (np.sqrt(_squares(centres, centres)) + radius[:, None] + radius) / 2
    np.fill_diagonal(common, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(common.argmin()), len(balls))
        balls[a] = (balls[a], balls[b])
        radius[a] = max(common[a, b], radius[a], radius[b])
        centres[a] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        gone = np.isinf(common[a])
        common[a] = (_distance(centres, centres[a]) + radius + radius[a]) / 2
        common[a, gone] = np.inf
        common[:, a] = common[a]
        common[b] = common[:, b] = common[a, a] = np.inf
    return balls[a]


def _store(tree: _Tree) -> bytes:
    out = io.BytesIO()
    np.savez(out, **tree._asdict() | {"points": tree.points.astype(np.int32)})
    return out.getvalue()


def _load(stored: bytes) -> _Tree:
    with np.load(io.BytesIO(stored)) as arrays:
        return _Tree(**{name: arrays[name] for name in _Tree._fields})._replace(points=arrays["points"].astype(np.int64))
