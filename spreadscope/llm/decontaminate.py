"""Finds benchmark passages in documents, with a few edits allowed.

Texts are compared by their letters and digits alone, capitals folded, so punctuation,
spacing and markup noise do not hide a passage.  By the q-gram lemma an item of m
characters that occurs with at most e edits shares m - q + 1 - q * e of its q-grams with
the text, and they lie on diagonals at most e apart.  Shared q-grams are therefore
counted in overlapping diagonal bands; regions that reach the bound are kept and verified
by aligning the item to them.

Items with fewer than ``least_chars`` letters and digits share too few q-grams for that.
They are found as whole runs of words, without edits, if they have at least ``least_words``
words; a shorter run, such as "yes", says nothing about where it comes from.  Null items match
nothing.
Null and empty texts hold no passage.  The benchmark is shipped to the tasks in blocks of
bounded size, each of which costs one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.words import LOWER, U64, Words, find_words, hash_sums, slices, text_bytes

GRAM = 8
EDITS_PER_HUNDRED = 8
BITS = 22
BLOCK_BYTES = 16_000_000
FOUND = "array<struct<item_id:bigint,edits:int,begin:bigint,end:bigint>>"

_KEPT = np.zeros(256, bool)
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


# Capitals of the Latin-1 letters end in a byte 32 below that of their small forms.
_FOLD = LOWER.copy()
_FOLD[0x80:0xA0] += 32


class _Items:
    """Benchmark items as q-grams with their places."""

    def __init__(self, ids: list[int], texts: list[str]):
        data, borders = text_bytes(pa.array(texts, pa.string()))
        self.ids = np.array(ids, np.int64)
        self.texts = [_plain(data[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        self.sizes = np.array([len(x) for x in self.texts])
        self.edits = self.sizes * EDITS_PER_HUNDRED // 100
        self.least = self.sizes - GRAM + 1 - GRAM * self.edits
        joined = np.concatenate(self.texts)
        starts = np.cumsum(self.sizes) - self.sizes
        sums, factors = hash_sums(joined)
        item = np.repeat(np.arange(len(ids)), self.sizes)
        place = np.arange(len(joined)) - starts[item]
        at = np.flatnonzero(place + GRAM <= self.sizes[item])
        hashes = (sums[at + GRAM] - sums[at]) * factors[at]
        order = np.argsort(hashes)
        self.hashes, self.item, self.place = hashes[order], item[at][order], place[at][order]
        self.known = np.zeros(1 << BITS, bool)
        self.known[(hashes >> U64(64 - BITS)).view(np.int64)] = True


def _plain(data: np.ndarray) -> np.ndarray:
    return _FOLD[data[_KEPT[data]]]


class _ShortItems:
    """Items as hashes of their runs of words, by the number of words."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = _plain_words(pa.array(texts, pa.string()))
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(words.counts):
            own = np.flatnonzero(words.counts == size)
            hashes = words.sequences(words.borders[own], int(size))
            order = np.argsort(hashes)
            self.by_size[int(size)] = hashes[order], np.array(ids, np.int64)[own][order]


def _plain_words(texts: pa.Array) -> Words:
    """Words of folded letters and digits; everything else counts as a blank."""
    data, borders = text_bytes(texts)
    letters = _KEPT[data]
    lead, after = data[:-1], data[1:]
    general = (lead == 0xE2) & np.isin(after, (0x80, 0x81))
    for signs, size in ((lead == 0xC2, 2), (general, 3)):  # quotation marks, dashes and the like
        for k in range(size):
            letters[np.flatnonzero(signs) + k] = False
    plain = np.where(letters, _FOLD[data], 32).astype(np.uint8)
    return find_words(pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(plain)))


def _search_short(texts: pa.Array, items: _ShortItems) -> list[list[dict]]:
    raw, borders = text_bytes(texts)
    words = _plain_words(texts)
    found: list[dict[int, dict]] = [{} for _ in range(len(borders) - 1)]
    for size, (hashes, ids) in items.by_size.items():
        first, runs = words.windows(size)
        low, high = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
        for at in np.flatnonzero(high > low):
            start, end = int(words.starts[first[at]]), int(words.ends[first[at] + size - 1])
            owner = int(np.searchsorted(borders, start, "right")) - 1
            for item in ids[low[at] : high[at]].tolist():
                if item not in found[owner]:
                    characters = (raw[borders[owner] : end] & 0xC0) != 0x80
                    begin = int(characters[: start - borders[owner]].sum())
                    found[owner][item] = {"item_id": item, "edits": 0, "begin": begin, "end": int(characters.sum())}
    return [list(x.values()) for x in found]


def mark_passages(
    documents: DataFrame, benchmark: DataFrame, least_chars: int = 40, least_words: int = 4,
    text: str = "text", item_key: str = "item_id", item_text: str = "text", into: str = "passages",
) -> DataFrame:
    """All columns of ``documents`` and the benchmark items found in each text.

    An element holds the item, its edits, and the code points from begin to end (exclusive)
    where it stands; an item that stands in a text several times is listed with the fewest edits.
    """
    marked = documents.withColumn(into, F.array().cast(FOUND))
    for items in _blocks(benchmark.select(F.col(item_key).cast("long"), F.col(item_text)), least_chars, least_words):
        marked = marked.mapInArrow(_marker(items, text, into), marked.schema)
    return marked


def _blocks(benchmark: DataFrame, least_chars: int, least_words: int) -> Iterator[_Items | _ShortItems]:
    kinds: dict[type, tuple[list[int], list[str]]] = {_Items: ([], []), _ShortItems: ([], [])}
    sizes = dict.fromkeys(kinds, 0)
    for item, text in benchmark.toLocalIterator():
        kind = _Items
        if text is None or len(_plain(np.frombuffer(text.encode(), np.uint8))) < max(least_chars, 2 * GRAM):
            if text is None or len(_plain_words(pa.array([text])).starts) < least_words:
                continue
            kind = _ShortItems
        ids, texts = kinds[kind]
        ids.append(item)
        texts.append(text)
        sizes[kind] += len(text)
        if sizes[kind] > BLOCK_BYTES:
            yield kind(ids, texts)
            kinds[kind], sizes[kind] = ([], []), 0
    for kind, (ids, texts) in kinds.items():
        if ids:
            yield kind(ids, texts)


def _marker(items: _Items | _ShortItems, text: str, into: str):
    search = _search if isinstance(items, _Items) else _search_short

    def mark(batches):
        for batch in batches:
            found = []
            for part in slices(batch, text):
                found += search(part[text], items)
            column = batch.schema.get_field_index(into)
            both = [(a or []) + b for a, b in zip(batch[into].to_pylist(), found, strict=True)] if found else []
            yield batch.set_column(column, into, pa.array(both, batch.schema.field(into).type))

    return mark


def _search(texts: pa.Array, items: _Items) -> list[list[dict]]:
    raw, raw_borders = text_bytes(texts)
    kept = np.flatnonzero(_KEPT[raw])
    data, borders = _FOLD[raw[kept]], np.searchsorted(kept, raw_borders)
    found: list[dict[int, dict]] = [{} for _ in range(len(borders) - 1)]
    if len(data) < GRAM:
        return [[] for _ in found]
    sums, factors = hash_sums(data)
    hashes = (sums[GRAM:] - sums[:-GRAM]) * factors[: len(data) + 1 - GRAM]
    hits = np.flatnonzero(items.known[(hashes >> U64(64 - BITS)).view(np.int64)])
    # A passage brings at least this many hits into a stretch of its length.
    reach = int((items.sizes + items.edits).max())
    near = np.searchsorted(hits, hits + reach, "right") - np.searchsorted(hits, hits - reach)
    hits = hits[near >= items.least.min()]
    first, last = np.searchsorted(items.hashes, hashes[hits]), np.searchsorted(items.hashes, hashes[hits], "right")
    count = last - first
    entry = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    item, diagonal = items.item[entry], np.repeat(hits, count) - items.place[entry] + reach
    step = items.edits[item] + 1  # bands are two steps wide and overlap by one
    band = diagonal // step
    span = (len(data) + 2 * reach) + 2
    names, counts = np.unique(np.concatenate((item * span + band, item * span + band + 1)), return_counts=True)
    strong = names[counts >= items.least[names // span]]
    for name in strong:
        k, band = divmod(int(name), span)
        size, edits = int(items.sizes[k]), int(items.edits[k])
        begin = (band - 1) * (edits + 1) - reach
        middle = min(max(begin + edits + 1 + size // 2, 0), len(data) - 1)
        owner = int(np.searchsorted(borders, middle, "right")) - 1
        a, b = max(begin - edits, int(borders[owner])), min(begin + size + 3 * edits + 2, int(borders[owner + 1]))
        best = _align(items.texts[k], data[a:b], edits)
        if best and (k not in found[owner] or best[0] < found[owner][k]["edits"]):
            start, end = int(kept[a + best[1]]), int(kept[a + best[2] - 1]) + 1
            characters = (raw[raw_borders[owner] : end] & 0xC0) != 0x80
            found[owner][k] = {
                "item_id": int(items.ids[k]), "edits": best[0],
                "begin": int(characters[: start - raw_borders[owner]].sum()), "end": int(characters.sum())}
    return [list(x.values()) for x in found]


def _align(item: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn a part of the region into the item, with that part's borders."""
    at = region.tobytes().find(item.tobytes())
    if at >= 0:
        return 0, at, at + len(item)
    forward = _distances(item, region)
    end = int(forward.argmin())
    if forward[end] > edits:
        return None
    back = _distances(item[::-1], region[:end][::-1])
    return int(forward[end]), end - int(back.argmin()), end


def _distances(item: np.ndarray, region: np.ndarray) -> np.ndarray:
    """Edits between the item and the best part of the region that ends at each place."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for k, letter in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate(([k], row[:-1] + (region != letter))))
        row = np.minimum.accumulate(new - places) + places
    return row
