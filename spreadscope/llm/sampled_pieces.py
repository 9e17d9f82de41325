"""Reproducible sampled segmentations of texts into SentencePiece pieces.

All ways to cut a text into pieces form a lattice.  Forward filtering sums the chances of
all paths that lead to each place; backward sampling then draws a path from the end.  The
draws depend only on a seed, the row's key and the place in the text, so a row gets the
same pieces however the table is partitioned.  No piece reaches from a word into the next
blank, hence the lattice of each distinct word is filtered once per slice of texts.

Characters without a piece are cut into byte pieces, so decoding gives back every text.
Null and empty texts have no pieces.  Rows that share a key get the same draws.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spreadscope.llm.words import U64, hash_sums, mix, slices, span_hashes, text_bytes

MARK = "▁"
BITS = 19
PART_BYTES = 600_000  # texts worked on at once; the lattice takes many times their size


@dataclass
class Pieces:
    """A vocabulary: the bytes of each id, and its pieces by length and hash."""

    surfaces: list[bytes]
    byte_ids: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    chances: np.ndarray
    sizes: tuple[int, ...]
    known: np.ndarray


def load_pieces(model: str | bytes, sharpness: float = 1.0) -> Pieces:
    """Read a SentencePiece model from its file's path or content.

    A unigram model gives log chances.  The scores of a BPE model are merge ranks, which
    are whole numbers; a piece's chance then falls with its rank as word frequencies do.
    Higher ``sharpness`` favours likely pieces more.
    """
    reader = SentencePieceProcessor(**({"model_file": model} if isinstance(model, str) else {"model_proto": model}))
    surfaces, byte_ids, plain = [], np.full(256, -1, np.int64), []
    for k in range(reader.get_piece_size()):
        piece = reader.id_to_piece(k)
        surfaces.append(b"" if reader.is_control(k) or reader.is_unknown(k) else piece.replace(MARK, " ").encode())
        if reader.is_byte(k):
            byte_ids[int(piece[3:5], 16)] = k
            surfaces[-1] = bytes([int(piece[3:5], 16)])
        elif surfaces[-1]:
            plain.append(k)
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces, so not every text could be decoded")
    scores = np.array([reader.get_score(k) for k in plain])
    if (scores == np.round(scores)).all():
        scores = -np.log(2.0 - scores + scores.max())
    joined, sizes = np.frombuffer(b"".join(surfaces[k] for k in plain), np.uint8), np.array([len(surfaces[k]) for k in plain])
    ends = np.cumsum(sizes)
    sums, factors = hash_sums(joined)
    hashes = (sums[ends] - sums[ends - sizes]) * factors[ends - sizes]
    order = np.argsort(hashes)
    known = np.zeros(1 << BITS, bool)
    known[(hashes >> U64(64 - BITS)).astype(np.int64)] = True
    return Pieces(surfaces, byte_ids, hashes[order], np.array(plain)[order], sharpness * scores[order], tuple(np.unique(sizes).tolist()), known)


def sample_pieces(documents: DataFrame, pieces: Pieces, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, pieces (ids), n_pieces and lossless (decoding gave the text)."""
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def sample(batches):
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                keys = part["doc_id"].fill_null(-1).to_numpy().view(U64)
                ids, borders, same = _segment(part["text"], mix(keys + U64(seed)), pieces)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].combine_chunks(), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(np.diff(borders), pa.int64()), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"])

    return rows.mapInArrow(sample, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode_pieces(encoded: DataFrame, pieces: Pieces, column: str = "pieces") -> DataFrame:
    """Replace the ids in ``column`` by the text in ``text``; all other columns stay."""
    rest = [c for c in encoded.columns if c not in (column, "text")]
    schema = encoded.select(*rest, F.lit("").alias("text")).schema

    def decode(batches):
        for batch in batches:
            texts = [b"".join(pieces.surfaces[k] for k in ids or []).removeprefix(b" ").decode() for ids in batch[column].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(texts, pa.string())], [*rest, "text"])

    return encoded.select(*rest, column).mapInArrow(decode, schema)


def _segment(texts: pa.Array, seeds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts end to end, borders between texts, and whether each decodes to itself."""
    data, borders = text_bytes(texts)
    filled = np.flatnonzero(np.diff(borders))
    data = np.insert(data, borders[filled], 32)  # the blank that stands before every text
    borders = borders + np.searchsorted(filled, np.arange(len(borders)))
    blank = data == 32
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[borders[filled]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    lattice = _Lattice(data, starts[first], ends[first], pieces)

    owner = np.searchsorted(borders, starts, "right") - 1
    base = seeds[owner] + (starts - borders[owner]).astype(U64) * U64(0x9E3779B97F4A7C15)
    found = np.full(len(data), -1, np.int32)
    word, left = np.arange(len(starts)), ends - starts
    while len(word):
        draw = (mix(base[word] + left.astype(U64)) >> U64(11)).astype(np.float64) * 2.0**-53
        ids, left = lattice.step(which[word], left, draw)
        found[starts[word] + left] = ids
        word, left = word[left > 0], left[left > 0]
    used = found >= 0
    ids = found[used]
    out = np.concatenate(([0], np.cumsum(used)))[borders]

    lengths = np.array([len(x) for x in pieces.surfaces])
    table, offsets = np.frombuffer(b"".join(pieces.surfaces), np.uint8), np.cumsum(lengths) - lengths
    sizes = lengths[ids]
    again = table[np.repeat(offsets[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    wrong = np.concatenate(([0], np.cumsum(again != data))) if len(again) == len(data) else np.arange(len(data) + 1)
    return ids, out, np.diff(wrong[borders]) == 0


class _Lattice:
    """Piece lattices of distinct words, with the chances of all paths to each byte."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces):
        sizes = ends - starts
        self.first = np.cumsum(sizes + 1) - sizes - 1  # node of each word's start
        begin = np.cumsum(sizes) - sizes
        text = data[np.repeat(starts - begin, sizes) + np.arange(sizes.sum())]
        word = np.repeat(np.arange(len(sizes)), sizes)
        last = begin + sizes
        lead = (text & 0xC0) != 0x80
        width = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)
        own_piece = np.zeros(len(text), bool)
        parts = []
        sums, factors = hash_sums(text)
        at = np.arange(len(text))
        room = last[word] - at
        for size in pieces.sizes:
            at, room = at[room >= size], room[room >= size]
            hashes = (sums[at + size] - sums[at]) * factors[at]
            hits = np.flatnonzero(pieces.known[(hashes >> U64(64 - BITS)).view(np.int64)])
            place = np.minimum(np.searchsorted(pieces.hashes, hashes[hits]), len(pieces.hashes) - 1)
            right = pieces.hashes[place] == hashes[hits]
            start, place = at[hits[right]], place[right]
            own_piece[start[width[start] == size]] = True
            parts.append((start, np.full(len(start), size), pieces.ids[place], pieces.chances[place]))
        character = np.maximum.accumulate(np.where(lead, np.arange(len(text)), 0))
        bare = np.flatnonzero(~own_piece[character])
        parts.append((bare, np.ones(len(bare), np.int64), pieces.byte_ids[text[bare]], np.full(len(bare), pieces.chances.min())))
        at, size, ids, chance = (np.concatenate(x) for x in zip(*parts, strict=True))

        end = at + word[at] + size  # nodes: one more than bytes for each word
        depth = at - begin[word[at]] + size
        # Pieces of one end are ordered by size, so that draws do not depend on the other words.
        order = np.argsort((depth * (len(text) + len(sizes) + 1) + end) * 64 + size)
        self.ids, self.size, end, chance, depth = ids[order], size[order], end[order], chance[order], depth[order]
        before = end - self.size
        reach = np.full(len(text) + len(sizes), -np.inf)
        reach[self.first] = 0
        share = np.empty(len(end))
        levels = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for a, b in zip(levels[:-1], levels[1:], strict=True):
            heads = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            chances = reach[before[a:b]] + chance[a:b]
            top = np.maximum.reduceat(chances, heads)
            group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, b - a)))
            chances = np.exp(chances - np.where(np.isfinite(top), top, 0)[group])
            total = np.add.reduceat(chances, heads)
            with np.errstate(divide="ignore"):
                reach[end[a:b][heads]] = top + np.log(total)
            share[a:b] = chances / np.maximum(total, 1e-300)[group]
        order = np.argsort(end * 64 + self.size)
        self.ids, self.size, end = self.ids[order], self.size[order], end[order]
        self.share = share[order]
        self.heads = np.searchsorted(end, np.arange(len(text) + len(sizes) + 1))
        ways = np.diff(self.heads)
        for rank in range(1, ways.max(initial=0)):
            at = self.heads[:-1][ways > rank] + rank
            self.share[at] += self.share[at - 1]

    def step(self, word: np.ndarray, left: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw the piece that ends ``left`` bytes into each word; returns it and its start."""
        node = self.first[word] + left
        edge, last = self.heads[node], self.heads[node + 1] - 1
        rest = np.flatnonzero((self.share[edge] <= draw) & (edge < last))
        while len(rest):
            edge[rest] += 1
            own = edge[rest]
            rest = rest[(self.share[own] <= draw[rest]) & (own < last[rest])]
        return self.ids[edge], left - self.size[edge]
