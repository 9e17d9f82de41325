"""Token ids of whole texts in files with constant-time access by document key.

Documents are sorted by id and written in shards.  A shard is two files: the raw ids of
its documents end to end (little-endian, two bytes each while the vocabulary allows it),
and an index.  The index is a minimal perfect hash: keys map without gaps or collisions
to places that hold a 32-bit fingerprint, the offset and the number of ids.  Keys are not
stored; the fingerprint tells unknown keys apart but for one in four thousand million.

Null and empty texts hold the end id alone.  Rows that share an id are kept as its first,
second, ... copy in the order of their texts; a null id is a key like any other.
"""

from __future__ import annotations

import io
import uuid
import zlib
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spreadscope.llm.lookup import text_volume
from spreadscope.llm.words import BLANK, U64, mix, slices

SHARD_BYTES = 16_000_000
CACHED_WORDS = 800_000
KEPT_BYTES = 64  # longer words, such as whole sentences without blanks, are not remembered
LISTED_WORDS = 100  # words encoded in one call
LETTER, PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
PUNCTUATION[list(b".,;:!?*&%$#\"()")] = True
SLOTS_PER_KEY = 2


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, blanks_split: bool = False,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Encode every text and write shards to ``folder``, which all executors must reach.

    ``tokenizer`` is the tokenizer's JSON.  Set ``blanks_split`` if no token of it spans or
    depends on a blank: each distinct word is then encoded once.  Returns one row per shard:
    shard, file, documents, n_tokens, first_key.
    """
    shards = max(1, -(-text_volume(documents, text) // SHARD_BYTES))
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    width = np.uint16 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 65_536 else np.uint32

    def write(batches):
        encode = BlankSplitEncoder(tokenizer, width) if blanks_split else _TextEncoder(tokenizer, width)
        store, path = _store(folder)
        name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
        copies, hashes, counts, first = _Copies(), [], [], None
        end = np.array([end_id], width).tobytes()
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                for part in slices(batch, "text"):
                    ids = part["doc_id"].to_pylist()
                    first = (ids[0],) if first is None else first
                    hashes.append(copies.hashes(ids))
                    payloads = encode([x or "" for x in part["text"].to_pylist()])
                    counts += [len(x) // width().itemsize + 1 for x in payloads]
                    out.write(end.join(payloads) + end)
        if first is None:
            return
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(_index(np.concatenate(hashes), np.array(counts, np.int64), width))
        yield pa.RecordBatch.from_pydict({
            "shard": [TaskContext.get().partitionId()], "file": [name], "documents": [len(counts)], "n_tokens": [sum(counts)],
            "first_key": pa.array(first, pa.int64())})

    # The checkpoint keeps the names of the files that successful tasks wrote.
    return ordered.mapInArrow(write, "shard long, file string, documents long, n_tokens long, first_key long").checkpoint()


def read_token_files(keys: DataFrame, folder: str, shards: DataFrame, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Look up the documents of ``keys`` (one row per copy) in the files.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the
    ids as unsigned 32-bit little-endian numbers) and ids; all but doc_id are null for a
    key that the files do not hold.  Without ``with_ids`` the ids are read and summed up, but
    not returned.
    """
    listed = shards.orderBy("shard").collect()  # one small row per shard
    firsts = [-(2**63) if r.first_key is None else r.first_key for r in listed]
    before = np.concatenate(([0], np.cumsum([r.n_tokens for r in listed]))).tolist()
    files = [r.file for r in listed]
    ordered = keys.select(F.col(key).cast("long").alias("doc_id")).repartitionByRange(max(1, len(listed)), "doc_id").sortWithinPartitions("doc_id")

    def read(batches):
        store, path = _store(folder)
        copies, shard, index, payload = _Copies(), None, None, None
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            hashes = copies.hashes(ids)
            owners = np.maximum(np.searchsorted(firsts, [-(2**63) if i is None else i for i in ids], "right") - 1, 0)
            for at in range(0, len(ids), 2000):
                out = []
                for own in np.unique(owners[at : at + 2000]) if files else []:
                    if own != shard:
                        shard = own
                        with store.open_input_file(f"{path}/{files[own]}.index") as stored:
                            index = np.load(io.BytesIO(stored.read()))
                            index = {k: index[k] for k in index.files}
                        payload = store.open_input_file(f"{path}/{files[own]}.ids")
                    rows = np.flatnonzero(owners[at : at + 2000] == own) + at
                    width = index["width"][0]
                    for row, (offset, count) in zip(rows, _find(index, hashes[rows]), strict=True):
                        if count:
                            found = np.frombuffer(payload.read_at(int(count * width), int(offset * width)), f"<u{width}").astype("<u4")
                            out.append((ids[row], before[own] + int(offset), int(count), zlib.crc32(found), found.astype(np.int32) if with_ids else None))
                        else:
                            out.append((ids[row], None, None, None, None))
                if not files:
                    out = [(i, None, None, None, None) for i in ids[at : at + 2000]]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return ordered.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


_tokenizer = lru_cache(maxsize=1)(Tokenizer.from_str)  # a Python process keeps it from task to task


class _TextEncoder:
    """Ids of each text as bytes."""

    def __init__(self, tokenizer: str, width: type):
        self.tokenizer, self.width = _tokenizer(tokenizer), width

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.width).tobytes() for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


class WordEncoder(_TextEncoder):
    """The same, encoding each distinct part of a text once while it is remembered.

    Parts are words without the punctuation after them, and that punctuation.  A Python
    process remembers the parts of one tokenizer from task to task.
    """

    owner: tuple[str, type] | None = None
    known: dict[bytes, bytes] = {}

    def __init__(self, tokenizer: str, width: type):
        super().__init__(tokenizer, width)
        self.added = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        if WordEncoder.owner != (tokenizer, width):
            WordEncoder.owner, WordEncoder.known = (tokenizer, width), {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        texts = [x.encode() for x in texts]
        joined = b"".join(texts)
        data, borders = np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, texts)])
        whole = any(x in joined for x in self.added)  # such tokens may hold letters and punctuation
        cuts = np.zeros(len(data) + 1, bool)
        cuts[:-1] = self.cuts(data, whole)
        cuts[borders] = True
        starts = np.flatnonzero(cuts)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()

        # Arrow makes bytes of all keys in one call, and puts the ids in their places.
        ids = self.remembered(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, ends, found = pa.array(ids, pa.large_binary()).take(parts.indices).buffers()
        places = np.frombuffer(ends, np.int64)[np.searchsorted(starts, borders)].tolist() if len(parts) else [0] * len(borders)
        found = found.to_pybytes() if found else b""
        return [found[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]

    def remembered(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each of the distinct parts."""
        ids = list(map(self.known.get, parts))
        fresh = [k for k, x in enumerate(ids) if x is None]
        for at in range(0, len(fresh), LISTED_WORDS):
            own = fresh[at : at + LISTED_WORDS]
            for k, x in zip(own, self.ids_of([self.word(parts[k]) for k in own]), strict=True):
                ids[k] = x
        self.known.update((parts[k], ids[k]) for k in fresh if len(parts[k]) <= KEPT_BYTES)
        if len(self.known) > CACHED_WORDS:  # the oldest go
            for x in list(islice(self.known, len(self.known) - CACHED_WORDS * 3 // 4)):
                del self.known[x]
        return ids

    def word(self, part: bytes) -> str:
        """What the tokenizer gets of a part."""
        return part.strip().decode()

    def cuts(self, data: np.ndarray, whole: bool) -> np.ndarray:
        """Where parts begin whose ids do not depend on what stands before; ``whole`` words stay so."""
        cuts = BLANK[data]
        if not whole:
            cuts[1:] |= PUNCTUATION[data[1:]] & letters(data)[:-1]
        return cuts

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one call for the whole list."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, self.width)
        borders = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1)).tolist()
        return [ids[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]


class BlankSplitEncoder(WordEncoder):
    """The same for a tokenizer that itself splits texts at blanks, which then takes many words as one text."""

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one text of the whole list."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, places = np.array(found.ids, self.width), np.array([start for start, _ in found.offsets], np.int64)
        borders = np.searchsorted(places, np.cumsum([0, *(len(x) + 1 for x in words)])).tolist()
        return [ids[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]


def letters(data: np.ndarray) -> np.ndarray:
    """Bytes that end a Latin letter, with or without an accent; tokenizers split a text between one and punctuation."""
    found = LETTER[data]
    found[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # but for the signs of multiplication and division
    return found


class _Copies:
    """Key hashes that tell the copies of a repeated id apart; ids must come in order."""

    def __init__(self):
        self.last, self.copy = object(), 0

    def hashes(self, ids: list[int | None]) -> np.ndarray:
        copies = []
        for i in ids:
            self.copy = self.copy + 1 if i == self.last else 0
            self.last = i
            copies.append(self.copy)
        plain = np.array([0 if i is None else i for i in ids], np.int64).view(U64)
        empty = np.array([i is None for i in ids], np.uint64)
        # An id and its copy number play different parts, so that they cannot be exchanged.
        return mix(mix(plain) + np.array(copies, U64) * U64(2) + empty)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        store, path = fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    else:
        store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    return store, path


def _index(hashes: np.ndarray, counts: np.ndarray, width: type) -> bytes:
    """Build the minimal perfect hash level by level: keys alone in their slot stay, the others go on."""
    if len(np.unique(hashes)) < len(hashes):
        raise ValueError("two keys of a shard have the same hash")
    levels, sizes, left = [], [], hashes
    while len(left):
        size = max(64, SLOTS_PER_KEY * len(left))
        slots = _slots(left, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        sizes.append(size)
        left = left[~alone[slots]]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    index = {"width": np.array([width().itemsize]), "sizes": np.array(sizes, np.int64), "bits": np.packbits(bits)}
    places = _places(index, hashes)
    order = np.argsort(places)
    index |= {"fingerprints": (hashes[order] >> U64(32)).astype(np.uint32), "offsets": (np.cumsum(counts) - counts)[order], "counts": counts[order]}
    out = io.BytesIO()
    np.savez(out, **index)
    return out.getvalue()


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + U64(level + 1)) % U64(size)).astype(np.int64)


def _places(index: dict, hashes: np.ndarray) -> np.ndarray:
    """Place of each key, or -1 where no level has a slot for it."""
    bits = np.unpackbits(index["bits"]).astype(bool)
    ranks = np.cumsum(bits) - 1
    places = np.full(len(hashes), -1, np.int64)
    start = 0
    for level, size in enumerate(index["sizes"]):
        open_keys = np.flatnonzero(places < 0)
        slots = _slots(hashes[open_keys], level, int(size)) + start
        places[open_keys] = np.where(bits[slots], ranks[slots], -1)
        start += int(size)
    return places


def _find(index: dict, hashes: np.ndarray) -> list[tuple[int, int]]:
    """(offset, count) of each key; the count is 0 for keys that the shard does not hold."""
    places = _places(index, hashes)
    known = (places >= 0) & (index["fingerprints"][places] == (hashes >> U64(32)).astype(np.uint32))
    return list(zip(index["offsets"][places], np.where(known, index["counts"][places], 0), strict=True))
