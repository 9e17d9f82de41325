"""Questions about keys of the whole corpus, asked and answered chunk by chunk.

Many corpus-wide facts ("does this window occur in an earlier document?", "how
often does this word occur?") concern more keys than can be broadcast.  Here a
chunk of documents asks about its distinct keys, each task answers for one range
of key hashes, and the answers return to the chunk in the order of the keys.
A key therefore travels once per chunk however often it occurs, so that very
frequent keys do not gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.words import U64, pack, unpack

CHUNK_BYTES = 6_000_000
RANGE_KEYS = 1_500_000

_ASKED = pa.schema([("chunk", pa.int64()), ("key_range", pa.int32()), ("keys", pa.binary()), ("notes", pa.binary())])
_ANSWERED = pa.schema([("chunk", pa.int64()), ("key_range", pa.int32()), ("answers", pa.binary())])


def text_volume(documents: DataFrame, column: str) -> int:
    """Bytes of text in the whole column."""
    return documents.agg(F.sum(F.octet_length(column))).first()[0] or 0


def chunks_for(volume: int) -> int:
    return max(1, -(-volume // CHUNK_BYTES))


def by_hash(documents: DataFrame, key: str, chunks: int) -> DataFrame:
    """Deal documents into chunks by a hash of their key."""
    return documents.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(chunks)))


def ask_and_answer(
    chunked: DataFrame,
    keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[pa.Table, np.ndarray], pa.Table],
    result: str,
    expected_keys: int,
) -> DataFrame:
    """Answer each chunk's questions from all chunks and finish the chunk with them.

    keys_of(chunk) gives ascending distinct 64-bit keys and a note for each.
    answer(keys, notes, chunks) sees one key range, rows ordered by chunk, and gives
    one value per row.  finish(chunk, answers) gets the values in the order of its keys.
    Notes and answers keep the dtype that their function returns.
    """
    bits = max(4, int(np.ceil(np.log2(max(1, expected_keys) / RANGE_KEYS + 1))))

    def ask(table: pa.Table) -> pa.Table:
        keys, notes = keys_of(table)
        borders = np.searchsorted(keys >> U64(64 - bits), np.arange(2**bits + 1, dtype=U64))
        rows = [(k, a, b) for k, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)) if b > a]
        chunk = table["chunk"][0].as_py()
        return pa.Table.from_arrays([
            pa.array([chunk] * len(rows), pa.int64()),
            pa.array([k for k, _, _ in rows], pa.int32()),
            pa.array([pack(keys[a:b]) for _, a, b in rows], pa.binary()),
            pa.array([_coded(notes[a:b]) for _, a, b in rows], pa.binary()),
        ], schema=_ASKED)

    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [unpack(x) for x in _values(table["keys"])]
        notes = [_decoded(x) for x in _values(table["notes"])]
        sizes = np.array([len(x) for x in parts])
        asking = np.repeat(table["chunk"].to_numpy(), sizes)
        answers = answer(np.concatenate(parts), np.concatenate(notes), asking)
        borders = np.concatenate(([0], np.cumsum(sizes)))
        coded = [_coded(answers[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        return pa.Table.from_arrays([table["chunk"], table["key_range"], pa.array(coded, pa.binary())], schema=_ANSWERED)

    def close(documents: pa.Table, answers: pa.Table) -> pa.Table:
        replies = [_decoded(x) for x in _values(answers.sort_by("key_range")["answers"])]
        return finish(documents, np.concatenate(replies) if replies else np.zeros(0, np.uint8))

    asked = chunked.groupBy("chunk").applyInArrow(ask, "chunk long, key_range int, keys binary, notes binary")
    answered = asked.groupBy("key_range").applyInArrow(reply, "chunk long, key_range int, answers binary")
    return chunked.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(close, result)


def _values(column: pa.ChunkedArray) -> Iterable[bytes]:
    return (x.as_py() for x in column)


def _coded(values: np.ndarray) -> bytes:
    """Numbers as byte planes after one byte that names their width; booleans as bits."""
    if values.dtype == bool:
        return bytes([0, len(values) % 8]) + np.packbits(values).tobytes()
    width = values.dtype.itemsize
    return bytes([width, 0]) + np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes()


def _decoded(coded: bytes) -> np.ndarray:
    width, rest = coded[0], coded[1]
    body = np.frombuffer(coded, np.uint8, offset=2)
    if not width:
        return np.unpackbits(body)[: len(body) * 8 - (8 - rest) % 8].astype(bool)
    return np.ascontiguousarray(body.reshape(width, -1).T).view(f"u{width}").ravel()
