"""Vector codes, whitening and packing against plain loops, on made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spreadscope.llm import vector_codes
from spreadscope.llm.packing import ByteLevelEncoder, join_sequences, pack_documents, plan_sequences
from spreadscope.llm.whitening import characteristic_polynomial, largest_roots, whiten

VECTORS = "vec_id long, embedding array<double>, label int, code string"
UNUSABLE = [(901, None, 0, ""), (902, [float("nan")] * 8, 1, ""), (903, [None] * 8, 1, ""), (904, [], None, ""), (905, [1.0] * 4, 0, "")]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(8)
    spread = draw.normal(size=(12, 8))[draw.integers(0, 12, 600)] + draw.normal(size=(600, 8)) * 0.1
    spread[100:200] = spread[5]  # copies
    return spread


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(k, v, k % 3 or None, "own") for k, v in enumerate(vectors.tolist())]
    return spark.createDataFrame(rows + UNUSABLE, VECTORS).repartition(3, "vec_id")


def test_vector_codes_equal_a_plain_loop(monkeypatch, table, vectors):
    whole = np.floor(vectors * 1024).astype(int).reshape(600, 4, 2)
    books = whole[:20].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([((whole[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(4)], 1)
    for _ in range(4):
        code = nearest()
        for part in range(4):
            for entry in set(code[:, part]):
                members = whole[code[:, part] == entry, part]
                books[part, entry] = members.sum(0) // len(members)
    code = nearest()
    error = sum(((whole[:, p] - books[p][code[:, p]]) ** 2).sum(1) for p in range(4))
    for values in (vector_codes.CHUNK_VALUES, 600):  # one chunk, then many
        monkeypatch.setattr(vector_codes, "CHUNK_VALUES", values)
        found = vector_codes.encode_vectors(table, entries=20)
        assert (found.codebooks == books).all()
        got = {r.vec_id: (r.label, r.code, r.error) for r in found.codes.collect()}
        assert got == {k: (k % 3 or None, code[k].tolist(), error[k]) for k in range(600)}


def test_balls_of_a_clear_cluster_are_taken_whole(vectors):
    points = np.floor(vectors * 1024).astype(int)
    tree = vector_codes._Tree.grow(points)
    *_, compared = tree._owners(points[:20])
    assert compared < 0.5 * 20 * len(points)


def test_vector_codes_of_few_or_no_vectors(spark, table):
    one = vector_codes.encode_vectors(table.where("vec_id = 7 or vec_id > 900"))
    assert [(r.vec_id, r.code, r.error) for r in one.codes.collect()] == [(7, [0] * 4, 0)]
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS)).codes.count() == 0


def test_whitened_vectors_equal_a_plain_decomposition(table, vectors):
    found = whiten(table, components=3)
    rows = found.rows.orderBy("vec_id").collect()
    whole = np.floor(vectors * 1024).astype(int)
    centred = whole - whole.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / 600)
    variance, axes = variance[::-1][:3], axes[:, ::-1][:, :3]
    got, want = np.array([r.whitened for r in rows]), centred @ axes / np.sqrt(variance)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    assert found.n == 600 and found.identity_error < 1e-9
    assert [r.deviation for r in rows] == ((600 * whole - whole.sum(0)) ** 2).sum(1).tolist()


@pytest.mark.parametrize(("rows", "components"), [([], 0), ([[0.5, 1.0]] * 3, 0), ([[0.0], [1.0]], 1), ([[1.0, 0, 0], [0, 1.0, 0], [0, 0, 1.0]], 2)])
def test_whitening_leaves_out_directions_without_variance(spark, rows, components):
    """The last case has one eigenvalue twice."""
    found = whiten(spark.createDataFrame([(k, [float(x) for x in v], 0, "") for k, v in enumerate(rows)], VECTORS))
    assert len(found.explained) == components and found.identity_error < 1e-12 and found.rows.count() == len(rows)


def test_roots_of_an_exact_polynomial(spark):
    """Two eigenvalues that differ by one in 10**18, one that occurs twice, and zero."""
    values = [10**18 + 1, 10**18, 6, 6, 0]
    polynomial = characteristic_polynomial(spark, np.diag(values).tolist())
    want = [1]
    for v in values:
        want = [a - v * b for a, b in zip([*want, 0], [0, *want], strict=True)]
    assert polynomial == want
    roots, shift = largest_roots(polynomial, 9)
    assert [r >> shift for r in roots] == values[:4]


def plain_places(counts, capacity):
    """Every piece's (offset, length) by sequence, from the steps of a plan."""
    steps = sorted(plan_sequences(counts, capacity))
    found = {}
    for step, after in zip(steps, [*steps, None][1:], strict=True):
        end = after.rank if after and after.length == step.length else counts[step.length]
        for k in range(end - step.rank):
            found.setdefault(step.sequence + k // step.each, []).append((step.offset + k % step.each * step.length, step.length))
    return found


def test_plans_leave_no_holes_and_few_sequences():
    draw = random.Random(4)
    for _ in range(200):
        capacity = draw.choice([1, 2, 5, 12, 60])
        counts = Counter(draw.choices(range(1, capacity + 1), k=draw.randint(0, 40)))
        places = plain_places(counts, capacity)
        assert sum(map(len, places.values())) == counts.total()
        for pieces in places.values():
            ends = [a + n for a, n in sorted(pieces)]
            assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
        first_fit = []
        for length in sorted(counts.elements(), reverse=True):
            fitting = next((k for k, room in enumerate(first_fit) if room >= length), None)
            if fitting is None:
                first_fit.append(capacity)
            first_fit[-1 if fitting is None else fitting] -= length
        assert len(places) <= len(first_fit) + 1


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_are_those_of_the_tokenizers_library(tokenizer):
    plain, encode, draw = Tokenizer.from_str(tokenizer), ByteLevelEncoder(tokenizer, np.uint32), random.Random(1)
    parts = [" ", " ", "  ", "\n", "\t", "a", "B", "é", "1", "'s", "'", ".", "!!", " ", "　", "\x1c", "漢", "🙂", "<|endoftext|>", "<|", "\r\n", "​", "\x00"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)] + [" " * 400_000 + "x", "x" * 50_000]
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encode(texts), strict=True):
            assert ids == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert max(map(len, encode.known)) <= 64


def test_known_words_before_punctuation_are_not_encoded_again(tokenizer):
    encode, asked = ByteLevelEncoder(tokenizer, np.uint32), []
    encode([" zebra crossing"])
    ids_of, encode.ids_of = encode.ids_of, lambda words: asked.extend(words) or ids_of(words)
    encode([" zebra, crossing!? zebra."])
    assert asked and not any("zebra" in x or "crossing" in x for x in asked)


def test_packed_documents_hold_all_ids(spark, tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    texts = {1: "one two three", 2: None, 3: "", 4: "word " * 100, 5: "a b c d e f g h", 6: "one two three"}
    rows = [(k, t, 0) for k, t in texts.items()] + [(6, "again", 0), (None, "no id", 0)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(3), tokenizer, end_id=2, capacity=16)
    got = {}
    for r in packed.orderBy("piece").collect():
        got.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
        assert r.length == len(got[r.doc_id][-1]) and (r.length == 16 or r.piece == 0)
    for key, text in texts.items():
        if key != 6:
            assert np.concatenate(got[key]).tolist() == [*plain.encode(text or "").ids, 2]
    assert len(got[6]) == 2 and None in got
    sequences = join_sequences(packed).collect()
    total = packed.agg(F.sum("length")).first()[0]
    assert sum(r.n_tokens for r in sequences) == total and all(len(r.ids) == 4 * r.n_tokens <= 64 for r in sequences)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer, 2).count() == 0
