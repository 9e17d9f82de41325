"""Each operation against a plain loop, an exact round trip or held-out accuracy.

All texts, addresses and pages here are made up.  Every table holds null, empty, repeated
and long texts, and a column whose name an operation uses itself.
"""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers.models import WordLevel

from spreadscope.llm import decontaminate, language_model, near_documents, near_vectors, page_text
from spreadscope.llm import personal_data, queries, repeated_passages, sampled_pieces, token_files, toxicity
from spreadscope.llm.components import connected_components
from spreadscope.session import scratch_dir

SCHEMA = "doc_id long, text string, chunk string"


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    long = [" ".join(draw.choices(words, k=60)) for _ in range(12)]
    near = long[0].split()
    near[30] = "changed"
    return [*long, long[0], " ".join(near), " ".join([*long[1].split()[5:40], *long[2].split()[:30]]), None, "", " \n ", "one", "One", "a b c", "É ▁ \x00 𝄞", "x" * 5000, long[3] * 2]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_repeated_passages(documents, empty, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        words = words_of(text)
        gone = set()
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            if run in seen:
                gone.update(range(at, at + 20))
            seen.add(run)
        want[k] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(documents).collect()}
    assert got == want and any(x[1] for x in want.values())
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_near_documents(documents, empty, texts):
    sets = []
    for text in texts:
        words = words_of(text, lower=True)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = near_documents.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert near_documents.near_duplicate_groups(empty).count() == 0


def test_token_files(spark, documents, texts):
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    folder = scratch_dir(spark, "tokens")
    shards = token_files.write_token_files(documents, folder, content, 2, blanks_split=True)
    got = token_files.read_token_files(documents.union(spark.createDataFrame([(999, "", "")], SCHEMA)), folder, shards).orderBy("doc_id").collect()
    plain, start = token_files.Tokenizer.from_str(content), 0
    for row, text in zip(got, texts, strict=False):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids, row.ids_crc32) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got[-1].doc_id == 999 and got[-1].ids is None


def test_sampled_pieces_decode_to_the_text(documents, empty, texts):
    pieces = sampled_pieces.load_pieces(tokenizer("piece_bpe_32k.model"))
    first = sampled_pieces.sample_pieces(documents, pieces)
    again = sampled_pieces.sample_pieces(documents.repartition(1), pieces)
    assert sorted(first.collect()) == sorted(again.collect())
    assert {r.doc_id: r.text for r in sampled_pieces.decode_pieces(first, pieces).collect()} == {k: t or "" for k, t in enumerate(texts)}
    assert first.where("not lossless").count() == 0 and sampled_pieces.sample_pieces(empty, pieces).count() == 0
    assert sampled_pieces.sample_pieces(documents, pieces, seed=1).exceptAll(first).count() > 0


def test_benchmark_passages(spark, documents, texts):
    item = texts[4][:90]
    edited = item[:40] + "q" + item[41:]
    docs = documents.union(spark.createDataFrame([(100, "Before it. " + edited.upper() + " after", ""), (101, item[:45], "")], SCHEMA))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontaminate.mark_passages(docs, benchmark).select("doc_id", F.inline("passages")).collect()
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in found} == {(4, 7, False), (100, 7, True)}


def test_personal_data(spark):
    text = "Mail é.ann@b.example.org, card 4000 0000 0000 0002, ip 10.0.0.1 or 300.1.1.1, call +1 (202) 555-0147 or 202-555-0188."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "In 1998 it had 12 rooms.")], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, text[s.begin : s.end], s.by_pattern) for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert spans[1] == [("email", ".ann@b.example.org", True), ("ip", "10.0.0.1", True), ("card", "4000 0000 0000 0002", True),
                        ("phone", "+1 (202) 555-0147", True), ("phone", "202-555-0188", False)]
    assert not spans[2] and not spans[3] and not spans[4]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert "<card>" in masked[1] and "0147" not in masked[1] and masked[2] is None and masked[4].startswith("In 1998")


def test_personal_data_in_a_long_list():
    """A list of made-up numbers without a break; each is found whole, wherever it stands."""
    numbers = [f"(202) 555-{k:04d}" for k in range(3000)]
    text = " ".join(f"tel {x} for all the rooms" for x in numbers)
    found, = personal_data._all_spans([text], personal_data._train())
    assert [text[a:b] for _, a, b, _ in found] == numbers


@pytest.mark.parametrize("address", ["desk (at) example.org", "lena.berg [at] mail.example.com", "info(at)example.de", "mia [AT] example [dot] com", "tom ( at ) example.net"])
def test_personal_data_with_a_written_out_at(address):
    """Made-up addresses without a digit or @ sign; the same word in running text is left alone."""
    texts = [f"You can reach us at {address} for the keys.", "They arrived (at) noon. Look [at] the house and wait."]
    first, second = personal_data._all_spans(texts, personal_data._train())
    assert [(k, texts[0][a:b], p) for k, a, b, p in first] == [(0, address, False)] and not second


def test_personal_data_is_counted_by_kind(spark):
    folder = scratch_dir(spark, "folder")
    rows = [(1, "a.b@c.example d@e.example 10.0.0.1 +1 (202) 555-0147"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (2, 1, 0, 1)
    assert got[1].spans == "email:0:13,email:14:25,ip:26:34,phone:35:52"
    assert got[2].n_email == 0 and got[2].spans == ""


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(80, 16))
    vectors = np.concatenate((base, base[:20] + draw.normal(size=(20, 16)) * 0.2, base[:3])).tolist()
    labels = [k % 2 for k in range(80)] + [k % 2 for k in range(20)] + [0, 1, None]
    rows = [(k, v, x) for k, (v, x) in enumerate(zip(vectors, labels, strict=True))] + [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [None, 1.0], 0)]
    got = {r.vec_id: r.n_links for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for k, label in enumerate(labels):
        same = [j for j, x in enumerate(labels) if x == label and x is not None and j != k]
        assert got[k] == (unit[same] @ unit[k] >= 0.93).sum()
    assert not any(got[k] for k in (200, 201, 202, 203))


def test_near_vectors_with_their_weight_in_a_few_dimensions(spark):
    """Pairs just over the threshold, all in one label, are found wherever their weight lies."""
    draw = np.random.default_rng(4)
    weight = np.where(np.arange(64) < 21, 1.0, 0.1)
    x, e = draw.normal(size=(2, 1500, 64)) * weight
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    e -= (e * x).sum(1, keepdims=True) * x
    y = 0.935 * x + (1 - 0.935**2) ** 0.5 * e / np.linalg.norm(e, axis=1, keepdims=True)
    rows = [(k, v, 0) for k, v in enumerate(np.concatenate((x, y)).tolist())]
    got = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.where("n_links = 0").count() == 0


def test_language_model_beats_the_unigram_base(spark, empty):
    draw = random.Random(1)
    words = {0: ["ka", "lo", "mi", "nu"], 1: ["der", "von", "zur", "wie"]}
    rows = [(k, " ".join(draw.choices(words[k % 2], k=80)) + f" rare{k}", "") for k in range(200)] + [(500, None, ""), (501, "", "")]
    scores = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 0, rounds=3).toPandas()
    new = scores[scores.held_out & (scores.n_tokens > 1)]
    assert (new.score > new.base_score).all() and (scores.score < 0).all()
    assert scores[scores.doc_id == 501].n_tokens.item() == 1
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    draw = random.Random(2)
    rows = [(" ".join([*draw.choices(["river", "stone", "house", "green", "walk"], k=40), *(["vilebrat"] if k % 3 == 0 else [])]), int(k % 3 == 0), k) for k in range(300)]
    table = spark.createDataFrame([*rows, (None, 0, 300), ("", None, 301)], "text string, toxic int, toxicity long")
    model = toxicity.learn_toxicity(table.where("toxicity < 200"))
    scored = toxicity.score_toxicity(spark.createDataFrame([*rows[200:], (None, 0, 300)], table.schema), model).collect()
    assert all((r.toxicity >= 0.3) == (r.toxic == 1) for r in scored)
    assert toxicity.score_toxicity(empty, toxicity.learn_toxicity(table.limit(0))).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>var x='</p>';</script></head><body><nav><a href=1>Home</a></nav><article><h1>Title</h1>"
            "<p>Caf&eacute; &amp;\n bar<br>next <b>bo</b>ld</p><p>End</p></article><div class='ad'>Buy it</div><footer>Imprint</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "</div>")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert got[1] == "Title Café & bar next bold End" and got[2] == got[3] == got[5] == ""


@pytest.mark.parametrize("icon", ["<svg class='a>b' width=\"9\"/>", "<svg/>", "<svg-icon name='x'></svg-icon>", "<svg><path d='M0'/><text>Logo</text></svg>"])
def test_page_text_after_an_icon(spark, icon):
    page = f"<html><body>{icon}<article><h1>Title</h1><p>First words of it</p>{icon}<p>Last words</p></article></body></html>"
    rows = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert page_text.extract_text(rows).first().text == "Title First words of it Last words"


def test_remembered_words_belong_to_one_tokenizer():
    """Two made-up tokenizers that give the same word different ids."""
    for own_id in (3, 4):
        plain = token_files.Tokenizer(WordLevel({"word": own_id, "?": 0}, unk_token="?"))
        encode = token_files.WordEncoder(plain.to_str(), np.uint16)
        assert encode(["word word"]) == [np.array([own_id, own_id], np.uint16).tobytes()]


def test_few_links_are_stored_by_one_task(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        groups = connected_components(spark.range(1, 40).selectExpr("id as a", "id + 1 as b"))
        assert groups.rdd.getNumPartitions() == 1
        assert {tuple(r) for r in groups.collect()} == {(k, 1) for k in range(2, 41)}
    finally:
        spark.conf.set(name, before)


def test_token_files_encode_known_words_before_punctuation_once():
    plain = token_files.Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    encode, asked = token_files.WordEncoder(plain.to_str(), np.uint16), []
    encode(["a zebra crossing"])
    ids_of, encode.ids_of = encode.ids_of, lambda words: asked.extend(words) or ids_of(words)
    encode(["a zebra, a crossing!?"])
    assert asked and not any("zebra" in x or "crossing" in x for x in asked)


def test_token_files_encode_new_words_as_one_text():
    """Made-up words with accents, loose accents, signs, wide blanks and reserved tokens."""
    plain = token_files.Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    encode, asked = token_files.BlankSplitEncoder(plain.to_str(), np.uint16), []
    ids_of, encode.ids_of = encode.ids_of, lambda words: asked.extend(words) or ids_of(words)
    draw, signs = random.Random(3), ["a", "B", "é", "e\u0301", "\u0301", "'s", "7", ".", "!?", "\u00a0", "\u3000", "İ", "ﬁ", "𝄞", "\x00", "中", " ", " ", "\n", "<|endoftext|>"]
    for most in (len(signs) - 1, len(signs)):
        texts = ["", " ", *("".join(draw.choices(signs[:most], k=60)) for _ in range(300))]
        want = [np.array(plain.encode(x, add_special_tokens=False).ids, np.uint16).tobytes() for x in texts]
        assert encode(texts) == want and asked
    assert encode([]) == [] and encode(["", ""]) == [b"", b""]

    calls = []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return plain.encode(text, **options)

    encode.tokenizer = Counted()
    assert ids_of(["zebra", "", "crossing"]) == [np.array(plain.encode(x).ids, np.uint16).tobytes() for x in ("zebra", "", "crossing")]
    assert calls == ["zebra  crossing"]


STORY = "The old boat lay on the sand all winter, and in the spring two brothers came to mend it and bring it back to the water. "


@pytest.mark.parametrize("around", ["<div class='page has-sidebar'>{}</div>", "<div class='content has-sidebar'>{}</div>", "<form>{}</form>", "{}"])
def test_page_text_inside_wrappers(spark, around):
    article = f"<article class='comments-open'><h1>Boats</h1><p>{STORY}</p><p class='advert'>Buy two boats today. {STORY}</p><p>So be it.</p></article>"
    page = f"<body><nav><a href=1>Home</a></nav>{around.format(article)}<footer>Imprint</footer></body>"
    rows = spark.createDataFrame([(1, page), (1, page)], "page_id long, html string")
    assert [r.text for r in page_text.extract_text(rows).collect()] == [f"Boats {STORY}So be it."] * 2


def test_word_counts_of_neighbours_tell_text_from_menus():
    """A made-up page without links or telling names."""
    tree = page_text._grow(*page_text._examples())
    page = f"<body><div>Home</div><div>Boats</div><div>{STORY * 2}</div><div>They sailed it.</div><div>{STORY}</div><div>Imprint</div><div>Top</div>"
    assert page_text._main_text(page, tree) == f"{STORY * 2}They sailed it. {STORY}".strip()


@pytest.mark.parametrize("broken", ["<a ", '<a href="', "<a '\"x", "<div>" * 2 + "</p></span></section>", "<script ", "<svg "])
def test_broken_markup_is_read_in_one_pass(broken):
    tree, times = page_text._grow(*page_text._examples()), []
    for size in (100_000, 800_000):
        start = time.process_time()
        page_text._main_text(broken * (size // len(broken)), tree)
        times.append(time.process_time() - start)
    assert times[1] < 30 * times[0] + 1  # 64 times if it took quadratic time


def test_token_files_with_repeated_and_missing_ids(spark):
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, "e"), (0, "f"), (0, "f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    folder = scratch_dir(spark, "tokens")
    got = token_files.read_token_files(documents, folder, token_files.write_token_files(documents, folder, content, 2)).collect()
    plain = token_files.Tokenizer.from_str(content)
    want = sorted((str(k), plain.encode(t, add_special_tokens=False).ids + [2]) for k, t in rows)
    assert sorted((str(r.doc_id), r.ids) for r in got) == want


def test_short_benchmark_items_are_found_on_word_borders(spark):
    texts = ["He asked: “What is the capital of France?” Nobody knew.", "what is  the CAPITAL, of france", "What is the capital of Frances", "Whatisthe capital of France", "yes", None, ""]
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Yes."), (3, ""), (4, None)], "item_id long, text string")
    found = decontaminate.mark_passages(documents, benchmark).select("doc_id", F.inline("passages")).collect()
    assert {(r.doc_id, r.item_id, r.edits, texts[r.doc_id][r.begin : r.end].lower()) for r in found} == {
        (0, 1, 0, "what is the capital of france"), (1, 1, 0, "what is  the capital, of france")}
