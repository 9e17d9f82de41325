"""Finds and masks e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns find the usual forms.  A linear-chain conditional random field over the
shapes of words adds forms that the patterns miss, such as phone numbers without a country
code.  It is trained on the small table ``labelled_contacts`` and decodes the words around
digits and @ signs, also written out as (at), by Viterbi in numpy batches; words far from
both are never tagged.
Added spans do not overlap those of the patterns.

Null and empty texts have no spans and are not changed.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.labelled_contacts import LABELLED_LINES

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,begin:int,end:int,by_pattern:boolean>>"
SIDE_WORDS = 4
SCORED_WORDS = 4096  # of one line, whose features are held at once
BATCH_WORDS = 65_536  # decoded at once, or a single longer text

# Possessive runs and look-behinds keep the search linear on long runs of one character.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WRITTEN_AT = re.compile(r"[(\[{<]\s?(?i:at)\s?[)\]}>]")
_WRITTEN_DOT = re.compile(r"[(\[{<](?i:dot)[)\]}>]")
_SIGNAL = re.compile(r"[0-9@(\[{<](?:(?<=[0-9@])|\s?(?i:at)\s?[)\]}>]\s*)\S*")
_WORD = re.compile(r"(?:[(\[{<]\s(?i:at)\s[)\]}>]|\S)+")  # "( at )" is one word
_MARKED = re.compile(r"\[(email|ip|card|phone):([^\]]*)\]")


def find_personal_data(documents: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """All columns of ``documents`` and the spans found, by kind and place.

    begin and end count code points, end is exclusive; by_pattern tells the patterns' spans
    from those the tagger added.
    """
    schema = documents.withColumn(into, F.array().cast(SPANS)).schema
    rest = [c for c in documents.columns if c != into]
    model = _train()

    def find(batches):
        for batch in batches:
            found = _all_spans([x.as_py() or "" for x in batch[text]], model)
            rows = [[{"kind": KINDS[k], "begin": a, "end": b, "by_pattern": p} for k, a, b, p in own] for own in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
            made = {**{c: batch[c] for c in rest}, into: pa.array(rows, kind)}
            yield pa.RecordBatch.from_arrays([made[c] for c in schema.names], schema.names)

    return documents.mapInArrow(find, schema)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same table with every span in ``text`` replaced by its kind, such as <email>."""
    model = _train()

    def mask(batches):
        for batch in batches:
            values = batch[text].to_pylist()
            texts = []
            for value, own in zip(values, _all_spans([x or "" for x in values], model), strict=True):
                parts, last = [], 0
                for kind, begin, end, _ in sorted(own, key=lambda s: (s[1], -s[2])):
                    if begin >= last:
                        parts += [value[last:begin], f"<{KINDS[kind]}>"]
                    last = max(last, end)
                texts.append("".join([*parts, value[last:]]) if own else value)
            yield batch.set_column(batch.schema.names.index(text), text, pa.array(texts, pa.string()))

    return documents.mapInArrow(mask, documents.schema)


def _all_spans(texts: list[str], model: _Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, begin, end, found by a pattern) of each text, in this order."""
    base = [_by_pattern(x) for x in texts]
    added = _by_tagger(texts, base, model)
    return [sorted([(*s, True) for s in x] + [(*s, False) for s in y]) for x, y in zip(base, added, strict=True)]


def _by_pattern(text: str) -> list[tuple[int, int, int]]:
    """(kind, begin, end) of the strict forms; leftmost, not overlapping within a kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > last and _LOCAL.match(text[start - 1]):
            start -= 1
        if domain and start < at:
            found.append((0, start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    if not _SIGNAL.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(x * 2 - 9 * (x > 4) for x in values[1::2])) % 10 == 0


def _stretches(text: str) -> list[tuple[int, int]]:
    """Merged ranges of text with a few words on both sides of every digit or @ sign, also a written-out one."""
    ranges: list[list[int]] = []
    for signal in _SIGNAL.finditer(text):
        begin, end = signal.span()
        if ranges and end <= ranges[-1][1]:
            continue
        begin, end = max(0, begin - 12 * SIDE_WORDS), end + 12 * SIDE_WORDS
        while begin and not text[begin - 1].isspace():
            begin -= 1
        if ranges and begin <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([begin, end])
    return [(a, b) for a, b in ranges]


@lru_cache(100_000)
def _traits(word: str) -> tuple[str, ...]:
    """Features of one word: its shape, its count of digits, and the word itself if it is short."""
    word = _WRITTEN_DOT.sub(".", _WRITTEN_AT.sub("@", word[:64]))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "0", word.rstrip(".,;:!?")))
    digits = sum(c.isdigit() for c in word)
    inner = word.strip(".,;:()\"'")
    form = re.sub(r"[0-9]", "0", inner) if digits and len(inner) < 16 and not re.search(r"[^\W\d_]", inner) else ""
    plain = inner.lower() if word.isascii() and len(inner) < 9 and not digits else ""
    return f"s{shape}", f"d{min(digits, 17)}", f"f{form}", f"w{plain}"


def _features(words: list[str], begin: int = 0, end: int | None = None) -> list[list[str]]:
    """Features of the words from begin to end, each with those of its neighbours."""
    end = len(words) if end is None else min(end, len(words))
    before = _traits(words[begin - 1]) if begin else ("<",)
    after = _traits(words[end]) if end < len(words) else (">",)
    traits = [before, *map(_traits, words[begin:end]), after]
    return [[*traits[k], *("-" + x for x in traits[k - 1]), *("+" + x for x in traits[k + 1])] for k in range(1, len(traits) - 1)]


class _Tagger:
    """Weights of a linear-chain conditional random field; tag 0 is plain text."""

    def __init__(self, names: dict[str, int]):
        self.names = names
        self.emit = np.zeros((len(names) + 1, len(KINDS) + 1))  # the last row stands for unknown features
        self.move = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, words: list[str]) -> np.ndarray:
        parts = []
        for at in range(0, len(words), SCORED_WORDS):
            rows = [[self.names.get(x, -1) for x in own] for own in _features(words, at, at + SCORED_WORDS)]
            size = max(map(len, rows))
            parts.append(self.emit[np.array([r + [-1] * (size - len(r)) for r in rows])].sum(1))
        return np.concatenate(parts)


def _train(rounds: int = 60, rate: float = 0.2, decay: float = 0.01) -> _Tagger:
    """Maximise the chance of the labelled tags by adaptive gradient steps."""
    lines = []
    for line in LABELLED_LINES:
        words, tags, at = [], [], 0
        for m in [*_MARKED.finditer(line), None]:
            before = line[at : m.start()] if m else line[at:]
            # A labelled part and the punctuation after it are one word, as in running text.
            if at and before and not before[0].isspace():
                glued, _, before = before.partition(" ")
                words[-1] += glued
            words += before.split()
            tags += [0] * (len(words) - len(tags))
            if m:
                words += m[2].split()
                tags += [KINDS.index(m[1]) + 1] * (len(words) - len(tags))
                at = m.end()
        lines.append((words, np.array(tags)))
    names: dict[str, int] = {}
    for words, _ in lines:
        for own in _features(words):
            for x in own:
                names.setdefault(x, len(names))
    model = _Tagger(names)
    coded = [([[names[x] for x in own] for own in _features(words)], tags) for words, tags in lines]
    squares_e, squares_m = np.full_like(model.emit, 1e-2), np.full_like(model.move, 1e-2)
    for _ in range(rounds):
        emit, move = decay * model.emit, decay * model.move
        for rows, tags in coded:
            scores = np.array([model.emit[r].sum(0) for r in rows])
            ahead, behind = [scores[0]], [np.zeros(len(model.move))]
            for x in scores[1:]:
                ahead.append(x + _log_sum(ahead[-1][:, None] + model.move))
            for x in scores[:0:-1]:
                behind.append(_log_sum((model.move + x + behind[-1]).T))
            behind.reverse()
            total = _log_sum(ahead[-1][:, None])[0]
            for k, own in enumerate(rows):
                chance = np.exp(ahead[k] + behind[k] - total)
                chance[tags[k]] -= 1
                np.add.at(emit, own, chance)
                if k:
                    move += np.exp(ahead[k - 1][:, None] + model.move + scores[k] + behind[k] - total)
                    move[tags[k - 1], tags[k]] -= 1
        squares_e += emit**2
        squares_m += move**2
        model.emit -= rate * emit / np.sqrt(squares_e)
        model.move -= rate * move / np.sqrt(squares_m)
    model.emit[-1] = 0
    return model


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(0)
    return top + np.log(np.exp(x - top).sum(0))


def _by_tagger(texts: list[str], base: list[list[tuple]], model: _Tagger) -> list[list[tuple[int, int, int]]]:
    """Spans of equally tagged words with a digit or (written-out) @ sign that no pattern covers."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    work: list[tuple[int, list[re.Match]]] = []
    waiting = 0
    for k, text in enumerate(texts):
        for begin, end in _stretches(text):
            work.append((k, list(_WORD.finditer(text, begin, end))))
            waiting += len(work[-1][1])
        if waiting >= BATCH_WORDS or k == len(texts) - 1:
            for (row, words), tags in zip(work, _viterbi([[w[0] for w in words] for _, words in work], model), strict=True):
                found[row] += _spans(texts[row], words, tags, base[row])
            work, waiting = [], 0
    return found


def _viterbi(lines: list[list[str]], model: _Tagger) -> list[np.ndarray]:
    """Best tags of every line; lines of about the same length are decoded at once."""
    tags = [np.zeros(0, np.int64)] * len(lines)

    def length(k: int) -> int:
        return (len(lines[k]) // 30).bit_length()

    for _, group in groupby(sorted(range(len(lines)), key=length), length):
        own = list(group)
        for k, found in zip(own, _decoded([lines[k] for k in own], model), strict=True):
            tags[k] = found
    return tags


def _decoded(lines: list[list[str]], model: _Tagger) -> list[np.ndarray]:
    sizes = np.array([len(x) for x in lines])
    scores = np.zeros((len(lines), sizes.max(), len(model.move)))
    for k, line in enumerate(lines):
        scores[k, : len(line)] = model.scores(line)
    best, back = scores[:, 0], np.zeros((sizes.max(), len(lines), len(model.move)), np.uint8)
    for at in range(1, sizes.max()):
        ways = best[:, :, None] + model.move
        back[at] = ways.argmax(1)
        best = np.where((at < sizes)[:, None], ways.max(1) + scores[:, at], best)
    tags = np.zeros((len(lines), sizes.max()), np.int64)
    now = best.argmax(1)
    for at in range(sizes.max() - 1, -1, -1):
        tags[:, at] = now
        if at:
            now = np.where(at < sizes, back[at, np.arange(len(lines)), now], now)
    return [t[:n] for t, n in zip(tags, sizes, strict=True)]


def _spans(text: str, words: list[re.Match], tags: np.ndarray, base: list[tuple]) -> list[tuple[int, int, int]]:
    spans = []
    covered = [any(x < w.end() and w.start() < y for _, x, y in base) for w in words]
    tags = np.where(covered, 0, tags)
    for a, b in np.flatnonzero(np.diff(tags, prepend=-1, append=-1)).repeat(2)[1:-1].reshape(-1, 2):
        if not tags[a]:
            continue
        while tags[a] > 1 and a < b and not any(c.isdigit() for c in words[a][0]):
            a += 1
        while tags[b - 1] > 1 and a < b and not any(c.isdigit() for c in words[b - 1][0]):
            b -= 1
        if a == b:
            continue
        begin, end = words[a].start(), words[b - 1].end()
        while end > begin and text[end - 1] in ".,;:!?\"'#*$&%|":
            end -= 1
        while begin < end and text[begin] in ",;:\"'|":
            begin += 1
        if any(c.isdigit() or c == "@" for c in text[begin:end]) or tags[a] == 1 and _WRITTEN_AT.search(text, begin, end):
            spans.append((int(tags[a]) - 1, begin, end))
    return spans
