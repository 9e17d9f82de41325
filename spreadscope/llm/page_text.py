"""Main text of web pages by shallow block features and a decision tree.

A page is cut into flat text blocks at its block-level tags.  A block's features are its
word count and link density, those of the blocks before and after it, whether it is a
heading, and whether its enclosing elements name an article, a form or a page part such as a
menu, footer or comment list.  A small decision tree, trained on the labelled pages of
``labelled_pages``, decides which blocks are main text.

Null and empty pages have an empty text.  Unclosed and stray tags are tolerated.  A
self-closed svg element is empty, so the text after an icon is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.llm.labelled_pages import LABELLED_PAGES, MAIN_MARK

# A tag ends before the next "<" outside quotes, so that broken markup is read once.
_TAG_REST = r"(?:[^'\"<>]|\"[^\"]*\"|'[^']*')*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?![\w:-]){_TAG_REST}(?<=/)>"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe)(?![\w:-])[^<>]*+>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({_TAG_REST})>|<[!?][^<>]*+>", re.S | re.I)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_PAGE_PARTS = set("nav header footer aside button select head menu dialog".split())
_ARTICLES = {"article", "main"}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PART_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disclaimer footer gdpr header menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_WORD = re.compile(r"[a-z]+")
# Names such as has-sidebar or comments-open tell what a page has, not what the element is.
_STATES = set("has with without no is not open closed enabled disabled on off".split())
DEPTH = 9
_OUTSIDE = ("", False, False, False)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """All columns of ``pages`` and the page's main text."""
    tree = _grow(*_examples())
    schema = pages.withColumn(into, F.lit("")).schema
    rest = [c for c in pages.columns if c != into]

    def extract(batches):
        for batch in batches:
            texts = [_main_text(page.as_py() or "", tree) for page in batch[html]]
            made = {**{c: batch[c] for c in rest}, into: pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([made[c] for c in schema.names], schema.names)

    return pages.mapInArrow(extract, schema)


def _main_text(page: str, tree: tuple) -> str:
    texts, features = _blocks(page)
    return " ".join(t for t, x in zip(texts, features, strict=True) if _decide(tree, x))


def _blocks(page: str) -> tuple[list[str], list[tuple]]:
    """Text and features of each block in page order."""
    texts, own = [], []
    stack: list[tuple[str, bool, bool, bool]] = []  # open elements: name, in an article, in a page part, in a form
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked: list[str] = []
    in_link = heading = own_part = False  # own_part: the paragraph itself is named as a page part

    def close_block() -> None:
        nonlocal pieces, linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            links = len(unescape(" ".join(linked)).split())
            _, article, part, form = stack[-1] if stack else _OUTSIDE
            texts.append(text)
            own.append((words, min(1.0, links / words), heading, article, part or own_part, form))
        pieces, linked = [], []

    at = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
            if in_link:
                linked.append(pieces[-1])
        at = tag.end()
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if name in _INLINE:
            if name == "a":
                in_link = not closing
            continue
        close_block()
        own_part = name == "p" and not closing and _names_part(tag[4])
        if name[0] == "h" and name[1:].isdigit():
            heading = not closing
        elif name in _EMPTY or name == "p":
            continue
        elif closing:
            while opened[name]:
                opened[stack[-1][0]] -= 1
                if stack.pop()[0] == name:
                    break
        else:
            _, article, part, form = stack[-1] if stack else _OUTSIDE
            # A header inside an article holds its title.
            named = name in _PAGE_PARTS and not (name == "header" and article) or name not in ("html", "body") and _names_part(tag[4])
            stack.append((name, article or name in _ARTICLES, part or named, form or name == "form"))
            opened[name] += 1
    pieces.append(page[at:])
    close_block()
    edge = (0, 0.0)
    sides = [edge, *(x[:2] for x in own), edge]
    return texts, [(*x, *sides[k], *sides[k + 2]) for k, x in enumerate(own)]


def _names_part(attributes: str) -> bool:
    """Whether a class, id or role names a page part."""
    for value in _NAMES.findall(attributes) if attributes else ():
        for name in value.lower().split():
            words = set(_WORD.findall(name))
            if words & _PART_WORDS and not words & _STATES:
                return True
    return False


def _examples() -> tuple[np.ndarray, np.ndarray]:
    features, main = [], []
    for page in LABELLED_PAGES:
        texts, found = _blocks(page)
        features += found
        main += [t.startswith(MAIN_MARK) for t in texts]
    return np.array(features, float), np.array(main)


def _grow(features: np.ndarray, main: np.ndarray, depth: int = DEPTH) -> tuple:
    """A tree of (feature, limit, tree up to the limit, tree above it); leaves are (decision,)."""
    if depth == 0 or main.all() or not main.any():
        return (bool(main.mean() >= 0.5),)
    best = None
    for k in range(features.shape[1]):
        values = np.unique(features[:, k])
        for limit in (values[:-1] + values[1:]) / 2:
            low = features[:, k] <= limit
            impurity = sum(side.sum() * p * (1 - p) for side in (low, ~low) for p in (main[side].mean(),))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, k, float(limit), low)
    if best is None:
        return (bool(main.mean() >= 0.5),)
    _, k, limit, low = best
    return k, limit, _grow(features[low], main[low], depth - 1), _grow(features[~low], main[~low], depth - 1)


def _decide(tree: tuple, features: tuple) -> bool:
    while len(tree) > 1:
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree[0]
