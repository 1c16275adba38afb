"""Main text of web pages by a conditional random field.

A page is read into its blocks: the stretches of text between block elements.
Each block has features of its ancestors (elements, and what their class, id and
role names suggest) and of its text.  A linear-chain conditional random field,
trained on pages with known text, labels the whole sequence of blocks at once as
article or not; the likeliest sequence comes from the Viterbi algorithm.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labelled pages that the field is trained on.
MOST_PAGES = 1_000

_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = set("script style head title noscript template svg iframe object canvas audio video textarea select math".split())
# What a head may hold; anything else ends it, as its end tag may be left out.
_IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
# Elements that a slash in the start tag closes.
_FOREIGN = {"svg", "math"}
_CLOSED_BY_BLOCK = {"p"}
_CLOSED_BY_ITSELF = {"li": {"ul", "ol", "menu"}, "option": {"select"}, "dd": {"dl"}, "dt": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}

# Names in class, id and role attributes, by what they suggest.
_NAMES = {
    "article": "article content entry post story body text main prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs skip",
    "frame": "header footer masthead topbar bottom copyright legal logo branding",
    "side": "sidebar side aside widget related recommended recommendations more trending popular rail teaser",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo promotion banner adsense",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup paywall",
    "comment": "comment comments reply replies discussion disqus respond feedback",
    "share": "share sharing social follow author byline tags meta",
}
_NAME_KIND = {name: kind for kind, names in _NAMES.items() for name in names.split()}
_ELEMENTS = ["article", "main", "nav", "header", "footer", "aside", "form", "button", "ul", "table", "a"]
_OWN = ["p", "h1", "h2", "h3", "h4", "li", "div", "td", "pre", "blockquote", "figcaption"]

FEATURES = (
    ["always", "first", *(f"in {e}" for e in _ELEMENTS), *(f"named {k}" for k in _NAMES), *(f"is {e}" for e in _OWN)]
    + ["up to 3 words", "up to 10 words", "up to 30 words", "longer", "mostly links", "ends a sentence", "copyright sign", "outside the body of the article"]
)
_NUMBER = {name: i for i, name in enumerate(FEATURES)}


class Block(NamedTuple):
    text: str
    features: tuple[int, ...]


class _Reader(HTMLParser):
    """Collects the blocks of one page; elements that are never closed end with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.unseen = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self._features(text)))
        self.pieces, self.linked = [], 0

    def _features(self, text: str) -> tuple[int, ...]:
        elements = {element for element, _ in self.open}
        kinds = {kind for _, own in self.open for kind in own}
        own = next((element for element, _ in reversed(self.open) if element in _BLOCKS), "div")
        words = len(text.split())
        found = ["always", *(f"in {e}" for e in elements if e in _ELEMENTS), *(f"named {k}" for k in kinds)]
        found.append("up to 3 words" if words <= 3 else "up to 10 words" if words <= 10 else "up to 30 words" if words <= 30 else "longer")
        if own in _OWN:
            found.append(f"is {own}")
        if not self.blocks:
            found.append("first")
        if 2 * self.linked > len(text):
            found.append("mostly links")
        if text[-1] in ".!?…\"”»:":
            found.append("ends a sentence")
        if "©" in text:
            found.append("copyright sign")
        if kinds - {"article"} or elements & {"nav", "footer", "aside", "form", "header", "button"}:
            found.append("outside the body of the article")
        return tuple(_NUMBER[f] for f in found)

    def _close(self, at: int) -> None:
        self.end_block()
        self.unseen -= sum(element in _UNSEEN for element, _ in self.open[at:])
        del self.open[at:]

    def _end_head(self) -> None:
        self._close([element for element, _ in self.open].index("head"))

    def _directly_in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._directly_in_head() and tag not in _IN_HEAD or tag == "body" and any(element == "head" for element, _ in self.open):
            self._end_head()
        if tag == "br":
            self.pieces.append(" ")
        if tag in _BLOCKS:
            self.end_block()
            for at in range(len(self.open) - 1, -1, -1):
                element = self.open[at][0]
                if element in _CLOSED_BY_BLOCK or element == tag and tag in _CLOSED_BY_ITSELF:
                    self._close(at)
                    break
                if element in _BLOCKS:
                    break
        if tag not in _EMPTY:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            kinds = frozenset(_NAME_KIND[n] for n in re.split(r"[^a-z]+", names.lower()) if n in _NAME_KIND)
            self.open.append((tag, kinds if tag not in ("body", "html") else frozenset()))
            self.unseen += tag in _UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _FOREIGN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in _BLOCKS or tag in _UNSEEN:
                    self._close(at)
                else:
                    del self.open[at]
                    # Other inline elements may overlap with this one, but unseen ones end with it.
                    inner = next((i for i in range(at, len(self.open)) if self.open[i][0] in _UNSEEN), None)
                    if inner is not None:
                        self._close(inner)
                return

    def handle_data(self, data: str) -> None:
        if self._directly_in_head() and data.strip():
            self._end_head()
        if not self.unseen:
            self.pieces.append(data)
            if any(element == "a" for element, _ in self.open):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """All visible blocks of a page in order; white space inside a block is one space."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


class Field(NamedTuple):
    """Weights of each feature for the article, and of each step from one label to the next."""

    features: list[float]
    steps: list[list[float]]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks, 1 for the article."""
        (stay, enter), (leave, remain) = self.steps
        other, article, back = 0.0, 0.0, []
        for n, block in enumerate(blocks):
            own = sum(self.features[f] for f in block.features)
            if n:
                came = other + stay >= article + leave, other + enter > article + remain
                back.append((0 if came[0] else 1, 0 if came[1] else 1))
                other, article = max(other + stay, article + leave), max(other + enter, article + remain) + own
            else:
                article = own
        labels = [int(article > other)]
        for before in reversed(back):
            labels.append(before[labels[-1]])
        return labels[::-1] if blocks else []


def train(pages: DataFrame, passes: int = 150, most_pages: int = MOST_PAGES, penalty: float = 1.0) -> Field:
    """A field fitted to at most ``most_pages`` labelled pages (html, text), chosen by a hash.

    ``text`` is the page's main text with one block a line.  Blocks are matched
    with its lines in order; the others are taken as no part of the article.
    """
    sequences = []
    for html, text in pages.select("html", "text").dropna().orderBy(F.xxhash64("html"), "html").limit(most_pages).collect():
        blocks, lines = page_blocks(html), iter(text.split("\n"))
        line, labels = next(lines, None), []
        for block in blocks:
            labels.append(int(block.text == line))
            if labels[-1]:
                line = next(lines, None)
        if blocks:
            sequences.append((blocks, labels))
    if not sequences:
        raise ValueError("there are no labelled pages")

    n, longest = len(sequences), max(len(b) for b, _ in sequences)
    x, y, real = np.zeros((n, longest, len(FEATURES))), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (blocks, labels) in enumerate(sequences):
        y[i, : len(labels)], real[i, : len(labels)] = labels, True
        for j, block in enumerate(blocks):
            x[i, j, list(block.features)] = 1
    pairs = real[:, 1:]
    seen_features = np.einsum("ij,ijf->f", y * real, x)
    seen_steps = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)], float)

    weights, steps = np.zeros(len(FEATURES)), np.zeros((2, 2))
    history = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(passes):
        own = np.stack([np.zeros((n, longest)), x @ weights], axis=2)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], own[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]), ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = own[:, t + 1] + behind[:, t + 1]
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:]), 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        article = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total) * real
        both = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, :, None, None]) * pairs[:, :, None, None]
        slopes = (seen_features - np.einsum("ij,ijf->f", article, x) - penalty * weights, seen_steps - both.sum((0, 1)) - penalty * steps)
        # Each weight moves by its own pace, smaller the more it has moved already.
        for value, slope, past in zip((weights, steps), slopes, history):
            past += slope**2
            value += 0.5 * slope / np.sqrt(past + 1e-9)
    return Field(weights.tolist(), steps.tolist())


def with_main_text(pages: DataFrame, field: Field) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text``, one block a line.

    The text is empty where a page is empty, NULL or without an article.  An
    existing column ``text`` is replaced.
    """

    @F.arrow_udf(T.StringType())
    def extract(htmls: pa.Array) -> pa.Array:
        texts = []
        for html in htmls:
            blocks = page_blocks(html.as_py())
            texts.append("\n".join(block.text for block, label in zip(blocks, field.labels(blocks)) if label))
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract("html"))
