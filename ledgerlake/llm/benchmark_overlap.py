"""Passages of test items inside training documents, found through a positional inverted index.

Each task indexes the documents it holds: for every word that occurs in a test
item, the list of its positions.  A phrase of a test item is looked up from its
rarest word: that word's positions, shifted by its place in the phrase, are the
candidates, and the lists of the other words, rarest first, thin them out.  No
text is shuffled, and a passage that very many documents share is spread like
the documents themselves.  Test items are sent to the tasks in blocks of a fixed
number of phrases, so their table may grow too.

A phrase is also looked for loosely: all its words close to its longest word, in
any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import plain_words

PHRASE_WORDS = 13
# Words on either side of the longest word within which a loose match lies.
NEAR_WORDS = 20
PHRASES_PER_BLOCK = 400_000
_CANDIDATES_AT_ONCE = 2_000_000

OVERLAP_TYPE = "n_words int, hits array<struct<start:int,stop:int>>, items array<bigint>, near_items array<bigint>"


class Phrases(NamedTuple):
    """A block of phrases: word numbers by phrase (0 beyond the end of a short one) and the phrase's item."""

    numbers: dict[bytes, int]
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    named: np.ndarray


class Index(NamedTuple):
    """Word numbers of all documents in a row, with gaps between them, and the positions of each number."""

    words: np.ndarray
    begins: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    postings: np.ndarray


def _windows(items: DataFrame, width: int) -> Iterator[tuple[int | None, list[bytes]]]:
    """(item, words): every ``width`` words in a row, or the whole of a shorter item."""
    for item, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        words = plain_words(text)
        for at in range(max(1, len(words) - width + 1) if words else 0):
            yield item, words[at : at + width]


def _phrase_blocks(items: DataFrame, width: int, size: int) -> Iterator[Phrases]:
    windows = _windows(items, width)
    while block := list(islice(windows, size)):
        numbers: dict[bytes, int] = {}
        words = np.zeros((len(block), width), np.int32)
        for row, (_, phrase) in enumerate(block):
            words[row, : len(phrase)] = [numbers.setdefault(w, len(numbers) + 1) for w in phrase]
        yield Phrases(numbers, words, np.array([len(p) for _, p in block]), np.array([i or 0 for i, _ in block], np.int64), np.array([i is not None for i, _ in block]))


def _index(texts: pa.Array, numbers: dict[bytes, int], gap: int) -> Index:
    space, parts, begins, counts, at = np.zeros(gap, np.int32), [], [], [], gap
    for text in texts:
        words = plain_words(text.as_py())
        begins.append(at)
        counts.append(len(words))
        parts += [space, np.fromiter((numbers.get(w, 0) for w in words), np.int32, len(words))]
        at += len(words) + gap
    words = np.concatenate([*parts, space])
    found = np.flatnonzero(words)
    frequency = np.bincount(words[found], minlength=len(numbers) + 1)
    return Index(words, np.array(begins), np.array(counts), np.concatenate([[0], np.cumsum(frequency)]), found[np.argsort(words[found], kind="stable")])


def _candidates(index: Index, anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrase, position) of each occurrence of each phrase's anchor word, in bounded batches."""
    counts = index.first[anchors + 1] - index.first[anchors]
    live = np.flatnonzero(counts)
    batch = np.cumsum(counts[live]) // _CANDIDATES_AT_ONCE
    for part in np.split(live, np.flatnonzero(np.diff(batch)) + 1) if live.size else []:
        n = counts[part]
        rows = np.repeat(part, n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield rows, index.postings[index.first[anchors[rows]] + within]


def _exact(index: Index, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, position) of every place where a phrase's words follow each other."""
    frequency = np.diff(index.first)[phrases.words]
    rarest = np.argsort(np.where(phrases.words > 0, frequency, np.iinfo(np.int64).max), axis=1, kind="stable")
    possible = np.where(phrases.words > 0, frequency, 1).min(axis=1) > 0
    anchors = np.where(possible, phrases.words[np.arange(len(rarest)), rarest[:, 0]], 0)
    found = []
    for rows, at in _candidates(index, anchors):
        at = at - rarest[rows, 0]
        for nth in range(1, phrases.words.shape[1]):
            place = rarest[rows, nth]
            word = phrases.words[rows, place]
            same = (word == 0) | (index.words[at + place] == word)
            rows, at = rows[same], at[same]
        found.append((rows, at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _near(index: Index, phrases: Phrases, longest: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, position) of every longest word that has all words of its phrase around it."""
    frequency = np.diff(index.first)[phrases.words]
    order = np.argsort(np.where(phrases.words > 0, frequency, np.iinfo(np.int64).max), axis=1, kind="stable")
    possible = np.where(phrases.words > 0, frequency, 1).min(axis=1) > 0
    size = np.int64(len(index.words) + 2 * near)
    places = np.repeat(np.arange(len(index.first) - 1), np.diff(index.first)) * size + index.postings
    places = np.append(places, np.iinfo(np.int64).max)
    found = []
    for rows, at in _candidates(index, np.where(possible, longest, 0)):
        for nth in range(phrases.words.shape[1]):
            word = phrases.words[rows, order[rows, nth]]
            centre = word * size + at
            close = (word == 0) | (places[np.searchsorted(places, centre - near)] <= centre + near)
            rows, at = rows[close], at[close]
        found.append((rows, at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _lists(docs: np.ndarray, values: pa.Array, n_docs: int) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(docs, minlength=n_docs))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _searcher(phrases: Phrases, near: int):
    width = phrases.words.shape[1]
    sizes = np.zeros(len(phrases.numbers) + 1, np.int64)
    sizes[1:] = [len(w.decode(errors="replace")) for w in phrases.numbers]
    longest = phrases.words[np.arange(len(phrases.words)), np.argmax(sizes[phrases.words], axis=1)]

    @F.arrow_udf(OVERLAP_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        index = _index(texts, phrases.numbers, max(width, near) + 1)
        doc_of = lambda at: np.searchsorted(index.begins, at, "right") - 1

        def items(rows: np.ndarray, at: np.ndarray) -> pa.ListArray:
            named = phrases.named[rows]
            pairs = np.unique(np.stack([doc_of(at[named]), phrases.items[rows[named]]]), axis=1)
            return _lists(pairs[0], pa.array(pairs[1], pa.int64()), len(texts))

        rows, at = _exact(index, phrases)
        change = np.zeros(len(index.words) + 1, np.int32)
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.lengths[rows], -1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        docs = doc_of(starts)
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - index.begins[docs], pa.int32()), pa.array(stops - index.begins[docs], pa.int32())], names=["start", "stop"]
        )
        return pa.StructArray.from_arrays(
            [pa.array(index.counts, pa.int32()), _lists(docs, spans, len(texts)), items(rows, at), items(*_near(index, phrases, longest, near))],
            names=["n_words", "hits", "items", "near_items"],
        )

    return search


def words_hit(hits: Column) -> Column:
    """Number of words that lie in any of the ranges (start, stop)."""
    begin = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    return F.aggregate(
        F.array_sort(hits), begin,
        lambda done, hit: F.struct(
            F.greatest(done["upto"], hit["stop"]).alias("upto"),
            (done["n"] + F.greatest(F.lit(0), hit["stop"] - F.greatest(done["upto"], hit["start"]))).alias("n"),
        ),
        lambda done: done["n"],
    )


def with_overlap(
    docs: DataFrame, items: DataFrame, name: str = "overlap", phrase_words: int = PHRASE_WORDS, near_words: int = NEAR_WORDS,
    phrases_per_block: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """``docs`` with a column of what its ``text`` shares with the test items (item_id, text).

    The column holds the number of words, the ranges of words (start, stop)
    inside any phrase of any item, the items with such phrases, and the items
    with a loosely matched phrase.  A phrase is ``phrase_words`` words in a row
    of one item, or all words of a shorter one.  NULL and empty texts have no
    words; items without words match nothing; an item without an id marks words
    but is not listed.  An existing column called ``name`` is replaced.
    """
    found = [_searcher(block, near_words)(F.col("text").cast("binary")) for block in _phrase_blocks(items, phrase_words, phrases_per_block)]
    if not found:
        none = Phrases({}, np.zeros((0, phrase_words), np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
        found = [_searcher(none, near_words)(F.col("text").cast("binary"))]
    if len(found) == 1:
        return docs.withColumn(name, found[0])
    parts = {f"_{name}_{i}": c for i, c in enumerate(found)}
    together = lambda field: F.flatten(F.array(*(F.col(p)[field] for p in parts)))
    whole = F.struct(
        F.col(next(iter(parts)))["n_words"].alias("n_words"), together("hits").alias("hits"),
        F.array_distinct(together("items")).alias("items"), F.array_distinct(together("near_items")).alias("near_items"),
    )
    return docs.withColumns(parts).withColumn(name, whole).drop(*parts)


def is_contaminated(overlap: Column) -> Column:
    """Whether at least a twentieth of the words, and one at least, lies in phrases of test items."""
    n = words_hit(overlap["hits"])
    return (n > 0) & (20 * n >= overlap["n_words"])


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat test items; all columns stay as they are.

    NULL and empty texts repeat nothing and stay, and equal rows stay or go together.
    """
    marked = with_overlap(docs.select(F.struct("*").alias("row"), "text"), items, "overlap")
    return marked.filter(~is_contaminated(F.col("overlap"))).select("row.*")


def overlap_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, the words hit, the items found with a digest of their ids, and the verdict."""
    found = F.col("overlap")
    ids = F.array_sort(F.transform(found["items"], lambda i: i.cast("string")))
    return with_overlap(docs.select("doc_id", "text"), items).select(
        "doc_id",
        found["n_words"].cast("bigint").alias("n_words"),
        words_hit(found["hits"]).cast("bigint").alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
        F.size(found["near_items"]).cast("bigint").alias("n_near_items"),
    )
