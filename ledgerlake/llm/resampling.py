"""Importance resampling towards a target collection.

Texts are described by how often their runs of one to three words fall into
hashed buckets.  A bucket gains weight if it is more frequent in the target
texts than in the corpus; a document's weight is the sum over its runs.
Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement in proportion to their importance.

The word runs are made by Arrow kernels on whole columns of texts: lower-case,
split, flatten, and encode words as dictionary indices.  A run of two words is
a pair of neighbouring indices, and a run of three is such a pair with the
next index.  Pairs are dictionary-encoded again, so a checksum is computed
once for each distinct run, from those of its parts, and looked up by index
for all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

# ASCII characters that part words; digits, letters and all non-ASCII characters belong to them.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Texts are worked on in slices of this many characters, or one at a time if longer.
_CHARACTERS_AT_ONCE = 1 << 20
# The highest scores are cut into this many ranges, which are ranked one by one.
_RANGES = 200


def _appended(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What CRC-32 ``sums`` contribute to the sum of a text continued by so many bytes.

    The sum of a joined text is this value XOR the sum of the second part.
    The step is linear in the bits of the first sum, so four table look-ups by
    its bytes give it.
    """
    out = _CONTINUED[np.minimum(lengths, _TABLE_LENGTHS), 0, sums & 255]
    for place in range(1, 4):
        out ^= _CONTINUED[np.minimum(lengths, _TABLE_LENGTHS), place, sums >> 8 * place & 255]
    for i in np.flatnonzero(lengths > _TABLE_LENGTHS):
        gap = bytes(int(lengths[i]))
        out[i] = crc32(gap, int(sums[i])) ^ crc32(gap)
    return out


_TABLE_LENGTHS = 40
_CONTINUED = np.array(
    [[[crc32(bytes(n), byte << 8 * place) ^ crc32(bytes(n)) for byte in range(256)] for place in range(4)] for n in range(_TABLE_LENGTHS + 1)], np.int64
)


def _word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and for each word the number of its text."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")), _GAPS)
    words, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    return words.filter(real), owners.filter(real).to_numpy()


def _encoded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each value among the distinct ones, and the distinct values."""
    found = pc.dictionary_encode(pa.array(values))
    return found.indices.to_numpy().astype(np.int64), found.dictionary.to_numpy()


def word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the bucket of every run, and the number of its text in rising order."""
    words, owners = _word_lists(texts)
    encoded = words.dictionary_encode()
    word = encoded.indices.to_numpy().astype(np.int64)
    distinct = encoded.dictionary.cast(pa.large_binary())
    sizes = pc.binary_length(distinct).to_numpy() + 1
    sums = np.fromiter(map(crc32, distinct.to_pylist()), np.int64, len(distinct))
    after_space = _appended(np.full(len(sums), crc32(b" ")), sizes - 1) ^ sums
    run, places, starts = word, np.arange(len(word)), owners
    for length in range(1, LONGEST_RUN + 1):
        yield (sums % BUCKETS)[run], starts
        if length == LONGEST_RUN:
            return
        # Runs and the words after them; a pair counts only if it lies in one text.
        follows = places + length < len(word)
        follows[follows] = owners[places[follows]] == owners[places[follows] + length]
        places, run = places[follows], run[follows]
        starts = owners[places]
        run, pairs = _encoded(run * len(distinct) + word[places + length])
        heads, lasts = np.divmod(pairs, max(len(distinct), 1))
        sums = _appended(sums[heads], sizes[lasts]) ^ after_space[lasts]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts of bounded size; each is a copy, as lower-casing a slice of an array gives wrong text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _CHARACTERS_AT_ONCE, "right")))
        yield texts.take(pa.array(np.arange(start, stop)))
        start = stop


def bucket_counts(texts: DataFrame) -> DataFrame:
    """(bucket, n): how many word runs of column ``text`` fall into each bucket; empty buckets are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                for buckets, _ in word_runs(part):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        some = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> DataFrame:
    """(bucket, gain) for all buckets: 1000 times the log-ratio of the smoothed shares, rounded down."""
    s, t = (bucket_counts(x).withColumnRenamed("n", name) for x, name in ((corpus, "s"), (target, "t")))
    both = corpus.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket").join(s, "bucket", "left").join(t, "bucket", "left").fillna(0, ["s", "t"])
    totals = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = (F.col("t") + 1.0) * (F.col("all_s") + BUCKETS) / ((F.col("s") + 1.0) * (F.col("all_t") + BUCKETS))
    return both.crossJoin(F.broadcast(totals)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document, for the gain of each bucket."""

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for part in _slices(texts):
            sums = np.zeros((3, len(part)), np.int64)
            for length, (buckets, owners) in enumerate(word_runs(part), 1):
                if len(owners):
                    begins = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
                    runs = np.diff(np.r_[begins, len(owners)])
                    sums[0, owners[begins]] += runs if length == 1 else 0
                    sums[1, owners[begins]] += runs
                    sums[2, owners[begins]] += np.add.reduceat(gains[buckets], begins)
            parts.append(sums)
        return pa.StructArray.from_arrays([pa.array(x) for x in np.hstack(parts or [np.zeros((3, 0), np.int64)])], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def _ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """``scored`` with the ``rank`` of the ``drawn`` highest scores of eligible rows, ties to the smaller doc_id.

    Rows are counted by ranges of the score; only ranges that hold drawn rows are sorted, each on its own.
    """
    unranked = F.lit(None).cast("bigint")
    able = scored.filter("eligible")
    if not drawn:
        return scored.withColumn("rank", unranked)
    # The ranges reach a fifth below the drawn rows, as the cuts are approximate; the counts are exact.
    share = min(1.0, 1.2 * drawn / able.count())
    cuts = able.agg(F.percentile_approx("score", [1 - share * i / _RANGES for i in range(1, _RANGES + 1)], 100 * _RANGES)).first()[0]
    limits = F.array(*(F.lit(c) for c in sorted(set(cuts), reverse=True)))
    part = F.size(F.filter(limits, lambda c: F.col("score") < c))
    counts = dict(able.groupBy(part).count().collect())
    before, offsets = 0, {}
    for number in sorted(counts):
        if before < drawn:
            offsets[number] = before
        before += counts[number]
    placed = scored.withColumn("part", F.when(F.col("eligible"), part))
    offset = F.element_at(F.create_map(*(F.lit(x).cast("bigint") for pair in offsets.items() for x in pair)), F.col("part").cast("bigint"))
    order = Window.partitionBy("part").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    inside = F.coalesce(F.col("part") <= max(offsets), F.lit(False))
    rank = F.row_number().over(order) + offset
    ranked = placed.filter(inside).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(placed.filter(~inside).withColumn("rank", unranked)).drop("part")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``least_words`` words, so that they resemble ``target``.

    Both inputs need ``text``, and ``docs`` a ``doc_id``; other columns are
    ignored.  Returns one row (doc_id, n_features, weight, score, rank) per
    input row; rank is 1 for the highest score and NULL for documents not
    drawn.  NULL and empty texts have no features and weight 0.  An empty
    target still gives every document a weight.  The noise depends on the
    seed and the doc_id only, so repeated rows get equal scores and
    neighbouring ranks; rows without a doc_id all use the noise of an empty one.
    """
    gains = np.zeros(BUCKETS, np.int64)
    for bucket, gain in bucket_gains(docs, target).collect():
        gains[bucket] = gain
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((hashed.cast("bigint") + 0.5) / 4294967296.0)))
    scored = checkpointed(weighed(docs, gains).withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= least_words))
    drawn = percent * scored.filter("eligible").count() // 100
    return _ranked(scored, drawn).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))
