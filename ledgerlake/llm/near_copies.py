"""Near copies by SimHash fingerprints.

Every text gets a 64-bit fingerprint in which similar texts differ in few
bits.  Fingerprints at most two bits apart are linked, and linked
fingerprints form groups.

Candidate pairs come from blocks: the fingerprint is cut into four blocks of
16 bits, and two fingerprints that differ in two bits still agree in at least
two blocks.  Joining on each of the six pairs of blocks therefore finds every
close pair, and the bit distance is checked on the candidates.

Many different fingerprints may share a pair of blocks, for instance those of
a text that was copied with small changes very often.  Such a bucket is not
paired off.  Its members are listed under every value one bit away from them:
two fingerprints are at most two bits apart exactly if they have such a value
in common, and at most 65 fingerprints share one.  The links found are the
same, and their number grows in proportion to the bucket.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.session import checkpointed

MAX_BITS_APART = 2
HASH_SEED = 42
# Larger buckets are linked through shared neighbours instead of pairs.
LARGEST_PAIRED_BUCKET = 64

_BLOCKS = [0xFFFF << (16 * i) for i in range(4)]
_BLOCK_PAIRS = [a | b for a, b in combinations(_BLOCKS, 2)]
_ROWS_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Fingerprint of one UTF-8 text, as a signed 64-bit integer.

    Only ASCII letters are lower-cased, and words end at ASCII white space.
    A text of fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _ROWS_AT_ONCE):
        n = min(_ROWS_AT_ONCE, total - start)
        hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for _, s in zip(range(n), shingles)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a bigint."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())

    return hashed(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``fp`` wherever two are close."""
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(_BLOCK_PAIRS)))
    blocks = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.pair", "k.bits")
    sizes = (
        blocks.groupBy("pair", "bits")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_or("fp").bitwiseXOR(F.bit_and("fp")).alias("varying"))
        .filter("n > 1")
    )
    shared = checkpointed(blocks.join(sizes, ["pair", "bits"]))

    paired = shared.filter(F.col("n") <= LARGEST_PAIRED_BUCKET).select("pair", "bits", "fp")
    left, right = paired.withColumnRenamed("fp", "a"), paired.withColumnRenamed("fp", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, ["pair", "bits"]).filter((F.col("a") < F.col("b")) & (apart <= MAX_BITS_APART)).select("a", "b")

    # Members of one bucket differ only in the bits that vary within it.
    crowded = shared.filter(F.col("n") > LARGEST_PAIRED_BUCKET).groupBy("fp").agg(F.bit_or("varying").alias("varying"))
    bits = F.array(F.lit(0).cast("bigint"), *(F.lit(_signed(1 << i)).cast("bigint") for i in range(64)))
    flips = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("varying")) == bit)
    near = (
        crowded.select("fp", F.explode(flips).alias("bit"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("bit")).alias("centre"))
        .agg(F.collect_list("fp").alias("fps"))
        .filter(F.size("fps") > 1)
        .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
        .filter("a < b")
    )
    return pairs.union(near).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); root is the smallest node that can be reached.

    Each pass ties the neighbours of a node to its smallest neighbour, first
    the larger ones and then the smaller ones, until every group is a star and
    nothing moves any more.  A pass shuffles the links twice.
    """
    neighbours = Window.partitionBy("u")
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    moving = not edges.isEmpty()
    while moving:
        both = edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")
        lowest = both.withColumn("m", F.least("u", F.min("v").over(neighbours))).filter("v > u")
        large = lowest.select(F.col("v").alias("u"), F.col("m").alias("v"), (F.col("m") < F.col("u")).alias("moved"))
        # Repeated links meet in one task here, so they are dropped without another shuffle.
        small = large.withColumn("m", F.min("v").over(neighbours)).groupBy("u", "v", "m").agg(F.max("moved").alias("moved"))
        stays = F.col("v") == F.col("m")
        edges = checkpointed(small.select(F.when(stays, F.col("u")).otherwise(F.col("v")).alias("a"), F.col("m").alias("b"), (F.col("moved") | ~stays).alias("moved")))
        moving = not edges.filter("moved").isEmpty()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b"), F.col("b")).distinct())


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, fp, root) of every document; documents with the same root belong together."""
    rows = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), shingle_words).alias("fp")))
    groups = connected_groups(close_links(rows.select("fp").distinct()))
    return rows.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_copy_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The near-copy group of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    (doc_id, fingerprint, component_id) per input row: the fingerprint as 16
    hexadecimal digits, and the smallest doc_id of the group.  Empty and NULL
    texts share fingerprint 0 and are linked like any others.  A group whose
    rows all lack a doc_id has a NULL component_id; repeated rows are kept.
    """
    grouped = _grouped(docs, shingle_words)
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row left of each near-copy group: the smallest doc_id, rows without one last.

    All columns are returned unchanged.  Of rows that are equal in doc_id and
    text, one stays.
    """
    key = lambda doc_id, text_key: F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), text_key.alias("text_key")).alias("key")
    chosen = _grouped(docs, shingle_words).groupBy("root").agg(F.min(key(F.col("doc_id"), F.col("text_key"))).alias("key")).select("key")
    rows = docs.select(F.struct("*").alias("row"), key(F.col("doc_id"), F.xxhash64("text")))
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
