"""Near copies by word shingles, found with MinHash and tensored banding.

A text stands for the set of its word pairs.  Two texts are linked if their
sets share at least 80 % of their union, and linked texts form groups.

Candidates come from MinHash tables.  A table key needs six equal minimum
hashes, and many tables are needed to miss nothing.  Instead of computing six
new hashes for each of 91 tables, 14 half keys of three hashes are computed
and every pair of half keys serves as one table: 42 hashes instead of 546.
Two texts at exactly 80 % share two half keys or more in all but 7 of 10,000
cases, at 85 % in all but 1 of 16,000, and a group usually hangs together by more than one link.

Half keys that only one set has cannot link anything, so pairs are formed
only of the others; most texts then send nothing further.  Every link is
confirmed on the whole sets.

A text that was copied with many small changes gives thousands of sets that
share table keys although most pairs stay below 80 %.  Their whole sets are
not brought together.  Each set has a row of parity bits, one for every value
of a hash modulo 512, and two sets differ in at least as many shingles as
their rows differ in bits.  Pairs that differ in too many bits are surely not
linked and end inside the join that finds them.  The others leave it once,
however many table keys they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.near_copies import connected_groups
from ledgerlake.llm.skew import bitmap, join_counted, with_screen
from ledgerlake.session import checkpointed

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 2
HALF_KEYS = 14
HASHES_PER_HALF = 3
# In larger buckets, members are compared with a few of them at a time instead of all with all.
LARGEST_PAIRED_BUCKET = 16
FIRST_CENTRES = 16
PARITY_BITS = 512

_FACTORS = np.random.default_rng(42).integers(0, 1 << 63, HALF_KEYS * HASHES_PER_HALF, np.uint64) * np.uint64(2) + np.uint64(1)
_ROWS_AT_ONCE = 1 << 12


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Only ASCII letters are lower-cased, and words end at ASCII white space.
    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
        total = len(shingles)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    return np.unique(np.fromiter(map(xxh64_intdigest, shingles), np.uint64, total))


def half_keys(hashes: np.ndarray) -> list[int]:
    """The half keys of one set; each is a hash of its place and of three minimum hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _ROWS_AT_ONCE):
        np.minimum(least, (hashes[start : start + _ROWS_AT_ONCE, None] * _FACTORS).min(0), out=least)
    return [_signed(xxh64_intdigest(three.tobytes(), place)) for place, three in enumerate(least.reshape(HALF_KEYS, HASHES_PER_HALF))]


def parities(hashes: np.ndarray) -> list[int]:
    """For each value of a hash modulo ``PARITY_BITS``, whether an odd number of the set's hashes has it; 64 to an integer."""
    odd = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, halves) of every document; documents with equal sets have the same node."""

    @F.arrow_udf("n_shingles bigint, node bigint, halves array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            hashes = shingle_set(text.as_py(), shingle_words)
            some = len(hashes) > 0
            found.append((len(hashes), _signed(xxh64_intdigest(hashes.tobytes())) if some else None, half_keys(hashes) if some else None))
        sizes, nodes, halves = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(halves, pa.list_(pa.int64()))], ["n_shingles", "node", "halves"]
        )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch(F.col("text").cast("binary")).alias("s")).select("doc_id", "text_key", "s.*")


def _crowded(rows: DataFrame, key: str, *more: Column) -> DataFrame:
    """``rows`` whose ``key`` occurs again, with the number ``in_bucket`` of rows that have it and ``more`` aggregates of them."""
    counts = checkpointed(rows.groupBy(key).agg(F.count(F.lit(1)).alias("in_bucket"), *more).filter("in_bucket > 1"))
    return join_counted(rows, counts, [key], "in_bucket")


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, node, in_bucket, lowest): the sets that share both halves of a table key, and the lowest node among them."""
    halves = checkpointed(sets.select("node", F.explode("halves").alias("half")))
    shared = _crowded(halves, "half").groupBy("node").agg(F.collect_set("half").alias("halves")).filter(F.size("halves") > 1)
    first = shared.select("node", "halves", F.explode("halves").alias("one"))
    both = first.select("node", "one", F.explode(F.filter("halves", lambda h: h > F.col("one"))).alias("other"))
    keys = checkpointed(both.select("node", F.xxhash64(F.array("one", "other")).alias("bucket")))
    return _crowded(keys, "bucket", F.min("node").alias("lowest"))


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, halves, hashes, parities) for the rows (node, text_key, halves) of ``wanted``; texts that are surely not wanted are not shuffled."""

    @F.arrow_udf("hashes array<bigint>, parities array<bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), shingle_words) for t in texts]
        columns = [s.view(np.int64) for s in sets], map(parities, sets)
        return pa.StructArray.from_arrays([pa.array(c, pa.list_(pa.int64())) for c in columns], ["hashes", "parities"])

    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    likely = with_screen(texts, "text_key", bitmap(wanted, "text_key"), "likely").filter("likely").drop("likely")
    once = likely.dropDuplicates(["text_key"]).join(wanted, "text_key")
    return once.select("node", "halves", hashed(F.col("text").cast("binary")).alias("s")).select("node", "halves", "s.*")


def _screens(hashes: DataFrame) -> DataFrame:
    """(node, halves, size, parity_0, ...) of every set, in plain columns without NULLs, which keeps the comparison of two sets short."""
    plain = [F.coalesce(F.col("parities")[i], F.lit(0).cast("bigint")).alias(f"parity_{i}") for i in range(PARITY_BITS // 64)]
    return hashes.select("node", "halves", F.coalesce(F.size("hashes"), F.lit(0)).alias("size"), *plain)


def _may_be_similar() -> Column:
    """False only if a set and its centre surely differ in too many shingles."""
    differing = [F.bit_count(F.col(f"parity_{i}").bitwiseXOR(F.col(f"centre_parity_{i}"))) for i in range(PARITY_BITS // 64)]
    most = (100 - SIMILAR_PERCENT) * (F.col("size") + F.col("centre_size"))
    return ((100 + SIMILAR_PERCENT) * sum(differing[1:], differing[0]) <= most) & ((100 + SIMILAR_PERCENT) * F.abs(F.col("size") - F.col("centre_size")) <= most)


def _first_shared() -> Column:
    """The first of the buckets that a set and its centre have in common."""
    return F.xxhash64(F.slice(F.sort_array(F.array_intersect("halves", "centre_halves")), 1, 2))


def _close_pairs(members: DataFrame) -> DataFrame:
    """The pairs (a, b), each once, of one ``chosen`` member of a bucket and another that may be linked and are in different groups.

    Similar sets share many buckets.  Only the first of these returns the pair.
    """
    centres = members.filter("chosen").toDF(*(f"centre_{c}" for c in members.columns))
    apart = (F.col("root") != F.col("centre_root")) & (~F.col("chosen") | (F.col("node") < F.col("centre_node")))
    same_bucket = F.col("bucket") == F.col("centre_bucket")
    pairs = members.join(centres, same_bucket & apart & _may_be_similar() & (_first_shared() == F.col("bucket")))
    return pairs.select(F.col("node").alias("a"), F.col("centre_node").alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left, right = sets.select(F.col("node").alias("a"), F.col("hashes").alias("in_a")), sets.select(F.col("node").alias("b"), F.col("hashes").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= SIMILAR_PERCENT * union).select("a", "b")


def similar_sets(docs: DataFrame, sets: DataFrame, shingle_words: int) -> DataFrame:
    """Rows (node, root) for every set that is linked with another; root is the same for all sets of a group.

    First, every member of a bucket is compared with the lowest one, which
    brings most copies of one text into one group.  Then small buckets are
    compared pair by pair.  In a larger one, all members are compared with
    about 16 of them, then with 4096, and so on.  A member that was compared with
    all is done, and members that are already in one group need no comparison.
    A bucket is finished once its remaining members are in one group.  No link
    is left out.
    """
    members = checkpointed(_buckets(sets))
    hashes = checkpointed(_full_sets(docs, members.select("node").distinct().join(sets.select("node", "text_key", "halves"), "node"), shingle_words))
    links = _confirmed(members.filter("node <> lowest").select(F.col("lowest").alias("a"), F.col("node").alias("b")).distinct(), hashes)
    groups = connected_groups(links)
    members = _in_mixed_buckets(members.drop("lowest"), groups)
    centres = FIRST_CENTRES
    while not members.isEmpty():
        # Nodes are hashes, so a low remainder picks members at random, and the same ones in every bucket.
        chosen = (F.col("in_bucket") <= LARGEST_PAIRED_BUCKET) | (F.pmod("node", F.lit(1 << 30)) * F.col("in_bucket") < centres << 30)
        pairs = _close_pairs(members.withColumn("chosen", chosen).join(_screens(hashes), "node"))
        found = checkpointed(_confirmed(pairs, hashes))
        if not found.isEmpty():
            groups = connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(found))
        members = _in_mixed_buckets(members.filter(~chosen).drop("root"), groups)
        centres *= 256
    return groups


def _in_mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members``, with their root, of buckets that are not yet within one group."""
    bucket = Window.partitionBy("bucket")
    rooted = _with_root(members, groups).withColumns({"low": F.min("root").over(bucket), "high": F.max("root").over(bucket)})
    return checkpointed(rooted.filter("low < high").drop("low", "high"))


def _with_root(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the root of their group; a node without links is its own."""
    return nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))


def shingle_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near copies that every document belongs to.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    (doc_id, n_shingles, component_id, kept) per input row: the size of the
    document's set, the smallest doc_id of its group, and whether it is that
    document.  Texts that are NULL, empty or blank have no shingles and are
    linked with nothing, not even with each other.  Repeated rows stay and are
    in one group.  Rows without a doc_id take part in groups but are never
    kept; a group made of them alone has a NULL component_id.
    """
    rows = checkpointed(_sketched(docs, shingle_words))
    sets = checkpointed(
        rows.filter("node is not null")
        .groupBy("node")
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("halves").alias("halves"))
    )
    groups = similar_sets(docs, sets, shingle_words)
    rooted = checkpointed(_with_root(rows.drop("halves", "text_key"), groups))
    smallest = checkpointed(rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("in_group")))
    grouped = join_counted(rooted, smallest, ["root"], "in_group").select("doc_id", "n_shingles", "component_id")
    alone = rooted.filter("root is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
