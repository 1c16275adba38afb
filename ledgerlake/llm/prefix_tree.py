"""The tree of shared conversation beginnings.

Conversations that start with the same turns share the nodes of a prefix
tree, so their common part needs to be stored, or run through a model, once.

Every beginning has a digest.  Most beginnings belong to one conversation
only, and those need no grouping.  A count-min sketch finds them: two counters
per digest, shared with other digests by chance, never count too little.  If
one of them stays at one, the beginning is certainly unique, and so are all
longer ones; that tail of the conversation becomes nodes where it is.  Only
beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.skew import SCREEN_BITS, bitmap, join_counted, with_screen
from ledgerlake.session import checkpointed

_NODE = ["depth", "one", "two"]
_NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and beginning, the empty one included.

    Columns: conv_id, depth, the digest (one, two), ``chars`` of the last turn and the number of ``turns``.
    A digest is the XOR of hashes of all turns with their places, which a running window gives without joining texts.
    """
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.select("conv_id"))).filter("conv_id is not null").distinct()
    said = turns.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = said.withColumn("depth", F.row_number().over(in_order).cast("bigint"))
    hashed = placed.select("conv_id", "depth", F.xxhash64("depth", "role", "text").alias("h1"), F.xxhash64("text", "role", "depth").alias("h2"), F.length("text").cast("bigint").alias("chars"))
    zero = F.lit(0).cast("bigint")
    rows = hashed.unionByName(ids.select("conv_id", *(zero.alias(c) for c in ("depth", "h1", "h2", "chars"))))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "conv_id", "depth", F.bit_xor("h1").over(upto).alias("one"), F.bit_xor("h2").over(upto).alias("two"), "chars",
        F.max("depth").over(Window.partitionBy("conv_id")).alias("turns"),
    )


def _crowded(rows: DataFrame, digest: str) -> DataFrame:
    """One row of the sketch: the counters that were raised more than once, as a bitmap."""
    cell = F.pmod(F.col(digest), F.lit(SCREEN_BITS))
    return bitmap(rows.groupBy(cell.alias("cell")).count().filter("count > 1"), "cell")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where in it every conversation ends.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may name further ones (conv_id) that have no turns.  The
    turns of a conversation are ordered by ``turn``, NULL first, and equal
    ones by role and text; repeated rows are turns of their own.  A NULL role
    or text counts as empty.  Rows without a conv_id are left out.

    A node is named by its smallest member and its depth; its last turn is
    turn number ``depth`` of that conversation.  Columns of the nodes:
    conv_id, depth, parent_conv_id (the parent's smallest member), n_convs
    (members), n_children, n_leaves (childless nodes below it, or itself) and
    saved_tokens (characters below it and in it that members need not repeat).
    The second result has one row (conv_id, node_conv_id, depth, shared) per
    conversation; ``shared`` is false where no other can end at that node.
    """
    rows = checkpointed(_beginnings(turns, conversations))
    screened = with_screen(with_screen(rows, "one", _crowded(rows, "one"), "first"), "two", _crowded(rows, "two"), "second")
    # A beginning is proven unique once any shorter one is; the empty one is common to all.
    deeper = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    unique = F.max((F.col("depth") > 0) & ~(F.col("first") & F.col("second"))).over(deeper)
    rows = checkpointed(screened.select(*rows.columns, unique.alias("unique")))
    stem = rows.filter("not unique").drop("unique")

    groups = stem.groupBy(*_NODE).agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("depth") == F.col("turns")).alias("n_ends"))
    known = checkpointed(join_counted(stem, checkpointed(groups), _NODE, "n_convs"))

    # Each node is represented by its smallest member, and counts for all shorter beginnings of that member.
    along = Window.partitionBy("conv_id").orderBy("depth")
    below = along.rowsBetween(0, Window.unboundedFollowing)
    own = F.col("conv_id") == F.col("first")
    tail = F.lead("depth").over(along).isNull() & (F.col("depth") < F.col("turns"))
    shares = known.select("*", own.alias("own"), tail.alias("has_tail"), F.lag("first").over(along).alias("above")).select(
        *_NODE, "conv_id", "own", "above", "n_convs",
        (F.coalesce(F.lead("own").over(along), F.lit(False)) | F.col("has_tail")).cast("bigint").alias("child"),
        F.sum(((F.col("own") & (F.col("n_convs") == F.col("n_ends"))) | F.col("has_tail")).cast("bigint")).over(below).alias("leaves"),
        F.sum(F.when(F.col("own"), (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).over(below).alias("saved"),
    )
    shared_nodes = shares.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max(F.when(F.col("own"), F.col("above"))).alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )

    def lone(tails: DataFrame, parent: str) -> DataFrame:
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        more = (F.col("depth") < F.col("turns")).cast("bigint")
        return tails.select("conv_id", "depth", F.col(parent).alias("parent_conv_id"), one.alias("n_convs"), more.alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"))

    # The first turn of a tail hangs from the last shared node; the rest hangs from the tail itself.
    tail_heads = known.select("*", tail.alias("has_tail")).filter("has_tail").withColumn("depth", F.col("depth") + 1)
    inner = rows.withColumn("inner", F.lag("unique").over(along)).filter("inner")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = shared_nodes.select(*columns).unionByName(lone(tail_heads, "first")).unionByName(lone(inner, "conv_id"))

    last = F.col("depth") == F.col("turns")
    ends = known.filter(last).select("conv_id", F.col("first").alias("node_conv_id"), "depth", (F.col("n_ends") > 1).alias("shared"))
    return nodes, ends.unionByName(rows.filter(F.col("unique") & last).select("conv_id", F.col("conv_id").alias("node_conv_id"), "depth", F.lit(False).alias("shared")))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node_conv_id, depth, ends_sha256): for every node where conversations end, the SHA-256 of their ids.

    The ids are written in rising order with commas between them.  Each hash is fed id by id, so memory does not
    grow with the number of conversations that end at one node.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *here, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if here == node:
                    sha.update(b",%d" % conv_id)
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = here, hashlib.sha256(b"%d" % conv_id)
            yield _digests(done)
        if node:
            yield _digests([(*node, sha.hexdigest())])

    common = ends.filter("shared").select("node_conv_id", "depth", "conv_id")
    ordered = common.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "conv_id")
    joined = ordered.mapInArrow(digest, "node_conv_id bigint, depth bigint, ends_sha256 string")
    return joined.unionByName(ends.filter("not shared").select("node_conv_id", "depth", F.sha2(F.col("conv_id").cast("string"), 256).alias("ends_sha256")))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["node_conv_id", "depth", "ends_sha256"])


def prefix_tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_tree`, each with the digest of the conversations that end there."""
    nodes, ends = prefix_tree(turns, conversations)
    digests = end_digests(ends).withColumnRenamed("node_conv_id", "conv_id")
    return nodes.join(digests, ["conv_id", "depth"], "left").fillna(_NO_MEMBERS, ["ends_sha256"])
