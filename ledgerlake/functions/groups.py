"""Groups of records that are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed


def links_by_key(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Links (a, b) from every row to the smallest node with the same key, so a common key costs no pairs."""
    keyed = rows.where(F.col(key).isNotNull()).select(F.col(node).alias("a"), F.col(key).alias("key"))
    return keyed.join(keyed.groupBy("key").agg(F.min("a").alias("b")), "key").where("a <> b").select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where root is the smallest node it is connected with.

    Nodes may be of any type that can be ordered.  Each round first hangs a
    node's larger neighbours on its smallest one, then its smaller neighbours,
    which halves long chains; it ends when every group is a star.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _fingerprint(edges)
    while now != before:
        ends = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
        both = edges.select(F.inline(ends))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(lowest, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(rest.union(lowest.select("u", "m")).distinct())
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
