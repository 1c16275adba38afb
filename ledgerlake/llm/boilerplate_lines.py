"""Removal of lines that recur across many sites.

A line that stands on many sites is boilerplate, however often a single site
repeats it.  The number of sites of each line is estimated with HyperLogLog
sketches, which merge on the way to the aggregate; only lines whose estimate
lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed

MOST_SITES = 5
# Sketches hold 2^8 registers, for a standard error of 6.5 %; four of these lie within the margin.
SKETCH_BITS = 8
MARGIN = 0.26
_SPACE = " \t\n\x0b\f\r"


def _line_key(line: Column) -> Column:
    """Lines that differ in outer white space only are the same; empty ones have no key."""
    bare = F.btrim(line, F.lit(_SPACE))
    return F.when(F.length(bare) > 0, F.xxhash64(bare))


def _line_keys(text: Column) -> Column:
    """The distinct keys of a text's lines."""
    return F.array_distinct(F.filter(F.transform(F.split(text, "\n"), _line_key), lambda k: k.isNotNull()))


def widespread_lines(docs: DataFrame, most_sites: int = MOST_SITES) -> DataFrame:
    """Keys of the lines that stand on more than ``most_sites`` different sources."""
    lines = docs.filter(F.col("source").isNotNull()).select("source", F.explode(_line_keys(F.col("text"))).alias("line"))
    # Most lines have one source only, and need no sketch.
    shared = checkpointed(lines.groupBy("line").agg(F.min("source").alias("first"), F.max("source").alias("last")).filter("first <> last").select("line"))
    recurring = lines.join(shared, "line", "left_semi")
    sketches = recurring.groupBy("line").agg(F.hll_sketch_agg("source", F.lit(SKETCH_BITS)).alias("sites"))
    spread = checkpointed(sketches.select("line", F.hll_sketch_estimate("sites").alias("sites")))
    unsure = F.abs(F.col("sites") - most_sites) <= 1 + MARGIN * most_sites
    counted = recurring.join(spread.filter(unsure), "line", "left_semi").groupBy("line").agg(F.count_distinct("source").alias("sites"))
    return checkpointed(spread.filter(~unsure).union(counted).filter(F.col("sites") > most_sites).select("line"))


def without_widespread_lines(docs: DataFrame, most_sites: int = MOST_SITES) -> DataFrame:
    """``docs`` with the widespread lines taken out of ``text``, and their number in ``lines_removed``.

    A document that consists of such lines only is left with an empty text; a
    NULL text stays NULL.  Rows without a source lose lines too, but don't count
    as a site.  Blank lines stay.  An existing ``lines_removed`` is replaced.
    """
    held = docs.select(F.xxhash64("text").alias("text_key"), F.explode(_line_keys(F.col("text"))).alias("line"))
    drops = held.join(widespread_lines(docs, most_sites), "line", "left_semi").groupBy("text_key").agg(F.collect_set("line").alias("drop"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("drop", _line_key(line)), F.lit(False)))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "lines_removed")))
    return (
        docs.select(others.alias("row"), "text", F.xxhash64("text").alias("text_key"))
        .join(drops, "text_key", "left")
        .withColumn("kept", F.when(F.col("drop").isNotNull(), kept))
        .select(
            "row.*",
            F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
            F.when(F.col("drop").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("bigint").alias("lines_removed"),
        )
    )
