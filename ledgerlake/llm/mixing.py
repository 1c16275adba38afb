"""Mixing of sources to target shares by Poisson replication.

Each source gets a rate: how often a document of it has to occur on average for
the source to make up its target share of all characters.  Every document is
then repeated a random number of times, Poisson-distributed with that mean.  The
number follows from a hash of the document alone, so a recomputed partition
yields the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed

# Without given targets, a source's share grows with its size to this power.
FLATTENING = 0.7
# Rates above this are drawn as a sum of several numbers with smaller means.
LARGEST_MEAN = 16.0
# Up to so many sources, the table of rates is sent to every task.
MOST_SENT_SOURCES = 100_000
_CHANCES = 80
# Very frequent copies are drawn in rows of so many numbers each, so that no row has to hold all copies of a document.
_DRAWS_PER_ROW = 1_000


def _cumulative(mean: Column) -> Column:
    """P(count <= k) for k from 0 to ``_CHANCES``, beyond which nothing is left in double precision."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_CHANCES)), start,
        lambda done, k: F.struct(
            (done["p"] * mean / k).alias("p"), F.concat(done["upto"], F.array(F.element_at(done["upto"], -1) + done["p"] * mean / k)).alias("upto")
        ),
        lambda done: done["upto"],
    )


def source_rates(docs: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """(source, rate) with the mean number of times a document of the source has to occur.

    ``targets`` gives each source's share of all characters; sources that it
    leaves out get none.  Without it, shares are the sources' sizes to the power
    ``FLATTENING``.  The total size stays as it is.  Sources without any text keep
    rate 1.  NULL is a source of its own, in ``targets`` as None.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if targets is None:
        wanted = sizes.withColumn("wanted", F.pow("size", F.lit(FLATTENING)))
    else:
        share = F.lit(0.0)
        for source, weight in targets.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(share)
        wanted = sizes.withColumn("wanted", share)
    wanted = checkpointed(wanted)
    size, total = wanted.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("wanted")))).first()
    rate = F.when(F.col("size") > 0, F.col("wanted") / F.lit(total or 1.0) * F.lit(size) / F.col("size")).otherwise(1.0)
    return wanted.select("source", rate.alias("rate"))


def mix(docs: DataFrame, targets: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with every document repeated to bring its source to its target share, in random order.

    All columns are returned unchanged, whatever their names; a document may
    occur several times or not at all.  Rows that are equal in doc_id and text
    occur equally often.
    """
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    rates = checkpointed(
        source_rates(docs, targets).select("source", draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("upto"))
    )
    if rates.count() <= MOST_SENT_SOURCES:
        rates = F.broadcast(rates)
    chance = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(seed), i, "row.doc_id", "row.text"), 11) / F.lit(float(1 << 53))
    count = F.aggregate(
        F.sequence(F.col("first"), F.least("draws", F.col("first") + (_DRAWS_PER_ROW - 1))), F.lit(0),
        lambda n, i: n + F.aggregate(F.array(chance(i)), F.lit(0), lambda _, u: F.size(F.filter("upto", lambda p: p <= u))),
    )
    # The input row travels as one value, so its columns cannot meet those added here.
    repeated = (
        docs.select(F.struct("*").alias("row"))
        .join(rates, F.col("row.source").eqNullSafe(F.col("source")))
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("draws"), F.lit(_DRAWS_PER_ROW))))
        .withColumn("count", count)
        .filter("count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    )
    place = F.xxhash64(F.lit(seed), F.lit("place"), "first", "copy", "row.doc_id", "row.text")
    shuffled = repeated.select("row", place.alias("place"))
    return shuffled.repartition("place").sortWithinPartitions("place").select("row.*")
