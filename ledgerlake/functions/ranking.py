"""Positions (1-based ranks) over a whole table without a one-partition window.

``row_number().over(Window.orderBy(...))`` without a partition moves every
row into one task.  Here rows are first cut into ordered buckets (a day of
the leading sort column, or a range of ids where it is NULL); each bucket is
ranked on its own and shifted by the number of rows in earlier buckets.  The
bucket table has one row per bucket, so the offsets are cheap, and adaptive
execution broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKET = 1 << 17


def order_buckets(
    lead: str | Column,
    descending: bool,
    nulls_first: bool,
    tie: str | Column | None = None,
    tie_descending: bool = True,
) -> list[Column]:
    """Ascending bucket keys that agree with sorting on ``lead`` first.

    ``lead`` is a date or timestamp; rows with the same day share a bucket.
    Where ``lead`` is NULL the remaining order is by ``tie`` alone (if
    given), so those rows are bucketed by ranges of ``tie``.
    """
    lead = F.col(lead) if isinstance(lead, str) else lead
    day = F.unix_date(F.to_date(lead))
    null_rank = F.when(lead.isNull(), F.lit(0 if nulls_first else 2)).otherwise(F.lit(1))
    day_key = -day if descending else day
    if tie is None:
        null_key = F.lit(0)
    else:
        tie = F.col(tie) if isinstance(tie, str) else tie
        block = F.floor(tie / F.lit(ID_BUCKET)).cast("bigint")
        null_key = -block if tie_descending else block
    inner = F.when(lead.isNull(), null_key).otherwise(day_key.cast("bigint"))
    return [null_rank.alias("_pb0"), inner.alias("_pb1")]


def add_position(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    name: str = "position",
    partition: Sequence[str] = (),
) -> DataFrame:
    """Append ``name`` = 1-based rank of each row under ``order``.

    ``buckets`` must be non-NULL columns whose ascending order agrees with
    ``order``; ``partition`` restarts the numbering per group.
    """
    part = list(partition)
    bucket_cols = []
    staged = df
    for i, b in enumerate(buckets):
        cname = f"_pbk{i}"
        staged = staged.withColumn(cname, b)
        bucket_cols.append(cname)
    counts = staged.groupBy(*part, *bucket_cols).agg(F.count(F.lit(1)).alias("_pcount"))
    earlier = Window.partitionBy(*part).orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *part, *bucket_cols, F.coalesce(F.sum("_pcount").over(earlier), F.lit(0)).alias("_poffset")
    )
    within = Window.partitionBy(*part, *bucket_cols).orderBy(*order)
    ranked = staged.withColumn("_prow", F.row_number().over(within))
    keys = [ranked[c].eqNullSafe(offsets[c]) for c in part] + [ranked[c] == offsets[c] for c in bucket_cols]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    joined = ranked.join(offsets, cond, "inner")
    out_cols = [ranked[c] for c in df.columns]
    return joined.select(*out_cols, (offsets["_poffset"] + ranked["_prow"]).cast("bigint").alias(name))


def newest_first(df: DataFrame, ts: str = "created_at", key: str = "id", name: str = "position") -> DataFrame:
    """Position by ``ts`` descending with NULLs first, then ``key`` descending."""
    order = [F.col(ts).desc_nulls_first(), F.col(key).desc()]
    return add_position(df, order, order_buckets(ts, True, True, key, True), name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` with their position.

    Plans as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition (TakeOrderedAndProject), never a full sort.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def id_buckets(key: str | Column, descending: bool = False) -> list[Column]:
    """Ascending bucket keys that agree with sorting on an integer ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    block = F.coalesce(F.floor(key / F.lit(ID_BUCKET)).cast("bigint"), F.lit(0))
    return [(-block if descending else block).alias("_pb0")]
