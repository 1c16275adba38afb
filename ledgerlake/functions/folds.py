"""Ordered folds: applying requests one after another to the state of one key.

A payment that is refused leaves the balance untouched, so whether a later
payment fits depends on every earlier decision: the outcome is a fold, not a
running sum.  Requests are hash-partitioned by key and sorted by arrival
within each partition; a pandas function then walks each partition's Arrow
batches in order, carrying one key's state at a time.  Memory holds one
batch and one state, never a whole group, so a key with millions of
requests streams through like any other.

Prefix sums over a key (for example a client's running balance) use
:func:`running_sum`, which needs no fold and splits hot keys into buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEQ_BUCKETS = 1024


def ordered_fold(
    df: DataFrame,
    key: str,
    order: str,
    init: Callable[[dict[str, Any]], Any],
    step: Callable[[Any, dict[str, Any]], tuple[Any, dict[str, Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Fold ``step`` over each key's rows in ``order``; one output row per input row.

    ``init(row)`` builds a key's state from its first row (snapshot columns
    travel on every row); ``step(state, row)`` returns the new state and the
    output record.  Rows with a NULL key must be filtered out beforehand.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]
    staged = df.repartition(key).sortWithinPartitions(key, order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state = None
        for pdf in batches:
            records = []
            cols = list(pdf.columns)
            for values in pdf.itertuples(index=False, name=None):
                row = {c: (None if _missing(v) else v) for c, v in zip(cols, values)}
                k = row[key]
                if k != current:
                    current, state = k, init(row)
                state, rec = step(state, row)
                records.append(rec)
            if records:
                yield pd.DataFrame.from_records(records, columns=names)

    return staged.mapInPandas(run, out_schema)


def exact_fold(
    df: DataFrame,
    key: str,
    order: str,
    init: Callable[[dict[str, Any]], Any],
    step: Callable[[Any, dict[str, Any]], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Like :func:`ordered_fold`, but ``step`` changes the state in place and returns the output record only.

    Values arrive as Arrow holds them: large ids stay exact beside NULLs, which pandas would turn into floats.
    """
    out_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(out_schema)
        current = state = None
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                if row[key] != current:
                    current, state = row[key], init(row)
                records.append(step(state, row))
            yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return df.repartition(key).sortWithinPartitions(key, order).mapInArrow(run, out_schema)


def _missing(v: Any) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def running_sum(
    df: DataFrame,
    partition: list[str],
    order: str,
    value: str,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Append ``name`` = Σ ``value`` over earlier rows (and this one) of the same partition.

    Rows are cut into equal ranges of ``order`` (see :func:`range_buckets`);
    each bucket is summed on its own and shifted by the totals of earlier
    buckets, so a partition holding a third of all rows still spreads over
    many tasks.  ``order`` must be unique within a partition.
    """
    staged = range_buckets(df, order, "_rs_b")
    totals = staged.groupBy(*partition, "_rs_b").agg(F.sum(value).alias("_rs_t"))
    earlier = Window.partitionBy(*partition).orderBy("_rs_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_rs_{c}") for c in partition],
        F.col("_rs_b").alias("_rs_ob"),
        F.sum("_rs_t").over(earlier).alias("_rs_off"),
    )
    upto = 0 if inclusive else -1
    within = Window.partitionBy(*partition, "_rs_b").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    ranked = staged.withColumn("_rs_in", F.sum(value).over(within))
    cond = F.col("_rs_b") == F.col("_rs_ob")
    for c in partition:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_rs_{c}"))
    joined = ranked.join(offsets, cond, "left")
    total = F.coalesce(F.col("_rs_off"), F.lit(0)) + F.coalesce(F.col("_rs_in"), F.lit(0))
    out = joined.withColumn(name, total)
    return out.drop("_rs_b", "_rs_ob", "_rs_off", "_rs_in", *[f"_rs_{c}" for c in partition])


def last_by(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """The values of ``cols`` from each key's row with the highest ``order``.

    A partial aggregation (``max_by`` over a struct) keeps one row per key
    per task before the shuffle, so repeated keys cost nothing extra.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_last"), F.max(order).alias(f"last_{order}")).select(
        key, f"last_{order}", *[F.col(f"_last.{c}").alias(c) for c in cols]
    )


def range_buckets(df: DataFrame, order: str, name: str, buckets: int = SEQ_BUCKETS) -> DataFrame:
    """Append ``name``: which of ``buckets`` equal ranges of ``order`` a row falls in.

    The range comes from a one-row min/max aggregate joined back (broadcast),
    so bucket order always agrees with ``order`` whatever its values.
    """
    bounds = df.agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    span = (F.col("_hi") - F.col("_lo")).cast("decimal(38,0)") + F.lit(1)
    pos = (F.col(order) - F.col("_lo")).cast("decimal(38,0)") * F.lit(buckets) / span
    return df.crossJoin(F.broadcast(bounds)).withColumn(name, F.floor(pos).cast("bigint")).drop("_lo", "_hi")
