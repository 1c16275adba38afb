"""Table maintenance: the write semantics of the snapshot tables as DataFrame steps.

Each function returns the next version of a table; writing it to a new
folder and publishing it is the caller's step.  All work is joins and
per-key aggregations, so no table passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.folds import range_buckets
from ledgerlake.functions.ranking import add_position


def append_records(table: DataFrame, rows: DataFrame, order: str, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append ``rows`` with ids continuing after the table's highest id, in ``order``.

    Columns missing from ``rows`` take ``defaults`` (else NULL); the new ids
    are gapless and follow ``order`` (for example the request ``seq``).
    """
    defaults = defaults or {}
    staged = range_buckets(rows, order, "_ab")
    ranked = add_position(staged, [F.col(order).asc()], [F.col("_ab")], "_n").drop("_ab")
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = ranked.crossJoin(F.broadcast(top)).withColumn("id", (F.col("_top") + F.col("_n")).cast("bigint"))
    cols = []
    for field in table.schema.fields:
        if field.name in numbered.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        if field.name in defaults and field.name in numbered.columns:
            value = F.coalesce(F.col(field.name), defaults[field.name])
        cols.append(value.cast(field.dataType).alias(field.name))
    return table.unionByName(numbered.select(*cols))


def _pick(rows: DataFrame, key: Sequence[str], order: str, last: bool) -> DataFrame:
    """One row per key: the one with the highest (or lowest) ``order``."""
    packed = F.struct(*[F.col(c) for c in rows.columns])
    pick = F.max_by(packed, F.col(order)) if last else F.min_by(packed, F.col(order))
    return rows.groupBy(*key).agg(pick.alias("_r")).select("_r.*")


def upsert_by_key(table: DataFrame, rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Insert rows, or overwrite the stored row with the same key; the last write wins."""
    latest = _pick(rows, key, order, last=True).select(*table.columns)
    return table.join(latest.select(*key), list(key), "left_anti").select(*table.columns).unionByName(latest)


def insert_missing(table: DataFrame, rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Insert only rows whose key is absent from the table; among repeats the first write wins."""
    first = _pick(rows, key, order, last=False).select(*table.columns)
    return table.unionByName(first.join(table.select(*key), list(key), "left_anti"))


def replace_children(children: DataFrame, parent_key: str, touched: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace all child rows of the touched parents; an empty replacement clears them."""
    parents = touched.select(F.col(parent_key)).distinct()
    kept = children.join(parents, parent_key, "left_anti").select(*children.columns)
    return kept.unionByName(new_rows.select(*children.columns))
