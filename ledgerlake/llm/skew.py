"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is joined by broadcast if it holds at least one row in this many, so there are never more such keys.
SHARES = 1000

SCREEN_BITS = 1 << 24
_WORD_BITS = 64


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], rows_in_group: str) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per key and the number of ``rows`` that have it.

    Keys with a thousandth of all rows or more, at most a thousand, are sent
    to the tasks that hold the rows.  Only the rest is shuffled by key, and no
    key of it is large.  Both inputs are read twice; hand over stored ones.
    """
    total = groups.agg(F.sum(rows_in_group)).first()[0] or 0
    frequent = F.col(rows_in_group) * SHARES >= total
    hot = F.broadcast(groups.filter(frequent))
    return rows.join(hot, keys).unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(groups.filter(~frequent), keys))


def bitmap(keys: DataFrame, key: str) -> DataFrame:
    """The bigint keys, modulo ``SCREEN_BITS``, as set bits of one table (word, bits) of at most ``SCREEN_BITS`` / 64 rows."""
    cell = F.pmod(F.col(key), F.lit(SCREEN_BITS))
    bit = F.expr(f"shiftleft(1L, cast(cell % {_WORD_BITS} as int))")
    return keys.select(cell.alias("cell")).groupBy(F.expr(f"cell div {_WORD_BITS}").alias("word")).agg(F.bit_or(bit).alias("bits"))


def with_screen(rows: DataFrame, key: str, marked: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: false only if ``key`` is certainly not among the keys of the :func:`bitmap`."""
    cell = f"pmod({key}, {SCREEN_BITS}L)"
    known = F.broadcast(marked.select(F.col("word").alias(f"{name}_word"), F.col("bits").alias(f"{name}_bits")))
    found = F.coalesce(F.expr(f"getbit({name}_bits, cast({cell} % {_WORD_BITS} as int)) = 1"), F.lit(False))
    return rows.join(known, F.expr(f"{cell} div {_WORD_BITS}") == F.col(f"{name}_word"), "left").withColumn(name, found).drop(f"{name}_word", f"{name}_bits")
