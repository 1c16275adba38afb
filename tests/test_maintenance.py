"""Table maintenance steps on small invented tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.maintenance import append_records, insert_missing, replace_children, upsert_by_key

SCHEMA = "id bigint, code string, status string"


def test_append_continues_ids_in_order(spark):
    table = spark.createDataFrame([(1, "a", "x"), (7, "b", "y")], SCHEMA)
    rows = spark.createDataFrame([(30, "d"), (10, "c")], "seq bigint, code string")
    out = append_records(table, rows, "seq", {"status": F.lit("Active")})
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "a", "x"), (7, "b", "y"), (8, "c", "Active"), (9, "d", "Active")]


def test_upsert_last_write_wins_and_insert_missing_first_write_wins(spark):
    table = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    rows = spark.createDataFrame([(1, "a", "p", 1), (1, "a", "q", 2), (2, "b", "r", 3), (2, "b", "s", 4)], SCHEMA + ", seq bigint")
    up = sorted(tuple(r) for r in upsert_by_key(table, rows, ["id"], "seq").collect())
    assert up == [(1, "a", "q"), (2, "b", "s")]
    ins = sorted(tuple(r) for r in insert_missing(table, rows, ["id"], "seq").collect())
    assert ins == [(1, "a", "x"), (2, "b", "r")]


def test_replace_children_clears_touched_parents(spark):
    children = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "id bigint, parent bigint")
    touched = spark.createDataFrame([(10,), (11,)], "parent bigint")
    new = spark.createDataFrame([(4, 10)], "id bigint, parent bigint")
    got = sorted(tuple(r) for r in replace_children(children, "parent", touched, new).collect())
    assert got == [(4, 10)]
