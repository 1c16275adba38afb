"""Next tables from changes of records, and how the steps of a replay are kept."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.operators.record_changes import next_table
from ledgerlake.session import written

CHANGES = "seq BIGINT, table_name STRING, id BIGINT, change STRING, patch MAP<STRING, STRING>, received_at TIMESTAMP_NTZ"


def test_readers_of_a_kept_step_load_only_their_table_and_columns(spark):
    rows = written(spark.createDataFrame([(1, "boqs", "a"), (2, "leads", "b")], "id BIGINT, table_name STRING, body STRING"), by="table_name")
    assert rows.columns == ["id", "table_name", "body"]
    mine = rows.where("table_name = 'leads'").select("id")
    assert [tuple(r) for r in mine.collect()] == [(2,)]
    plan = mine._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(table_name" in plan and "ReadSchema: struct<id:bigint>" in plan


def test_next_table_keeps_the_last_value_of_each_column_and_list_entry(spark):
    stored = spark.createDataFrame(
        [(1, "New", Decimal("5.00"), [(7, "old"), (8, "kept")], None), (2, "New", None, [], None), (3, "New", None, None, None)],
        "id BIGINT, status STRING, amount DECIMAL(15,2), notes ARRAY<STRUCT<id: BIGINT, text: STRING>>, updated_at TIMESTAMP_NTZ",
    )
    at = lambda minute: dt.datetime(2026, 10, 1, 0, minute)
    changes = spark.createDataFrame([
        (11, "leads", 1, "updated", {"status": "Won", "notes+": '{"id": 7, "text": "first"}'}, at(1)),
        (12, "leads", 1, "updated", {"status": None, "notes+": '{"id": 7, "text": "second"}'}, at(2)),
        (13, "leads", 2, "deleted", {}, at(3)),
        (14, "leads", 14, "created", {"status": "New", "amount": "2.50", "notes": '[{"id": 1, "text": "x"}]'}, at(4)),
        (15, "boqs", 3, "updated", {"status": "Other"}, at(5)),
    ], CHANGES)
    got = {r["id"]: (r["status"], r["amount"], r["notes"] and [tuple(n) for n in r["notes"]], r["updated_at"]) for r in next_table("leads", stored, changes).collect()}
    assert got == {
        1: (None, Decimal("5.00"), [(8, "kept"), (7, "second")], at(2)),
        3: ("New", None, None, None),
        14: ("New", Decimal("2.50"), [(1, "x")], at(4)),
    }
