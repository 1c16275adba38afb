"""Streaming jobs equal their batch twins, also when the log arrives as several files."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans import requests, streams
from ledgerlake.sources.schemas import table_schema
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs


def _split_log(spark, root: str) -> str:
    """Copy the request log into three files by seq range, so the stream sees three batches."""
    folder = tempfile.mkdtemp(prefix="ledgerlake-log-")
    log = read_table(spark, root, "api_requests")
    bounds = log.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // 3 + 1
    for i in range(3):
        part = log.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i}", name), os.path.join(folder, f"log-{i}.parquet"))
    return folder


def test_activity_stream_equals_batch(spark, small):
    base = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    folder = _split_log(spark, small)
    got = jobs.run_activity_stream(spark, os.path.join(folder, "*.parquet"), os.path.join(base, "sink"), os.path.join(base, "ckpt"))
    want = requests.activity_log_build(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _streamed_states(result) -> dict:
    return {r["invoice_id"]: (r["accepted"], r["rejected"], r["amount_paid"] if r["accepted"] else None) for r in result.collect()}


def test_log_in_a_folder_without_payments(spark, small):
    """A log laid out as a folder is streamed too, and no payments give an empty state."""
    root = tempfile.mkdtemp(prefix="ledgerlake-log-")
    log = read_table(spark, small, "api_requests")
    log.where("route <> '/api/payments'").write.parquet(f"{root}/api_requests.parquet")
    read_table(spark, small, "invoices").write.parquet(f"{root}/invoices.parquet")
    assert streams.stream_invoice_balances(spark, root).count() == 0
    assert streams.stream_activity_log(spark, root).count() == requests.activity_log_build(spark, small).count() > 0


def _backlog(spark, route: str, days_and_bodies: list[tuple[int, str]]) -> str:
    """A log made up for the test: one request per file, the newest request in the oldest file."""
    folder = tempfile.mkdtemp(prefix="ledgerlake-log-")
    for n, (day, body) in enumerate(days_and_bodies):
        row = {"request_id": f"r{day}", "seq": day, "received_at": dt.datetime(2026, 10, day), "user_id": 1, "method": "POST", "route": route, "body": body}
        schema = table_schema("api_requests")
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).coalesce(1).write.parquet(f"{folder}/written-{n}")
        (name,) = (name for name in os.listdir(f"{folder}/written-{n}") if name.endswith(".parquet"))
        shutil.copy(f"{folder}/written-{n}/{name}", f"{folder}/log-{n}.parquet")
        os.utime(f"{folder}/log-{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    return f"{folder}/log-*.parquet"


def test_waiting_payments_are_applied_together_in_order(spark):
    log = _backlog(spark, "/api/payments", [(3, '{"invoice_id": 7, "amount": 70}'), (2, '{"invoice_id": 7, "amount": 60}'), (1, '{"invoice_id": 7, "amount": 30}')])
    schema = table_schema("invoices")
    invoice = {"id": 7, "invoice_number": "INV-7", "total_amount": Decimal(100), "amount_paid": Decimal(0), "balance_amount": Decimal(100), "status": "UNPAID"}
    invoices = spark.createDataFrame([tuple(invoice.get(c) for c in schema.names)], schema)
    base = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    states = jobs.run_invoice_balance_stream(spark, log, invoices, f"{base}/out", f"{base}/ckpt")
    assert [tuple(r) for r in states.collect()] == [(7, Decimal(90), Decimal(10), "PARTIAL", 2, 1)]
    assert jobs.published(spark, f"{base}/out", "payments").select("batch").distinct().count() == 1


def test_waiting_activities_are_kept_whatever_the_order_of_files(spark):
    log = _backlog(spark, "/api/activities", [(day, '{"action": "VIEW", "module": "Leads"}') for day in (30, 20, 1)])
    base = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    rows = jobs.run_activity_stream(spark, log, f"{base}/sink", f"{base}/ckpt", "7 days")
    assert sorted(r["seq"] for r in rows.collect()) == [1, 20, 30]
