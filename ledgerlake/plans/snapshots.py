"""The next state of all business tables, and the history of how they got there."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.receivables_log import both_legs, payment_ledger
from ledgerlake.operators.record_changes import final_records, next_table, record_history as with_values
from ledgerlake.operators.write_log import CHANGED_TABLES, apply_log
from ledgerlake.session import checkpoint_dir, written
from ledgerlake.sources.snapshots import latest_snapshot, publish_snapshot
from ledgerlake.sources.tables import Tables


@dataclass(frozen=True)
class Advance:
    """What one run changed: the rows that differ afterwards, and each single change with its values."""

    records: DataFrame
    history: DataFrame


def _whole_log(erp: Tables) -> DataFrame:
    return erp.api_requests.unionByName(erp.payment_corrections, allowMissingColumns=True)


def next_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole write log to all business tables, publish them, and return every row that changed.

    The new tables lie in a new folder below the shared checkpoint folder.
    """
    return _advance_from_start(spark, root).records


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a business record by the write log, with its values before and after and how long they held.

    It is read from the history table that is published together with the next tables.
    """
    return _advance_from_start(spark, root).history


def _advance_from_start(spark: SparkSession, root: str) -> Advance:
    erp = Tables(spark, root)
    store = f"{checkpoint_dir(spark).rstrip('/')}/business-{uuid.uuid4().hex}"
    return advance_tables(_whole_log(erp), {name: getattr(erp, name) for name in CHANGED_TABLES}, erp.erp_users, store)


def advance_tables(log: DataFrame, tables: dict[str, DataFrame], users: DataFrame, store: str) -> Advance:
    """Bring the business tables in ``store`` up to date with ``log``.

    ``tables`` are where the first run starts.  Later runs start from the last
    published snapshot and apply only requests that arrived after it, so a run
    that was stopped is simply repeated.  Beside the tables, a snapshot holds
    the history, ledger, audit and activity rows and the refused requests of its run.
    """
    spark = log.sparkSession
    last = latest_snapshot(spark, store)
    if last:
        tables = {name: last.table(name) for name in CHANGED_TABLES}
        log = log.where(F.col("seq") > last.upto)
    applied = apply_log(log, tables, users)
    arrivals = applied.requests.select("seq", "received_at", "user_id", "method", "route").dropDuplicates(["seq"])
    valued = written(with_values(applied.changes, tables).join(arrivals, "seq"), by="table_name")
    records, history = written(final_records(valued)), _dated(valued)
    upto = log.agg(F.max("seq")).first()[0]
    if upto is None:
        return Advance(records, history)
    changed = F.struct("old.status", "old.approval_status") != F.struct("new.status", "new.approval_status")
    results = {name: next_table(name, tables[name], valued) for name in CHANGED_TABLES} | {
        "history": history,
        "ledger": payment_ledger(applied.payment_events).unionByName(_expense_ledger(valued)),
        "audit": valued.where((F.col("change") == "updated") & changed).select("seq", "user_id", "table_name", "id", F.to_json("old").alias("old_value"), F.to_json("new").alias("new_value"), "received_at"),
        "activity": valued.select("seq", "user_id", F.concat_ws(" ", "method", "route").alias("action"), "table_name", "id", "change", "received_at"),
        "refused_requests": applied.refusals.join(arrivals, "seq"),
    }
    done = publish_snapshot(spark, store, results, upto)
    return Advance(records, done.table("history"))


def _dated(valued: DataFrame) -> DataFrame:
    following = Window.partitionBy("table_name", "id").orderBy("seq")
    shown = [F.col(f"{when}.{slot}").alias(f"{when}_{slot}") for slot in ("status", "approval_status", "amount") for when in ("old", "new")]
    return valued.select("seq", "table_name", "id", "change", *shown, F.col("received_at").alias("valid_from"), F.lead("received_at").over(following).alias("valid_to"))


def _expense_ledger(valued: DataFrame) -> DataFrame:
    """Ledger rows of expenses that the approval route newly approved."""
    before = F.upper(F.trim(F.coalesce("old.approval_status", F.lit(""))))
    posts = (F.col("table_name") == "internal_expenses") & (F.col("route") == "/api/approvals/process") & (F.col("new.approval_status") == "APPROVED") & (before != "APPROVED")
    return both_legs(valued.where(posts & (F.col("new.amount") > 0)).select(
        "seq", F.col("id").cast("string").alias("reference_id"), F.lit(None).cast("bigint").alias("client_id"), F.col("received_at").alias("created_at"),
        F.lit("EXPENSE").alias("posted"), F.col("new.amount").alias("value"),
    ))
