"""The activity log that business changes leave, beside what users post themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import json_money, try_long
from ledgerlake.operators.intake import invoice_refusal
from ledgerlake.operators.workflow import accepted_expense_decisions, activity_log_build, approval_decisions, expense_intake
from ledgerlake.sources.requests import requests_for

# Action and entity type of each kind of payment event.
PAYMENT_ENTRIES = {
    "PAYMENT": ("CREATE_PAYMENT", "PAYMENT"),
    "AMENDMENT": ("UPDATE_PAYMENT", "PAYMENT"),
    "REVERSAL": ("DELETE_PAYMENT", "PAYMENT"),
    "CREDIT_PAYMENT": ("PAYMENT_RECORDED", "INVOICE"),
}


def _entry(rows: DataFrame, action: Column, module: str, entity_type: Column, entity_id: Column, *details: str) -> DataFrame:
    return rows.select(
        "seq", action.alias("action"), F.lit(module).alias("module"), entity_type.cast("string").alias("entity_type"),
        entity_id.cast("string").alias("entity_id"), F.to_json(F.struct(*details)).alias("details"),
    )


def change_activity_log(
    requests: DataFrame, arrivals: DataFrame, payment_events: DataFrame, invoices: DataFrame, quotations: DataFrame, expenses: DataFrame
) -> DataFrame:
    """One row per accepted change of invoices, payments, expenses and approvals, and per posted activity.

    ``payment_events`` comes from :func:`ledgerlake.operators.receivables_log.replay_payments`, and ``arrivals``
    are all requests behind both, which tell who asked for a change and when.  ``details`` is a JSON object with
    the values that changed.
    """
    none = F.lit(None)
    created = requests_for(requests, "POST", "/api/invoices").where(invoice_refusal().isNull()).select("seq", json_money("body", "total_amount").alias("total_amount"))
    # The first request for an invoice deletes it; later ones find nothing.
    deleting = requests_for(requests, "DELETE", "/api/invoices/:id").withColumn("id", try_long(F.col("target_id"))).join(invoices.select("id"), "id")
    deleted = deleting.groupBy("id").agg(F.min("seq").alias("seq"))
    spent = expense_intake(requests).where("accepted")
    decided = accepted_expense_decisions(requests, expenses)
    approvals = approval_decisions(requests, invoices, quotations, expenses).where("accepted")

    paid = payment_events.where(F.col("accepted") & F.col("kind").isin(*PAYMENT_ENTRIES))
    action, entity = (F.coalesce(*(F.when(F.col("kind") == k, F.lit(v[i])) for k, v in PAYMENT_ENTRIES.items())) for i in range(2))
    subject = F.when(entity == "INVOICE", F.col("invoice_id")).otherwise(F.col("payment_id"))
    payments = _entry(paid, action, "CREDIT_CONTROL", entity, subject, "invoice_id", "amount_before", "amount", "paid_after", "balance_after")
    changes = [
        _entry(created, F.lit("CREATE_INVOICE"), "INVOICE", none, none, "total_amount"),
        _entry(deleted, F.lit("DELETE_INVOICE"), "INVOICE", none, none, "id"),
        payments,
        _entry(spent, F.lit("CREATE_EXPENSE"), "EXPENSE", F.lit("EXPENSE"), F.col("seq"), "total_amount", "allocations"),
        _entry(decided, F.when(F.col("approval_status") == "APPROVED", F.lit("APPROVE_EXPENSE")).otherwise(F.lit("REJECT_EXPENSE")),
               "EXPENSE", F.lit("EXPENSE"), F.col("expense_id"), "new_allocs"),
        _entry(approvals, F.concat(F.lit("DECISION_"), F.col("status_after")), "APPROVAL", F.col("entity_type"), F.col("entity_id"), "status_after"),
    ]
    rows = reduce(DataFrame.unionByName, changes)
    callers = arrivals.select("seq", "user_id", F.col("received_at").alias("created_at")).dropDuplicates(["seq"])
    posted = activity_log_build(requests).withColumns({"entity_type": none.cast("string"), "entity_id": none.cast("string")})
    columns = ["seq", "user_id", "action", "module", "entity_type", "entity_id", "details", "created_at"]
    return rows.join(callers, "seq").select(*columns).unionByName(posted.select(*columns))
