"""Workflow jobs driven by the API request log, with SQL statements where one states the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import workflow as ops
from ledgerlake.sources.tables import Tables


def approval_queue(spark: SparkSession, root: str, status: str = "PENDING", division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.approval_queue(erp.invoices, erp.quotations, erp.internal_expenses, status, division)


APPROVAL_QUEUE_SQL = """
WITH q AS (
  SELECT 'INVOICE' AS type, id, invoice_number AS number, total_amount, division AS division_id, created_at FROM invoices
  WHERE COALESCE(is_deleted, false) = false AND (upper(trim(approval_status)) = 'PENDING' OR approval_status IS NULL)
  UNION ALL
  SELECT 'QUOTATION', id, qtn_number, total_amount, division, created_at FROM quotations
  WHERE upper(trim(status)) IN ('PENDING', 'PENDING_APPROVAL')
  UNION ALL
  SELECT 'EXPENSE', id, category, total_amount, 'ALL', created_at FROM internal_expenses
  WHERE COALESCE(is_deleted, false) = false AND upper(trim(approval_status)) IN ('PENDING', 'PENDING_APPROVAL'))
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, type ASC, id ASC) AS BIGINT) AS position FROM q
"""


def invoice_request_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.invoice_request_lines(Tables(spark, root).api_requests)


def quotation_line_items(spark: SparkSession, root: str) -> DataFrame:
    return ops.quotation_line_items(Tables(spark, root).quotations)


def activity_log_build(spark: SparkSession, root: str) -> DataFrame:
    return ops.activity_log_build(Tables(spark, root).api_requests)


def activity_feed(spark: SparkSession, root: str, **params) -> DataFrame:
    return ops.activity_feed(ops.activity_log_build(Tables(spark, root).api_requests), **params)


def credit_limit_decisions(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.credit_limit_decisions(erp.api_requests, erp.client_accounts)


def project_patches(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.project_patches(erp.api_requests, erp.projects)


def cascade_deletes(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.cascade_deletes(erp.api_requests, erp.invoices, erp.payments, erp.leads, erp.projects, erp.boqs)


def boq_status_changes(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.boq_status_changes(erp.api_requests, erp.boqs)


def lead_follow_up_posting(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.lead_follow_up_posting(erp.api_requests, erp.leads)


def lead_stage_changes(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.lead_stage_changes(erp.api_requests, erp.leads)


def lead_conversion(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.lead_conversion(erp.api_requests, erp.leads, erp.client_accounts)


def expense_intake(spark: SparkSession, root: str) -> DataFrame:
    return ops.expense_intake(Tables(spark, root).api_requests)


def expense_reallocation(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.expense_reallocation(erp.api_requests, erp.internal_expenses)


def expense_decisions(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.expense_decisions(erp.api_requests, erp.internal_expenses)


def approval_decisions(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.approval_decisions(erp.api_requests, erp.invoices, erp.quotations, erp.internal_expenses)


def invoice_intake(spark: SparkSession, root: str) -> DataFrame:
    from ledgerlake.operators import intake

    erp = Tables(spark, root)
    return intake.invoice_intake(erp.api_requests, erp.invoices, erp.client_accounts, erp.erp_users)


def quotation_intake(spark: SparkSession, root: str) -> DataFrame:
    from ledgerlake.operators import intake

    erp = Tables(spark, root)
    return intake.quotation_intake(erp.api_requests, erp.quotations, erp.invoices, erp.client_accounts, erp.erp_users)


def notification_feed(spark: SparkSession, root: str) -> DataFrame:
    from ledgerlake.operators import derived, identity, intake, payments

    erp = Tables(spark, root)
    return derived.notification_feed(
        intake.invoice_intake(erp.api_requests, erp.invoices, erp.client_accounts, erp.erp_users),
        payments.payment_posting(erp.api_requests, erp.invoices),
        ops.credit_limit_decisions(erp.api_requests, erp.client_accounts),
        erp.invoices,
        identity.match_client_accounts(erp.client_accounts, erp.erp_users),
    )


def audit_trail_build(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F

    from ledgerlake.functions.columns import json_text, try_long
    from ledgerlake.operators import derived, intake
    from ledgerlake.sources.requests import requests_for

    erp = Tables(spark, root)
    raw = requests_for(erp.api_requests, "PATCH", "/api/invoices/:id/status").select(
        "seq", try_long(F.col("target_id")).alias("invoice_id"), json_text("body", "status").alias("status")
    ).join(erp.invoices.select(F.col("id").alias("invoice_id")), "invoice_id").where(
        F.col("status").isNotNull() & (F.col("status") != "")
    )
    return derived.audit_trail_build(
        ops.approval_decisions(erp.api_requests, erp.invoices, erp.quotations, erp.internal_expenses),
        erp.invoices,
        raw,
        intake.invoice_intake(erp.api_requests, erp.invoices, erp.client_accounts, erp.erp_users),
    )


def party_purge(spark: SparkSession, root: str) -> DataFrame:
    """Erase the soft-deleted users and client accounts; returns what changed per column."""
    from ledgerlake.operators import derived

    erp = Tables(spark, root)
    names = ["invoices", "projects", "quotations", "boqs", "leads", "client_accounts", "proposals", "erp_users"]
    tables = {n: getattr(erp, n) for n in names}
    _, summary = derived.purge_parties(tables, derived.soft_deleted(erp.erp_users), derived.soft_deleted(erp.client_accounts))
    return summary
