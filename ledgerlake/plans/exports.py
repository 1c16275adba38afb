"""Export jobs over a snapshot folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.columns import DEFAULT_AS_OF
from ledgerlake.operators import documents
from ledgerlake.session import checkpoint_dir, checkpointed
from ledgerlake.sources.tables import Tables


def invoice_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write all invoice headers to a new CSV folder below the shared checkpoint folder, and return what it holds."""
    invoices = Tables(spark, root).invoices
    folder = f"{checkpoint_dir(spark).rstrip('/')}/invoice-export-{uuid.uuid4().hex}"
    documents.export_invoices_csv(invoices, folder)
    return documents.invoice_export_rows(documents.read_invoice_csv(spark, folder, invoices.drop("items").schema))


INVOICE_CSV_EXPORT_SQL = """
SELECT id, invoice_number, client_id, client_name, division, total_amount, balance_amount, status, notes, created_at
FROM invoices
"""


def boq_number_backfill(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write all BOQs with their missing numbers filled in below the shared checkpoint folder, and return the new numbers."""
    boqs = Tables(spark, root).boqs
    issued = checkpointed(documents.issue_boq_numbers(boqs, as_of))
    documents.with_boq_numbers(boqs, issued).write.parquet(f"{checkpoint_dir(spark).rstrip('/')}/boqs-{uuid.uuid4().hex}")
    return issued


BOQ_NUMBER_BACKFILL_SQL = r"""
WITH s AS (SELECT CAST(regexp_extract(boq_number, '^BOQ-([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS y,
                  MAX(CAST(regexp_extract(boq_number, '^BOQ-([0-9]+)-([0-9]+)$', 2) AS BIGINT)) AS top
           FROM boqs WHERE regexp_matches(boq_number, '^BOQ-[0-9]+-[0-9]+$') GROUP BY 1),
m AS (SELECT id, created_at, COALESCE(YEAR(created_at), 2026) AS y FROM boqs WHERE COALESCE(boq_number, '') = ''),
n AS (SELECT id, m.y, COALESCE(s.top, 0) + ROW_NUMBER() OVER (PARTITION BY m.y ORDER BY created_at NULLS LAST, id) AS n
      FROM m LEFT JOIN s ON s.y = m.y)
SELECT id, 'BOQ-' || y || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END AS boq_number
FROM n
"""
