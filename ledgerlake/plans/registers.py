"""Register and list jobs over a snapshot folder, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.scope import ADMIN, SUPER_ADMIN, Principal
from ledgerlake.operators import registers as ops
from ledgerlake.sources.tables import Tables


def invoice_register(spark: SparkSession, root: str, principal: Principal = ADMIN, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.invoice_register(erp.invoices, erp.erp_users, principal, division)


INVOICE_REGISTER_SQL = """
SELECT i.id, i.invoice_number, i.client_id, u.name AS client_name, i.division, i.invoice_date, i.due_date,
       i.total_amount, i.amount_paid, i.balance_amount, i.status, i.approval_status, i.created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY i.created_at DESC NULLS FIRST, i.id DESC) AS BIGINT) AS position
FROM invoices i LEFT JOIN erp_users u ON u.id = i.client_id AND u.role = 'CLIENT'
"""


def credit_invoice_register(
    spark: SparkSession, root: str, division: str | None = None, status: str | None = None, search: str | None = None
) -> DataFrame:
    erp = Tables(spark, root)
    return ops.credit_invoice_register(erp.invoices, erp.erp_users, division, status, search)


CREDIT_INVOICE_REGISTER_SQL = """
SELECT i.id, i.invoice_number, u.name AS user_name, i.division, i.status, i.total_amount, i.balance_amount,
       i.due_date, i.created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY i.created_at DESC NULLS FIRST, i.id DESC) AS BIGINT) AS position,
       CAST(COUNT(*) OVER () AS BIGINT) AS total_rows
FROM invoices i LEFT JOIN erp_users u ON u.id = i.client_id
"""


def payment_register(spark: SparkSession, root: str, **filters) -> DataFrame:
    erp = Tables(spark, root)
    return ops.payment_register(erp.payments, erp.invoices, erp.erp_users, erp.client_accounts, **filters)


PAYMENT_REGISTER_SQL = """
SELECT p.id, p.invoice_id, i.invoice_number, i.client_name AS stored_client_name,
       CASE WHEN d.id IS NOT NULL THEN d.name ELSE lu.name END AS user_name,
       p.payment_date, p.amount, p.payment_method, p.created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY p.payment_date DESC NULLS FIRST, p.created_at DESC NULLS FIRST, p.id DESC) AS BIGINT)
           AS position
FROM payments p
LEFT JOIN invoices i ON i.id = p.invoice_id
LEFT JOIN erp_users d ON d.id = i.client_id
LEFT JOIN client_accounts c ON c.id = i.client_id
LEFT JOIN erp_users lu ON lu.id = c.user_id
WHERE p.is_deleted = false
"""


def project_register(spark: SparkSession, root: str, principal: Principal = ADMIN, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.project_register(erp.projects, erp.erp_users, principal, division)


PROJECT_REGISTER_SQL = """
SELECT p.id, p.project_name, p.client_id, u.name AS client_name, p.manager_id, p.division, p.status,
       p.contract_value, p.start_date, p.end_date,
       CAST(COALESCE((SELECT SUM(e.amount) FROM UNNEST(p.expenses) AS t(e)), 0) AS DECIMAL(25,2)) AS expense_total,
       CAST(len(p.jobs) AS INTEGER) AS job_count, p.created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id DESC) AS BIGINT) AS position
FROM projects p LEFT JOIN erp_users u ON u.id = p.client_id AND u.role = 'CLIENT'
"""


def quotation_register(spark: SparkSession, root: str, principal: Principal = ADMIN, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.quotation_register(erp.quotations, erp.erp_users, principal, division)


QUOTATION_REGISTER_SQL = """
SELECT q.id, q.qtn_number, q.client_id, u.name AS user_name, u.company_name, q.division, q.status,
       q.total_amount, q.updated_at,
       CAST(ROW_NUMBER() OVER (ORDER BY q.updated_at DESC NULLS FIRST, q.id DESC) AS BIGINT) AS position
FROM quotations q LEFT JOIN erp_users u ON u.id = q.client_id
"""


def boq_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.boq_totals(Tables(spark, root).boqs)


BOQ_ITEMS_CTE = """
boq_items AS (
  SELECT b.id,
         CASE WHEN json_valid(b.items) AND json_type(CAST(b.items AS JSON)) = 'ARRAY'
              THEN CAST(json_array_length(CAST(b.items AS JSON)) AS INTEGER) ELSE 0 END AS item_count,
         CAST(round(COALESCE((
           SELECT SUM(COALESCE(TRY_CAST(trim(json_extract_string(e, '$.quantity')) AS DECIMAL(20,6)), 0)
                    * COALESCE(TRY_CAST(trim(json_extract_string(e, '$.rate')) AS DECIMAL(20,6)), 0))
           FROM (SELECT unnest(CASE WHEN json_valid(b.items) AND json_type(CAST(b.items AS JSON)) = 'ARRAY'
                                    THEN json_extract(CAST(b.items AS JSON), '$[*]') ELSE [] END) AS e)), 0), 2)
              AS DECIMAL(15,2)) AS subtotal
  FROM boqs b)
"""

BOQ_TOTALS_SQL = f"""
WITH {BOQ_ITEMS_CTE}
SELECT b.id, x.item_count, x.subtotal, x.subtotal AS total, b.total_amount AS stored_total,
       (b.total_amount IS NULL OR b.total_amount <> x.subtotal) AS differs
FROM boqs b JOIN boq_items x ON x.id = b.id
"""


def boq_register(spark: SparkSession, root: str, principal: Principal = ADMIN, sector: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.boq_register(erp.boqs, erp.erp_users, principal, sector)


BOQ_REGISTER_SQL = f"""
WITH {BOQ_ITEMS_CTE}
SELECT b.id, b.boq_number, b.project_name, b.client_id, b.status,
       COALESCE(NULLIF(b.sector, ''), NULLIF(u.sector, ''), NULLIF(u.division, '')) AS sector_effective,
       CASE WHEN b.total_amount IS NULL OR b.total_amount = 0 THEN x.subtotal ELSE b.total_amount END AS total_effective,
       b.created_at AS date_effective,
       CAST(ROW_NUMBER() OVER (ORDER BY b.created_at DESC NULLS FIRST, b.id DESC) AS BIGINT) AS position
FROM boqs b JOIN boq_items x ON x.id = b.id LEFT JOIN erp_users u ON u.id = b.client_id
"""


def proposal_register(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.proposal_register(erp.proposals, erp.client_accounts)


PROPOSAL_REGISTER_SQL = """
SELECT p.id, p.proposal_number, p.client_id, c.name AS client_name, p.project_title, p.proposal_date, p.status,
       p.total_amount,
       CAST(COALESCE((SELECT SUM(x.total) FROM UNNEST(p.items) AS t(x)), 0) AS DECIMAL(25,2)) AS items_total,
       CAST(ROW_NUMBER() OVER (ORDER BY p.proposal_date DESC NULLS FIRST, p.id DESC) AS BIGINT) AS position
FROM proposals p JOIN client_accounts c ON c.id = p.client_id
"""


def lead_register(spark: SparkSession, root: str, principal: Principal = ADMIN, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.lead_register(erp.leads, erp.erp_users, principal, division)


LEAD_REGISTER_SQL = """
SELECT l.id, l.name, l.company, l.email, l.status, l.division, l.assigned_to, u.name AS assignee_name, l.created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY l.created_at DESC NULLS FIRST, l.id DESC) AS BIGINT) AS position
FROM leads l LEFT JOIN erp_users u ON u.id = l.assigned_to
"""


def credit_request_register(spark: SparkSession, root: str, principal: Principal = ADMIN, **filters) -> DataFrame:
    erp = Tables(spark, root)
    return ops.credit_request_register(erp.client_accounts, erp.erp_users, principal, **filters)


CREDIT_REQUEST_REGISTER_SQL = """
WITH r AS (SELECT c.id AS client_id, c.contact_person, c.name AS company_name, c.sector AS division,
                  unnest(c.credit_requests) AS q FROM client_accounts c)
SELECT r.q.id AS id, r.client_id, r.contact_person, r.company_name, r.division, u.name AS requester_name,
       r.q.amount AS amount, r.q.reason AS reason, r.q.approval_status AS approval_status, r.q.created_at AS created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY r.q.created_at DESC NULLS FIRST, r.q.id DESC) AS BIGINT) AS position
FROM r LEFT JOIN erp_users u ON u.id = r.q.requested_by
"""


def user_directory(spark: SparkSession, root: str, principal: Principal = SUPER_ADMIN, **filters) -> DataFrame:
    return ops.user_directory(Tables(spark, root).erp_users, principal, **filters)


USER_DIRECTORY_SQL = """
SELECT id, name, email, role, role_id, division, sector, status, is_deleted, created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS BIGINT) AS position
FROM erp_users
"""


def client_directory(spark: SparkSession, root: str, principal: Principal = SUPER_ADMIN, **params) -> DataFrame:
    return ops.client_directory(Tables(spark, root).client_accounts, principal, **params)


CLIENT_DIRECTORY_SQL = """
WITH r AS (
  SELECT id, name, email, division, sector, client_code, status,
         CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS BIGINT) AS position,
         CAST(COUNT(*) OVER () AS BIGINT) AS total
  FROM client_accounts WHERE is_deleted = false)
SELECT *, CAST(ceil(total / 10.0) AS BIGINT) AS total_pages FROM r WHERE position BETWEEN 1 AND 10
"""


def invoice_detail(spark: SparkSession, root: str, principal: Principal = ADMIN) -> DataFrame:
    erp = Tables(spark, root)
    return ops.invoice_detail(erp.invoices, erp.payments, erp.erp_users, principal)


INVOICE_DETAIL_SQL = """
WITH p AS (
  SELECT invoice_id,
         list({'id': id, 'payment_date': payment_date, 'amount': amount, 'payment_method': payment_method,
               'is_deleted': is_deleted} ORDER BY payment_date DESC NULLS FIRST, id DESC) AS pays
  FROM payments GROUP BY invoice_id)
SELECT i.id, i.invoice_number, u.name AS user_name, i.total_amount, i.balance_amount,
       list_transform(list_sort(i.items), lambda x: {'id': x.id, 'description': x.description, 'quantity': x.quantity,
                                               'unit_price': x.unit_price, 'total': x.total}) AS items,
       COALESCE(p.pays, []) AS payments
FROM invoices i LEFT JOIN p ON p.invoice_id = i.id LEFT JOIN erp_users u ON u.id = i.client_id
"""


def client_profile(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.client_profile(erp.client_accounts, erp.erp_users)


CLIENT_PROFILE_SQL = """
SELECT c.id AS client_id, c.name, c.email, c.division, c.sector, c.client_code, c.credit_limit, c.user_id,
       u.qid, u.cr_number, u.start_date, u.renewal_date, u.contract_type, u.company_name,
       CAST(len(c.licenses) AS INTEGER) AS license_count, CAST(len(c.agreements) AS INTEGER) AS agreement_count
FROM client_accounts c LEFT JOIN erp_users u ON u.id = c.user_id
"""


def proposal_detail(spark: SparkSession, root: str) -> DataFrame:
    return ops.proposal_detail(Tables(spark, root).proposals)


PROPOSAL_DETAIL_SQL = """
SELECT p.id, p.proposal_number, CAST(len(p.items) AS INTEGER) AS line_count,
       CAST(COALESCE((SELECT SUM(x.total) FROM UNNEST(p.items) AS t(x)), 0) AS DECIMAL(25,2)) AS items_total,
       CAST(COALESCE((SELECT SUM(round(x.quantity * x.unit_price, 2)) FROM UNNEST(p.items) AS t(x)), 0)
            AS DECIMAL(25,2)) AS computed_total,
       p.total_amount
FROM proposals p
"""


def lead_follow_up_history(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.lead_follow_up_history(erp.leads, erp.erp_users)


LEAD_FOLLOW_UP_HISTORY_SQL = """
WITH f AS (SELECT l.id AS lead_id, unnest(l.follow_ups) AS f FROM leads l)
SELECT f.lead_id, f.f.id AS follow_up_id, u.name AS author_name, f.f.note AS note,
       f.f.next_follow_up_date AS next_follow_up_date, f.f.created_at AS created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY f.lead_id ORDER BY f.f.created_at DESC NULLS FIRST, f.f.id DESC) AS INTEGER)
           AS position
FROM f LEFT JOIN erp_users u ON u.id = f.f.user_id
"""


def recent_invoices(spark: SparkSession, root: str, view: str = "admin", k: int = 5, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.recent_invoices(erp.invoices, erp.erp_users, view, k, division)


RECENT_INVOICES_SQL = """
SELECT invoice_number, COALESCE(NULLIF(client_name, ''), 'Unknown') AS client, total_amount, status, division,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position
FROM invoices ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 5
"""


def pending_payment_invoices(spark: SparkSession, root: str, k: int = 5, division: str | None = None) -> DataFrame:
    return ops.pending_payment_invoices(Tables(spark, root).invoices, k, division)


PENDING_PAYMENT_INVOICES_SQL = """
SELECT id, invoice_number, COALESCE(NULLIF(client_name, ''), 'N/A') AS client, total_amount AS amount, status, division,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position
FROM invoices WHERE balance_amount > 0 ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 5
"""


def recent_projects(spark: SparkSession, root: str, k: int = 5, division: str | None = None) -> DataFrame:
    return ops.recent_projects(Tables(spark, root).projects, k, division)


RECENT_PROJECTS_SQL = """
SELECT id, project_name, COALESCE(client_name, 'N/A') AS client, division, status, end_date AS deadline,
       CAST(len(jobs) AS INTEGER) AS job_count,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position
FROM projects WHERE status IN ('Active', 'Ongoing', 'Pending')
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 5
"""
