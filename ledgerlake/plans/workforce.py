"""Workforce and compliance jobs over a snapshot folder, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.columns import DEFAULT_AS_OF
from ledgerlake.operators import workforce as ops
from ledgerlake.sources.tables import Tables


def employee_roster(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.employee_roster(erp.employees, erp.erp_users)


def workforce_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    erp = Tables(spark, root)
    return ops.workforce_kpis(erp.employees, erp.erp_users, as_of)


def staff_contracts(spark: SparkSession, root: str, default_company: str = ops.DEFAULT_COMPANY) -> DataFrame:
    erp = Tables(spark, root)
    return ops.staff_contracts(erp.employees, erp.erp_users, default_company)


STAFF_CONTRACTS_SQL = """
WITH k AS (SELECT DISTINCT lower(x) AS company_key, u.id, u.name, u.company_name, u.created_at
           FROM erp_users u, UNNEST([u.name, u.company_name]) AS t(x) WHERE x IS NOT NULL),
best AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY company_key
                                   ORDER BY created_at DESC NULLS FIRST, id DESC) AS rn FROM k) WHERE rn = 1)
SELECT 'EMP-' || CAST(e.id AS VARCHAR) AS contract_id, e.id AS employee_id, e.name AS employee_name,
       COALESCE(b.name, 'N/A') AS client_name,
       COALESCE(NULLIF(b.company_name, ''), NULLIF(e.company, ''), 'In-house') AS company_name,
       COALESCE(NULLIF(e.role, ''), 'Staff') AS role, COALESCE(NULLIF(e.division, ''), 'N/A') AS sector,
       CASE WHEN e.status = 'Active' THEN 'Active' ELSE 'Inactive' END AS status, e.joined_date AS start_date
FROM employees e LEFT JOIN best b ON b.company_key = lower(e.company)
"""


def employee_documents(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    erp = Tables(spark, root)
    return ops.employee_documents(erp.employees, erp.erp_users, as_of)


def promote_identity_documents(spark: SparkSession, root: str) -> DataFrame:
    return ops.promote_identity_documents(Tables(spark, root).employees)


def user_documents(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ops.user_documents(Tables(spark, root).erp_users, as_of)


USER_DOCUMENTS_SQL = """
WITH d AS (
  SELECT id AS user_id, 'QID' AS type, COALESCE(NULLIF(qid, ''), 'N/A') AS number, renewal_date AS expiry_date,
         qid_doc_url AS file_url
  FROM erp_users WHERE is_deleted = false AND qid_doc_url <> ''
  UNION ALL
  SELECT id, 'CR Number', 'N/A', renewal_date, cr_doc_url
  FROM erp_users WHERE is_deleted = false AND cr_doc_url <> '')
SELECT user_id, type, number, expiry_date, CAST(expiry_date - DATE '2026-10-01' AS INTEGER) AS days_left,
       CASE WHEN expiry_date IS NULL OR expiry_date - DATE '2026-10-01' < 0 THEN 'Expired'
            WHEN expiry_date - DATE '2026-10-01' <= 30 THEN 'Expiring Soon' ELSE 'Active' END AS status,
       file_url
FROM d
"""


def client_documents(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ops.client_documents(Tables(spark, root).client_accounts, as_of)


CLIENT_DOCUMENTS_SQL = """
WITH d AS (
  SELECT 'lic-' || CAST(l.id AS VARCHAR) AS doc_id, c.id AS client_id, 'Compliance' AS category,
         l.license_type AS name, l.license_number AS number, l.expiry_date
  FROM client_accounts c, UNNEST(c.licenses) AS t(l)
  UNION ALL
  SELECT 'agr-' || CAST(a.id AS VARCHAR), c.id, 'Contract', a.title, 'AGR-' || CAST(a.id AS VARCHAR), a.end_date
  FROM client_accounts c, UNNEST(c.agreements) AS t(a))
SELECT *, CAST(expiry_date - DATE '2026-10-01' AS INTEGER) AS days_left,
       CASE WHEN expiry_date IS NULL OR expiry_date - DATE '2026-10-01' < 0 THEN 'Expired'
            WHEN expiry_date - DATE '2026-10-01' <= 30 THEN 'Expiring Soon' ELSE 'Active' END AS status
FROM d
"""


def document_expiry_register(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    erp = Tables(spark, root)
    return ops.document_expiry_register(erp.client_accounts, erp.employees, erp.erp_users, as_of)


def recent_employees(spark: SparkSession, root: str, k: int = 5, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.recent_employees(erp.employees, erp.erp_users, k, division)


RECENT_EMPLOYEES_SQL = """
WITH p AS (SELECT 'EMP-' || CAST(id AS VARCHAR) AS roster_id, name, division, created_at FROM employees
           UNION ALL
           SELECT 'USR-' || CAST(id AS VARCHAR), name, division, created_at FROM erp_users
           WHERE is_deleted = false AND role <> 'SUPER_ADMIN')
SELECT roster_id, name, division, created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, roster_id ASC) AS INTEGER) AS position
FROM p ORDER BY created_at DESC NULLS LAST, roster_id ASC LIMIT 5
"""
