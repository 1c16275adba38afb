"""Expense and project jobs over a snapshot folder, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.columns import DEFAULT_AS_OF
from ledgerlake.functions.scope import ADMIN, Principal
from ledgerlake.operators import expenses as ex
from ledgerlake.operators import projects as pj
from ledgerlake.sources.tables import Tables


def expenses_in_division(spark: SparkSession, root: str, division: str = "CONTRACTING") -> DataFrame:
    return ex.expenses_in_division(Tables(spark, root).internal_expenses, division)


EXPENSES_IN_DIVISION_SQL = """
SELECT e.id, e.total_amount,
       CAST(COALESCE((SELECT SUM(a.amount) FROM UNNEST(e.allocations) AS t(a) WHERE upper(a.division) = 'CONTRACTING'), 0)
            AS DECIMAL(25,2)) AS share_amount,
       e.approval_status, e.is_deleted
FROM internal_expenses e
WHERE EXISTS (SELECT 1 FROM UNNEST(e.allocations) AS t(a) WHERE upper(a.division) = 'CONTRACTING')
"""


def expense_by_division(spark: SparkSession, root: str, start="2026-01-01", end="2026-09-30", **kw) -> DataFrame:
    return ex.expense_by_division(Tables(spark, root).internal_expenses, start, end, **kw)


EXPENSE_BY_DIVISION_SQL = """
WITH s AS (SELECT a.division, CAST(COALESCE(SUM(a.amount), 0) AS DECIMAL(25,2)) AS amount
           FROM internal_expenses e, UNNEST(e.allocations) AS t(a)
           WHERE e.is_deleted = false AND e.date BETWEEN DATE '2026-01-01' AND DATE '2026-09-30'
           GROUP BY a.division)
SELECT * FROM s
UNION ALL
SELECT d, CAST(0 AS DECIMAL(25,2)) FROM (VALUES ('CONTRACTING'), ('TRADING')) v(d)
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.division = v.d)
"""


def expense_by_category(spark: SparkSession, root: str, start="2026-01-01", end="2026-09-30") -> DataFrame:
    return ex.expense_by_category(Tables(spark, root).internal_expenses, start, end)


EXPENSE_BY_CATEGORY_SQL = """
WITH s AS (SELECT category, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(25,2)) AS total,
                  CAST(COUNT(*) AS BIGINT) AS expense_count
           FROM internal_expenses
           WHERE is_deleted = false AND date BETWEEN DATE '2026-01-01' AND DATE '2026-09-30'
           GROUP BY category)
SELECT * FROM s
UNION ALL
SELECT c, CAST(0 AS DECIMAL(25,2)), CAST(0 AS BIGINT)
FROM (VALUES ('SALARY'), ('TRANSPORT'), ('OFFICE'), ('DOCUMENT')) v(c)
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.category = v.c)
"""


def expenses_with_allocations(spark: SparkSession, root: str) -> DataFrame:
    return ex.expenses_with_allocations(Tables(spark, root).internal_expenses)


EXPENSES_WITH_ALLOCATIONS_SQL = """
SELECT id, category, total_amount, date, allocation_type, approval_status, created_at,
       list_transform(list_sort(allocations), lambda a: {'division': a.division, 'percentage': a.percentage,
                                                        'amount': a.amount}) AS allocations,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS BIGINT) AS position
FROM internal_expenses WHERE is_deleted = false
"""


def recent_expenses(spark: SparkSession, root: str, k: int = 10, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ex.recent_expenses(erp.internal_expenses, erp.erp_users, k, division)


RECENT_EXPENSES_SQL = """
WITH h AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position
           FROM internal_expenses WHERE is_deleted = false ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10)
SELECT 'EXP-' || CAST(h.id AS VARCHAR) AS display_id,
       COALESCE(NULLIF(h.description, ''), 'Untitled Expense') AS title,
       COALESCE(NULLIF(trim(u.name), ''), 'System') AS created_by,
       CASE WHEN len(h.allocations) = 0 THEN 'PENDING'
            WHEN COALESCE(array_to_string(list_transform(list_sort(h.allocations), lambda a: a.division), ', '), '') = ''
                 THEN 'N/A'
            ELSE array_to_string(list_transform(list_sort(h.allocations), lambda a: a.division), ', ') END AS sector,
       h.total_amount AS amount,
       CASE h.approval_status WHEN 'PENDING_APPROVAL' THEN 'Pending' WHEN 'APPROVED' THEN 'Approved'
            WHEN 'REJECTED' THEN 'Rejected' ELSE h.approval_status END AS status,
       h.date, h.position
FROM h LEFT JOIN erp_users u ON u.id = h.user_id
"""


def project_profit(spark: SparkSession, root: str) -> DataFrame:
    return pj.project_profit(Tables(spark, root).projects)


PROJECT_PROFIT_SQL = """
SELECT id AS project_id, project_name, CAST(COALESCE(contract_value, 0) AS DECIMAL(15,2)) AS contract_value,
       CAST(COALESCE((SELECT SUM(e.amount) FROM UNNEST(expenses) AS t(e)), 0) AS DECIMAL(25,2)) AS total_expenses,
       CAST(COALESCE(contract_value, 0) - COALESCE((SELECT SUM(e.amount) FROM UNNEST(expenses) AS t(e)), 0)
            AS DECIMAL(25,2)) AS profit
FROM projects
"""


def project_kpis(spark: SparkSession, root: str) -> DataFrame:
    return pj.project_kpis(Tables(spark, root).projects)


PROJECT_KPIS_SQL = """
SELECT manager_id, CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE status IN ('Active', 'In Progress', 'Pending', 'MOBILIZATION', 'MATERIAL_SUPPLY',
                                              'INSTALLATION')) AS BIGINT) AS active,
       CAST(COUNT(*) FILTER (WHERE status IN ('COMPLETED', 'Cancelled')) AS BIGINT) AS inactive,
       CAST(COUNT(*) FILTER (WHERE status = 'COMPLETED') AS BIGINT) AS completed
FROM projects GROUP BY manager_id
"""


def job_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pj.job_kpis(Tables(spark, root).projects, as_of)


JOB_KPIS_SQL = """
WITH j AS (SELECT p.manager_id, unnest(p.jobs) AS j FROM projects p)
SELECT manager_id,
       CAST(COUNT(*) FILTER (WHERE j.status NOT IN ('Completed', 'Delivered')) AS BIGINT) AS ongoing,
       CAST(COUNT(*) FILTER (WHERE j.status IN ('Completed', 'Delivered')) AS BIGINT) AS completed,
       CAST(COUNT(*) FILTER (WHERE j.status <> 'Completed' AND j.due_date < DATE '2026-10-01') AS BIGINT) AS overdue
FROM j GROUP BY manager_id
"""


def recent_jobs(spark: SparkSession, root: str, k: int = 10, principal: Principal = ADMIN) -> DataFrame:
    return pj.recent_jobs(Tables(spark, root).projects, k, principal)


RECENT_JOBS_SQL = """
WITH j AS (SELECT p.id AS project_id, p.project_name, unnest(p.jobs) AS j FROM projects p)
SELECT j.id AS job_id, j.title, j.status, j.due_date, project_id, project_name, j.created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY j.created_at DESC NULLS FIRST, j.id DESC) AS INTEGER) AS position
FROM j ORDER BY j.created_at DESC NULLS FIRST, j.id DESC LIMIT 10
"""
