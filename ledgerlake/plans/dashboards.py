"""Dashboard jobs over a snapshot folder, with independent SQL statements of each.

Every job takes ``(spark, root)`` where ``root`` holds one parquet folder per
table, plus keyword parameters with the dashboard defaults.  The SQL constants
state the same results for DuckDB over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.columns import DEFAULT_AS_OF
from ledgerlake.operators import dashboards as ops
from ledgerlake.sources.tables import Tables


def credit_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, division: str | None = None) -> DataFrame:
    return ops.credit_summary(Tables(spark, root).invoices, as_of, division)


CREDIT_SUMMARY_SQL = """
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(25,2)) AS total_invoiced,
       CAST(COALESCE(SUM(amount_paid), 0) AS DECIMAL(25,2)) AS total_collected,
       CAST(COALESCE(SUM(balance_amount), 0) AS DECIMAL(25,2)) AS pending_payments,
       CAST(COUNT(*) FILTER (WHERE (balance_amount > 0 AND due_date < DATE '2026-10-01')
                                OR upper(status) = 'DUE') AS BIGINT) AS overdue_count,
       CAST(COALESCE(SUM(balance_amount) FILTER (WHERE (balance_amount > 0 AND due_date < DATE '2026-10-01')
                                OR upper(status) = 'DUE'), 0) AS DECIMAL(25,2)) AS due_amount
FROM invoices
"""


def admin_kpis(spark: SparkSession, root: str, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.admin_kpis(erp.invoices, erp.internal_expenses, erp.projects, erp.employees, erp.leads, division)


ADMIN_KPIS_SQL = """
WITH i AS (SELECT CAST(COALESCE(SUM(balance_amount) FILTER (WHERE upper(status) <> 'PAID'), 0) AS DECIMAL(25,2)) r,
                  CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(25,2)) rev FROM invoices),
     e AS (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(25,2)) p FROM internal_expenses
           WHERE is_deleted = false AND upper(approval_status) = 'APPROVED'),
     pr AS (SELECT COUNT(*) FILTER (WHERE status IN ('Active','Ongoing','Pending')) a,
                   COUNT(*) FILTER (WHERE status = 'Cancelled') ia,
                   COUNT(*) FILTER (WHERE status = 'COMPLETED') c FROM projects),
     em AS (SELECT COUNT(*) FILTER (WHERE status = 'Active') ae FROM employees),
     l AS (SELECT COUNT(*) t, COUNT(*) FILTER (WHERE status = 'Converted') cv FROM leads)
SELECT r AS receivables, p AS payables, rev AS revenue,
       CAST(a AS BIGINT) AS active_projects, CAST(ia AS BIGINT) AS inactive_projects,
       CAST(c AS BIGINT) AS completed_projects, CAST(ae AS BIGINT) AS active_employees,
       CAST(t AS BIGINT) AS total_leads, CAST(cv AS BIGINT) AS converted_leads,
       CASE WHEN t > 0 THEN CAST((cv * 2000 + t) // (2 * t) AS DOUBLE) / 10 ELSE 0.0 END AS conversion_rate
FROM i, e, pr, em, l
"""


def division_performance(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.division_performance(erp.invoices, erp.projects, erp.internal_expenses)


DIVISION_PERFORMANCE_SQL = """
WITH alloc AS (SELECT e.is_deleted, e.approval_status, a.division, a.amount
               FROM internal_expenses e, UNNEST(e.allocations) AS t(a)),
     divs AS (SELECT upper(trim(division)) d FROM invoices
              UNION SELECT upper(trim(division)) FROM projects
              UNION SELECT upper(trim(division)) FROM alloc),
     rev AS (SELECT upper(trim(division)) d, SUM(total_amount) v FROM invoices WHERE balance_amount = 0 GROUP BY 1),
     ex AS (SELECT upper(trim(division)) d, SUM(amount) v FROM alloc
            WHERE is_deleted = false AND upper(trim(approval_status)) = 'APPROVED' GROUP BY 1),
     act AS (SELECT upper(trim(division)) d, COUNT(*) n FROM projects
             WHERE status IN ('Active','Ongoing','Pending') GROUP BY 1)
SELECT divs.d AS division,
       CASE divs.d WHEN 'TRADING' THEN 'Trading Sector' WHEN 'CONTRACTING' THEN 'Contracting Sector' ELSE divs.d END AS label,
       CAST(COALESCE(rev.v, 0) AS DECIMAL(25,2)) AS revenue,
       CAST(COALESCE(ex.v, 0) AS DECIMAL(25,2)) AS expense,
       CAST(COALESCE(rev.v, 0) - COALESCE(ex.v, 0) AS DECIMAL(25,2)) AS profit,
       CAST(COALESCE(act.n, 0) AS BIGINT) AS active_projects
FROM divs LEFT JOIN rev ON rev.d = divs.d LEFT JOIN ex ON ex.d = divs.d LEFT JOIN act ON act.d = divs.d
WHERE divs.d IS NOT NULL AND divs.d <> 'SERVICE'
"""


def division_universe(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.division_universe(erp.invoices, erp.projects, erp.internal_expenses)


DIVISION_UNIVERSE_SQL = """
WITH s AS (SELECT DISTINCT upper(trim(division)) d, 1 k FROM invoices
           UNION SELECT DISTINCT upper(trim(division)), 2 FROM projects
           UNION SELECT DISTINCT upper(trim(a.division)), 3 FROM internal_expenses e, UNNEST(e.allocations) AS t(a))
SELECT d AS division,
       list(CASE k WHEN 1 THEN 'invoices' WHEN 2 THEN 'projects' ELSE 'allocations' END ORDER BY k) AS sources
FROM s WHERE d IS NOT NULL AND d <> 'SERVICE' GROUP BY d
"""


def monthly_pnl(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.monthly_pnl(erp.invoices, erp.internal_expenses, as_of, division)


MONTHLY_PNL_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS month),
     r AS (SELECT date_trunc('month', invoice_date) mo, SUM(total_amount) v FROM invoices
           WHERE balance_amount = 0 AND invoice_date IS NOT NULL GROUP BY 1),
     e AS (SELECT date_trunc('month', date) mo, SUM(total_amount) v FROM internal_expenses
           WHERE is_deleted = false AND upper(approval_status) = 'APPROVED' AND date IS NOT NULL GROUP BY 1)
SELECT m.month, strftime(m.month, '%b') AS month_label,
       CAST(COALESCE(r.v, 0) AS DECIMAL(25,2)) AS revenue,
       CAST(COALESCE(e.v, 0) AS DECIMAL(25,2)) AS expense,
       CAST(COALESCE(r.v, 0) - COALESCE(e.v, 0) AS DECIMAL(25,2)) AS profit
FROM m LEFT JOIN r ON r.mo = m.month LEFT JOIN e ON e.mo = m.month
"""


def lead_funnel(spark: SparkSession, root: str, division: str | None = None) -> DataFrame:
    return ops.lead_funnel(Tables(spark, root).leads, division)


LEAD_FUNNEL_SQL = """
WITH s(stage, position) AS (VALUES ('New', 1), ('Contacted', 2), ('Follow-up', 3), ('Converted', 4), ('Lost', 5))
SELECT s.stage, CAST(s.position AS INTEGER) AS position,
       CAST((SELECT COUNT(*) FROM leads WHERE leads.status = s.stage) AS BIGINT) AS lead_count
FROM s
"""


def accounts_kpis(spark: SparkSession, root: str, division: str | None = None) -> DataFrame:
    erp = Tables(spark, root)
    return ops.accounts_kpis(erp.invoices, erp.internal_expenses, division)


ACCOUNTS_KPIS_SQL = """
WITH i AS (SELECT CAST(COALESCE(SUM(balance_amount) FILTER (WHERE status <> 'PAID' AND approval_status = 'approved'), 0) AS DECIMAL(25,2)) r,
                  CAST(COALESCE(SUM(total_amount) FILTER (WHERE approval_status = 'pending'), 0) AS DECIMAL(25,2)) pa
           FROM invoices),
     e AS (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(25,2)) p FROM internal_expenses
           WHERE is_deleted = false AND approval_status NOT IN ('PAID', 'REJECTED'))
SELECT r AS receivables, p AS payables, pa AS pending_approval,
       CASE WHEN r > 0 THEN CAST(round(CAST((r - p) AS DECIMAL(38,2)) * 100 / r, 1) AS DOUBLE) ELSE 0.0 END AS margin
FROM i, e
"""


def invoiced_by_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ops.invoiced_by_month(Tables(spark, root).invoices, as_of)


INVOICED_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(25,2)) AS total,
       CAST(COUNT(*) AS BIGINT) AS invoice_count
FROM invoices WHERE created_at >= TIMESTAMP '2026-04-01 00:00:00'
GROUP BY 1
"""


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    erp = Tables(spark, root)
    return ops.revenue_report(erp.invoices, erp.payments)


REVENUE_REPORT_SQL = """
SELECT (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(25,2)) FROM invoices) AS total_invoiced,
       (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(25,2)) FROM payments WHERE is_deleted = false) AS total_collected,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM invoices) AS invoice_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM payments WHERE is_deleted = false) AS payment_count
"""


def marketing_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, division: str | None = None) -> DataFrame:
    return ops.marketing_kpis(Tables(spark, root).leads, as_of, division)


MARKETING_KPIS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE status = 'Follow-up') AS BIGINT) AS follow_up,
       CAST(COUNT(*) FILTER (WHERE status = 'Converted') AS BIGINT) AS converted,
       CAST(COUNT(*) FILTER (WHERE status = 'New') AS BIGINT) AS new,
       CAST(COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2026-09-24 00:00:00') AS BIGINT) AS recent,
       CASE WHEN COUNT(*) > 0
            THEN CAST((COUNT(*) FILTER (WHERE status = 'Converted') * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100
            ELSE 0.0 END AS conversion_rate
FROM leads
"""


def lead_monthly_trend(spark: SparkSession, root: str, division: str | None = None) -> DataFrame:
    return ops.lead_monthly_trend(Tables(spark, root).leads, division)


LEAD_MONTHLY_TREND_SQL = """
SELECT month, lead_count FROM (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS lead_count
  FROM leads WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 6)
"""


def client_dashboard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    erp = Tables(spark, root)
    return ops.client_dashboard(
        erp.erp_users, erp.projects, erp.boqs, erp.quotations, erp.invoices, erp.client_accounts, as_of
    )


CLIENT_DASHBOARD_SQL = """
SELECT u.id AS user_id,
       CAST((SELECT COUNT(*) FROM projects p WHERE p.client_id = u.id) AS BIGINT) AS total_projects,
       CAST((SELECT COUNT(*) FROM projects p WHERE p.client_id = u.id
             AND lower(trim(p.status)) NOT IN ('cancelled', 'completed')) AS BIGINT) AS active_projects,
       CAST((SELECT COUNT(*) FROM boqs b WHERE b.client_id = u.id) AS BIGINT) AS boq_count,
       CAST((SELECT COUNT(*) FROM quotations q WHERE q.client_id = u.id) AS BIGINT) AS quotation_count,
       CAST(COALESCE((SELECT SUM(i.balance_amount) FROM invoices i
                      WHERE i.client_id = u.id AND lower(trim(i.status)) <> 'paid'), 0) AS DECIMAL(25,2)) AS open_balance,
       CAST((SELECT COUNT(*) FROM client_accounts c, UNNEST(c.licenses) AS t(l)
             WHERE c.email = u.email AND l.expiry_date <= DATE '2026-10-31') AS BIGINT) AS expiring_licenses
FROM erp_users u WHERE u.role = 'CLIENT'
"""
