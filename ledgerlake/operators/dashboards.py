"""Dashboard figures: credit control, admin, accounts, division, monthly and sales KPIs.

Each job is one conditional aggregation per table, so a table is scanned once
however many figures come from it; one-row results are joined at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    DEFAULT_AS_OF,
    MONEY_SUM,
    as_date,
    as_datetime,
    count_where,
    is_false,
    money_sum,
    norm,
    ts_lit,
)
from ledgerlake.functions.scope import capitalised, division_caseless, division_exact, division_given

# Project states each dashboard counts as active, inactive and completed.
ADMIN_ACTIVE_PROJECT = ("Active", "Ongoing", "Pending")
ADMIN_INACTIVE_PROJECT = ("Cancelled",)
ADMIN_COMPLETED_PROJECT = ("COMPLETED",)

# The sales funnel, in order.
LEAD_STAGES = ("New", "Contacted", "Follow-up", "Converted", "Lost")


def credit_summary(invoices: DataFrame, as_of=DEFAULT_AS_OF, division: str | None = None) -> DataFrame:
    """One row: invoiced, collected and pending sums, and the overdue or due invoices.

    An invoice is overdue when it carries a balance and fell due before the
    day of ``as_of``, or when its status says DUE.
    """
    inv = invoices.where(division_exact("division", division))
    overdue = ((F.col("balance_amount") > 0) & (F.col("due_date") < F.lit(as_date(as_of)))) | (
        F.upper("status") == "DUE"
    )
    return inv.agg(
        money_sum("total_amount").alias("total_invoiced"),
        money_sum("amount_paid").alias("total_collected"),
        money_sum("balance_amount").alias("pending_payments"),
        count_where(overdue).alias("overdue_count"),
        money_sum(F.when(overdue, F.col("balance_amount"))).alias("due_amount"),
    )


def allocated_to(division: str) -> F.Column:
    """The expense has an allocation in ``division`` (case-blind)."""
    wanted = F.lit(division.upper())
    return F.exists("allocations", lambda a: F.upper(a["division"]) == wanted)


def _rate(part: F.Column, whole: F.Column, places: int) -> F.Column:
    """part / whole × 100, rounded half up, exact until the final double; 0 when whole is 0."""
    pct = F.round(part.cast("decimal(20,0)") * F.lit(100) / whole.cast("decimal(20,0)"), places)
    return F.when(whole > 0, pct.cast("double")).otherwise(F.lit(0.0))


def admin_kpis(
    invoices: DataFrame,
    expenses: DataFrame,
    projects: DataFrame,
    employees: DataFrame,
    leads: DataFrame,
    division: str | None = None,
) -> DataFrame:
    """One row of admin figures; every table filters its own division case-blind."""
    inv = invoices.where(division_caseless("division", division)).agg(
        money_sum(F.when(F.upper("status") != "PAID", F.col("balance_amount"))).alias("receivables"),
        money_sum("total_amount").alias("revenue"),
    )
    live_approved = is_false("is_deleted") & (F.upper("approval_status") == "APPROVED")
    exp = expenses.where(live_approved)
    if division_given(division):
        exp = exp.where(allocated_to(division))
    pay = exp.agg(money_sum("total_amount").alias("payables"))
    prj = projects.where(division_caseless("division", division)).agg(
        count_where(F.col("status").isin(*ADMIN_ACTIVE_PROJECT)).alias("active_projects"),
        count_where(F.col("status").isin(*ADMIN_INACTIVE_PROJECT)).alias("inactive_projects"),
        count_where(F.col("status").isin(*ADMIN_COMPLETED_PROJECT)).alias("completed_projects"),
    )
    emp = employees.where(division_caseless("division", division)).agg(
        count_where(F.col("status") == "Active").alias("active_employees")
    )
    led = leads.where(division_caseless("division", division)).agg(
        F.count(F.lit(1)).alias("total_leads"),
        count_where(F.col("status") == "Converted").alias("converted_leads"),
    )
    out = inv.crossJoin(pay).crossJoin(prj).crossJoin(emp).crossJoin(led)
    return out.select(
        "receivables",
        "payables",
        "revenue",
        "active_projects",
        "inactive_projects",
        "completed_projects",
        "active_employees",
        "total_leads",
        "converted_leads",
        _rate(F.col("converted_leads"), F.col("total_leads"), 1).alias("conversion_rate"),
    )


def _allocations(expenses: DataFrame) -> DataFrame:
    """One row per stored allocation, with its expense's id."""
    return expenses.select(
        F.col("id").alias("expense_id"),
        "is_deleted",
        "approval_status",
        F.explode("allocations").alias("a"),
    ).select("expense_id", "is_deleted", "approval_status", "a.*")


def division_universe(invoices: DataFrame, projects: DataFrame, expenses: DataFrame) -> DataFrame:
    """Divisions in use (trimmed, upper-cased, SERVICE left out) and which tables hold each."""
    parts = [
        invoices.select(norm("division").alias("division"), F.lit(1).alias("src")),
        projects.select(norm("division").alias("division"), F.lit(2).alias("src")),
        _allocations(expenses).select(norm("division").alias("division"), F.lit(3).alias("src")),
    ]
    seen = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(
        F.col("division").isNotNull() & (F.col("division") != "SERVICE")
    ).distinct()
    names = F.array(F.lit("invoices"), F.lit("projects"), F.lit("allocations"))
    agg = seen.groupBy("division").agg(F.array_sort(F.collect_set("src")).alias("srcs"))
    return agg.select("division", F.transform("srcs", lambda s: F.element_at(names, s)).alias("sources"))


def division_performance(invoices: DataFrame, projects: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per division: settled revenue, allocated approved expense, profit and active projects."""
    divisions = division_universe(invoices, projects, expenses).select("division")
    revenue = (
        invoices.where(F.col("balance_amount") == 0)
        .groupBy(norm("division").alias("division"))
        .agg(money_sum("total_amount").alias("revenue"))
    )
    allocs = _allocations(expenses).where(
        is_false("is_deleted") & (norm("approval_status") == "APPROVED")
    )
    expense = allocs.groupBy(norm("division").alias("division")).agg(money_sum("amount").alias("expense"))
    active = (
        projects.where(F.col("status").isin(*ADMIN_ACTIVE_PROJECT))
        .groupBy(norm("division").alias("division"))
        .agg(F.count(F.lit(1)).alias("active_projects"))
    )
    out = divisions.join(revenue, "division", "left").join(expense, "division", "left").join(active, "division", "left")
    rev = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)
    exp = F.coalesce("expense", F.lit(0)).cast(MONEY_SUM)
    label = (
        F.when(F.col("division") == "TRADING", F.lit("Trading Sector"))
        .when(F.col("division") == "CONTRACTING", F.lit("Contracting Sector"))
        .otherwise(F.col("division"))
    )
    return out.select(
        "division",
        label.alias("label"),
        rev.alias("revenue"),
        exp.alias("expense"),
        (rev - exp).cast(MONEY_SUM).alias("profit"),
        F.coalesce("active_projects", F.lit(0)).cast("bigint").alias("active_projects"),
    )


def shift_months(first_of_month: dt.date, months: int) -> dt.date:
    """The first day of the month ``months`` after ``first_of_month``."""
    index = first_of_month.year * 12 + first_of_month.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def _month_spine(spark: SparkSession, last_month: dt.date, months: int) -> DataFrame:
    """``months`` consecutive first-of-month dates ending with ``last_month``."""
    return spark.range(months).select(
        F.add_months(F.lit(last_month), (F.col("id") - (months - 1)).cast("int")).alias("month")
    )


def monthly_pnl(invoices: DataFrame, expenses: DataFrame, as_of=DEFAULT_AS_OF, division: str | None = None) -> DataFrame:
    """Twelve calendar months ending with as_of's: settled revenue, approved expense, profit."""
    spark = invoices.sparkSession
    last = as_date(as_of).replace(day=1)
    first = shift_months(last, -11)
    end = shift_months(last, 1)
    spine = _month_spine(spark, last, 12)
    inv = invoices.where(
        (F.col("balance_amount") == 0)
        & (F.col("invoice_date") >= F.lit(first))
        & (F.col("invoice_date") < F.lit(end))
        & division_caseless("division", division)
    )
    revenue = inv.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(money_sum("total_amount").alias("revenue"))
    exp = expenses.where(
        is_false("is_deleted")
        & (F.upper("approval_status") == "APPROVED")
        & (F.col("date") >= F.lit(first))
        & (F.col("date") < F.lit(end))
    )
    if division_given(division):
        exp = exp.where(allocated_to(division))
    expense = exp.groupBy(F.trunc("date", "month").alias("month")).agg(money_sum("total_amount").alias("expense"))
    out = spine.join(revenue, "month", "left").join(expense, "month", "left")
    rev = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)
    ex = F.coalesce("expense", F.lit(0)).cast(MONEY_SUM)
    return out.select(
        "month",
        F.date_format("month", "MMM").alias("month_label"),
        rev.alias("revenue"),
        ex.alias("expense"),
        (rev - ex).cast(MONEY_SUM).alias("profit"),
    )


def lead_funnel(leads: DataFrame, division: str | None = None) -> DataFrame:
    """Lead count per funnel stage, in funnel order, stages without leads shown as 0."""
    spark = leads.sparkSession
    stages = spark.createDataFrame([(s, i + 1) for i, s in enumerate(LEAD_STAGES)], "stage string, position int")
    counts = (
        leads.where(division_caseless("division", division) & F.col("status").isin(*LEAD_STAGES))
        .groupBy(F.col("status").alias("stage"))
        .agg(F.count(F.lit(1)).alias("lead_count"))
    )
    return stages.join(counts, "stage", "left").select(
        "stage", "position", F.coalesce("lead_count", F.lit(0)).cast("bigint").alias("lead_count")
    )


def accounts_kpis(invoices: DataFrame, expenses: DataFrame, division: str | None = None) -> DataFrame:
    """One row: approved receivables, open payables, value pending approval, margin."""
    inv = invoices.where(division_exact("division", division)).agg(
        money_sum(
            F.when((F.col("status") != "PAID") & (F.col("approval_status") == "approved"), F.col("balance_amount"))
        ).alias("receivables"),
        money_sum(F.when(F.col("approval_status") == "pending", F.col("total_amount"))).alias("pending_approval"),
    )
    exp = expenses.where(
        division_exact("division", division)
        & is_false("is_deleted")
        & ~F.col("approval_status").isin("PAID", "REJECTED")
    ).agg(money_sum("total_amount").alias("payables"))
    out = inv.crossJoin(exp)
    r, p = F.col("receivables"), F.col("payables")
    margin = F.when(r > 0, F.round((r - p) * F.lit(100) / r, 1).cast("double")).otherwise(F.lit(0.0))
    return out.select("receivables", "payables", "pending_approval", margin.alias("margin"))


def invoiced_by_month(invoices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoiced value per month of creation since six months before as_of."""
    since = ts_lit(as_datetime(as_of)) - F.expr("INTERVAL 6 MONTHS")
    return (
        invoices.where(F.col("created_at") >= since)
        .groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(money_sum("total_amount").alias("total"), F.count(F.lit(1)).alias("invoice_count"))
    )


def revenue_report(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Total invoiced (each invoice once) and total collected from live payments."""
    inv = invoices.agg(money_sum("total_amount").alias("total_invoiced"), F.count(F.lit(1)).alias("invoice_count"))
    pay = payments.where(is_false("is_deleted")).agg(
        money_sum("amount").alias("total_collected"), F.count(F.lit(1)).alias("payment_count")
    )
    return inv.crossJoin(pay).select("total_invoiced", "total_collected", "invoice_count", "payment_count")


def marketing_kpis(leads: DataFrame, as_of=DEFAULT_AS_OF, division: str | None = None) -> DataFrame:
    """One row of lead totals by key stage, last week's new leads and the conversion rate."""
    led = leads
    if division_given(division):
        led = led.where(F.col("division") == F.lit(capitalised(division)))
    since = ts_lit(as_datetime(as_of)) - F.expr("INTERVAL 7 DAYS")
    out = led.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "Follow-up").alias("follow_up"),
        count_where(F.col("status") == "Converted").alias("converted"),
        count_where(F.col("status") == "New").alias("new"),
        count_where(F.col("created_at") >= since).alias("recent"),
    )
    return out.withColumn("conversion_rate", _rate(F.col("converted"), F.col("total"), 2))


def lead_monthly_trend(leads: DataFrame, division: str | None = None) -> DataFrame:
    """Lead counts of the six latest months that have leads, oldest first."""
    led = leads.where(F.col("created_at").isNotNull())
    if division_given(division):
        led = led.where(F.col("division") == F.lit(capitalised(division)))
    months = led.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lead_count")
    )
    return months.orderBy(F.col("month").desc()).limit(6).orderBy("month")


def client_dashboard(
    users: DataFrame,
    projects: DataFrame,
    boqs: DataFrame,
    quotations: DataFrame,
    invoices: DataFrame,
    accounts: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Per CLIENT user: projects, BOQs, quotations, open balance and licences due within 30 days.

    Each source is reduced to one row per client id before the joins, so a
    client owning a tenth of all documents is one row on each side.
    """
    status = F.lower(F.trim("status"))
    prj = projects.groupBy(F.col("client_id").alias("cid")).agg(
        F.count(F.lit(1)).alias("total_projects"),
        count_where(~status.isin("cancelled", "completed")).alias("active_projects"),
    )
    bq = boqs.groupBy(F.col("client_id").alias("cid")).agg(F.count(F.lit(1)).alias("boq_count"))
    qt = quotations.groupBy(F.col("client_id").alias("cid")).agg(F.count(F.lit(1)).alias("quotation_count"))
    owed = invoices.where(status != "paid").groupBy(F.col("client_id").alias("cid")).agg(
        money_sum("balance_amount").alias("open_balance")
    )
    horizon = F.date_add(F.lit(as_date(as_of)), 30)
    lic = accounts.where(F.col("email").isNotNull()).select("email", F.explode("licenses").alias("l")).where(
        F.col("l.expiry_date") <= horizon
    ).groupBy(F.col("email").alias("lic_email")).agg(F.count(F.lit(1)).alias("expiring_licenses"))
    base = users.where(F.col("role") == "CLIENT").select(F.col("id").alias("user_id"), "email")
    out = (
        base.join(prj, F.col("user_id") == prj["cid"], "left").drop("cid")
        .join(bq, F.col("user_id") == bq["cid"], "left").drop("cid")
        .join(qt, F.col("user_id") == qt["cid"], "left").drop("cid")
        .join(owed, F.col("user_id") == owed["cid"], "left").drop("cid")
        .join(lic, F.col("email") == F.col("lic_email"), "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id",
        F.coalesce("total_projects", zero).alias("total_projects"),
        F.coalesce("active_projects", zero).alias("active_projects"),
        F.coalesce("boq_count", zero).alias("boq_count"),
        F.coalesce("quotation_count", zero).alias("quotation_count"),
        F.coalesce("open_balance", F.lit(0).cast(MONEY_SUM)).alias("open_balance"),
        F.coalesce("expiring_licenses", zero).alias("expiring_licenses"),
    )
