"""Projects: profit, portfolio and task figures, read from the nested costs and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import DEFAULT_AS_OF, MONEY, MONEY_SUM, as_date, count_where
from ledgerlake.functions.scope import ADMIN, Principal

# Project states counted by the project screen as active, inactive and completed.
PORTFOLIO_ACTIVE = ("Active", "In Progress", "Pending", "MOBILIZATION", "MATERIAL_SUPPLY", "INSTALLATION")
PORTFOLIO_INACTIVE = ("COMPLETED", "Cancelled")
PORTFOLIO_COMPLETED = ("COMPLETED",)
# Job states that count as done.
JOB_DONE = ("Completed", "Delivered")


def project_profit(projects: DataFrame) -> DataFrame:
    """Per project: contract value, Σ recorded costs and profit."""
    value = F.coalesce(F.col("contract_value"), F.lit(0)).cast(MONEY)
    costs = F.aggregate(
        F.col("expenses"), F.lit(0).cast(MONEY_SUM), lambda acc, e: (acc + F.coalesce(e["amount"], F.lit(0))).cast(MONEY_SUM)
    )
    costs = F.coalesce(costs, F.lit(0).cast(MONEY_SUM))
    return projects.select(
        F.col("id").alias("project_id"),
        "project_name",
        value.alias("contract_value"),
        costs.alias("total_expenses"),
        (value - costs).cast(MONEY_SUM).alias("profit"),
    )


def project_kpis(projects: DataFrame) -> DataFrame:
    """Project counts by lifecycle state per manager (NULL manager included)."""
    return projects.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status").isin(*PORTFOLIO_ACTIVE)).alias("active"),
        count_where(F.col("status").isin(*PORTFOLIO_INACTIVE)).alias("inactive"),
        count_where(F.col("status").isin(*PORTFOLIO_COMPLETED)).alias("completed"),
    )


def _jobs(projects: DataFrame) -> DataFrame:
    return projects.select(
        F.col("id").alias("project_id"), "project_name", "manager_id", F.explode("jobs").alias("j")
    ).select("project_id", "project_name", "manager_id", "j.*")


def job_kpis(projects: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per manager with jobs: ongoing, completed and overdue job counts."""
    jobs = _jobs(projects)
    status = F.col("status")
    return jobs.groupBy("manager_id").agg(
        count_where(~status.isin(*JOB_DONE)).alias("ongoing"),
        count_where(status.isin(*JOB_DONE)).alias("completed"),
        count_where((status != "Completed") & (F.col("due_date") < F.lit(as_date(as_of)))).alias("overdue"),
    )


def recent_jobs(projects: DataFrame, k: int = 10, principal: Principal = ADMIN) -> DataFrame:
    """The k newest jobs with their project's name; managers see their own projects'."""
    prj = projects
    if principal.role == "PROJECT_MANAGER":
        prj = prj.where(F.col("manager_id") == F.lit(principal.id).cast("bigint"))
    jobs = _jobs(prj).select(
        F.col("id").alias("job_id"), "title", "status", "due_date", "project_id", "project_name", "created_at"
    )
    order = [F.col("created_at").desc_nulls_first(), F.col("job_id").desc()]
    head = jobs.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
