"""Company expenses and their division allocations.

Allocations are nested in each expense row, so division figures are a
``explode`` plus a partial aggregation: no join between expenses and their
allocations is ever needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY_SUM, first_present, is_false, money_sum
from ledgerlake.functions.ranking import newest_first

# Categories the expense report always lists, with 0 when nothing was spent.
STANDARD_CATEGORIES = ("SALARY", "TRANSPORT", "OFFICE", "DOCUMENT")
# Divisions the allocation report always lists by default.
DEFAULT_ZERO_FILL_DIVISIONS = ("CONTRACTING", "TRADING")
# Display names of the expense approval states.
STATUS_LABELS = {"PENDING_APPROVAL": "Pending", "APPROVED": "Approved", "REJECTED": "Rejected"}


def _by_id(arr: Column) -> Column:
    return F.array_sort(
        arr, lambda a, b: F.when(a["id"] < b["id"], F.lit(-1)).when(a["id"] > b["id"], F.lit(1)).otherwise(F.lit(0))
    )


def expenses_in_division(expenses: DataFrame, division: str = "CONTRACTING") -> DataFrame:
    """Expenses with any allocation in ``division``, once each, at their full amount."""
    wanted = F.lit(division.upper())
    matching = F.filter("allocations", lambda a: F.upper(a["division"]) == wanted)
    share = F.aggregate(
        matching, F.lit(0).cast(MONEY_SUM), lambda acc, a: (acc + F.coalesce(a["amount"], F.lit(0))).cast(MONEY_SUM)
    )
    return expenses.where(F.size(matching) > 0).select(
        "id", "total_amount", share.alias("share_amount"), "approval_status", "is_deleted"
    )


def _live_in_range(expenses: DataFrame, start, end) -> DataFrame:
    return expenses.where(is_false("is_deleted") & (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))


def expense_by_division(
    expenses: DataFrame, start="2026-01-01", end="2026-09-30", zero_fill=DEFAULT_ZERO_FILL_DIVISIONS
) -> DataFrame:
    """Allocated amount per stored allocation division for live expenses dated in a range."""
    import datetime as dt

    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    allocs = _live_in_range(expenses, start, end).select(F.explode("allocations").alias("a")).select("a.*")
    sums = allocs.groupBy("division").agg(money_sum("amount").alias("amount"))
    spark = expenses.sparkSession
    zeros = spark.createDataFrame([(d,) for d in zero_fill], "division string")
    missing = zeros.join(sums, "division", "left_anti").select("division", F.lit(0).cast(MONEY_SUM).alias("amount"))
    return sums.unionByName(missing)


def expense_by_category(expenses: DataFrame, start="2026-01-01", end="2026-09-30", always=STANDARD_CATEGORIES) -> DataFrame:
    """Total and count per stored category for live expenses dated in a range."""
    import datetime as dt

    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    sums = _live_in_range(expenses, start, end).groupBy("category").agg(
        money_sum("total_amount").alias("total"), F.count(F.lit(1)).alias("expense_count")
    )
    spark = expenses.sparkSession
    standard = spark.createDataFrame([(c,) for c in always], "category string")
    missing = standard.join(sums, "category", "left_anti").select(
        "category", F.lit(0).cast(MONEY_SUM).alias("total"), F.lit(0).cast("bigint").alias("expense_count")
    )
    return sums.unionByName(missing)


def expenses_with_allocations(expenses: DataFrame) -> DataFrame:
    """Each live expense with its allocations as a nested list, newest first."""
    allocs = F.transform(
        _by_id(F.col("allocations")),
        lambda a: F.struct(a["division"].alias("division"), a["percentage"].alias("percentage"), a["amount"].alias("amount")),
    )
    out = expenses.where(is_false("is_deleted")).select(
        "id", "category", "total_amount", "date", "allocation_type", "approval_status", "created_at", allocs.alias("allocations")
    )
    return newest_first(out)


def recent_expenses(expenses: DataFrame, users: DataFrame, k: int = 10, division: str | None = None) -> DataFrame:
    """The k newest live expenses with creator, allocated divisions and display status."""
    from pyspark.sql import Window

    from ledgerlake.functions.scope import division_given

    exp = expenses.where(is_false("is_deleted"))
    if division_given(division):
        wanted = F.lit(division.upper())
        exp = exp.where(F.exists("allocations", lambda a: F.upper(a["division"]) == wanted))
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    head = exp.orderBy(*order).limit(k).withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = users.select(F.col("id").alias("u_id"), F.trim("name").alias("u_name"))
    named = head.join(names, F.col("user_id") == F.col("u_id"), "left")
    divisions = F.array_join(F.transform(_by_id(F.col("allocations")), lambda a: a["division"]), ", ")
    sector = (
        F.when(F.coalesce(F.size("allocations"), F.lit(0)) == 0, F.lit("PENDING"))
        .when(divisions == "", F.lit("N/A"))
        .otherwise(divisions)
    )
    status = F.col("approval_status")
    label = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv]), status), status)
    return named.select(
        F.concat(F.lit("EXP-"), F.col("id").cast("string")).alias("display_id"),
        F.coalesce(first_present("description"), F.lit("Untitled Expense")).alias("title"),
        F.coalesce(first_present("u_name"), F.lit("System")).alias("created_by"),
        sector.alias("sector"),
        F.col("total_amount").alias("amount"),
        label.alias("status"),
        "date",
        "position",
    )
