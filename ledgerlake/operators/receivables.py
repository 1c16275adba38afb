"""Receivables: client balances, credit exposure, overdue lists, the payment ledger.

Child rows are always aggregated to one row per key before they are joined
to their parent, so a client with a tenth of all invoices costs one row in
the join, not a tenth of the invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    DEFAULT_AS_OF,
    MONEY,
    MONEY_SUM,
    as_date,
    as_datetime,
    is_false,
    money_sum,
    not_true,
    ts_lit,
)
from ledgerlake.functions.folds import running_sum
from ledgerlake.functions.ranking import add_position, order_buckets
from ledgerlake.functions.scope import ADMIN, Principal, row_scope
from ledgerlake.operators.identity import resolve_ids
from ledgerlake.session import checkpointed

# Credit limit assumed for a client without a stored one.
DEFAULT_CREDIT_LIMIT = 10000


def client_billing_summary(invoices: DataFrame) -> DataFrame:
    """Per stored invoice client_id (NULL included): billed, paid and open sums."""
    return invoices.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        money_sum("total_amount").alias("total_billed"),
        money_sum("amount_paid").alias("total_paid"),
        money_sum("balance_amount").alias("balance"),
    )


def _unpaid_by_client(invoices: DataFrame) -> DataFrame:
    """Σ balance of invoices not exactly PAID, one row per client_id."""
    return (
        invoices.where((F.col("status") != "PAID") & F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(money_sum("balance_amount").alias("owed"))
    )


def _account_keys(accounts: DataFrame) -> DataFrame:
    """Each account with each distinct id its invoices may carry: its own and its user's."""
    keys = F.array_distinct(F.array_compact(F.array(F.col("id"), F.col("user_id"))))
    return accounts.select(F.col("id").alias("account_id"), F.explode(keys).alias("key"))


def client_credit_exposure(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per account: receivables under its id or its user's id against its credit limit."""
    owed = _account_keys(accounts).join(_unpaid_by_client(invoices), F.col("key") == F.col("client_id"), "inner")
    per_account = owed.groupBy("account_id").agg(F.sum("owed").alias("outstanding"))
    limit = F.coalesce(F.col("credit_limit"), F.lit(DEFAULT_CREDIT_LIMIT).cast(MONEY)).cast(MONEY)
    out = accounts.join(per_account, accounts["id"] == per_account["account_id"], "left")
    outstanding = F.coalesce(F.col("outstanding"), F.lit(0)).cast(MONEY_SUM)
    return out.select(
        F.col("id").alias("client_id"),
        "user_id",
        outstanding.alias("outstanding"),
        limit.alias("credit_limit"),
        (limit - outstanding).cast(MONEY_SUM).alias("headroom"),
        (outstanding > limit).alias("over_limit"),
    )


def credit_hold_list(accounts: DataFrame, invoices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts over their limit that also have overdue unpaid invoices."""
    exposure = client_credit_exposure(accounts, invoices).where("over_limit")
    overdue = (
        invoices.where(
            (F.col("status") != "PAID")
            & (F.col("balance_amount") > 0)
            & (F.col("due_date") < F.lit(as_date(as_of)))
            & F.col("client_id").isNotNull()
        )
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("balance_amount").alias("bal"),
            F.min("due_date").alias("oldest"),
        )
    )
    per_account = (
        _account_keys(accounts)
        .join(overdue, F.col("key") == F.col("client_id"), "inner")
        .groupBy("account_id")
        .agg(
            F.sum("n").alias("overdue_count"),
            F.sum("bal").cast(MONEY_SUM).alias("overdue_balance"),
            F.min("oldest").alias("oldest_due_date"),
        )
    )
    out = exposure.join(per_account, exposure["client_id"] == per_account["account_id"], "inner")
    return out.select(
        "client_id",
        "outstanding",
        "credit_limit",
        F.col("overdue_count").cast("bigint").alias("overdue_count"),
        "overdue_balance",
        "oldest_due_date",
    )


def outstanding_invoices(invoices: DataFrame, client_id: int | None = None) -> DataFrame:
    """Invoices not marked exactly PAID, earliest due date first."""
    inv = invoices.where(F.col("status") != "PAID")
    if client_id is not None:
        inv = inv.where(F.col("client_id") == F.lit(client_id))
    inv = inv.select(
        "id", "invoice_number", "client_id", "due_date", "total_amount", "amount_paid", "balance_amount", "status"
    )
    order = [F.col("due_date").asc_nulls_last(), F.col("id").asc()]
    return add_position(inv, order, order_buckets("due_date", False, False, "id", False))


def overdue_invoices(
    invoices: DataFrame, as_of=DEFAULT_AS_OF, days: int = 0, principal: Principal = ADMIN
) -> DataFrame:
    """Visible invoices due more than ``days`` days before as_of, paid or not."""
    cutoff = ts_lit(as_datetime(as_of)) - F.make_dt_interval(F.lit(days))
    inv = invoices.where(row_scope(principal) & (F.col("due_date").cast("timestamp_ntz") < cutoff))
    inv = inv.select(
        "id",
        "invoice_number",
        "client_id",
        "due_date",
        "total_amount",
        "balance_amount",
        "status",
        F.datediff(F.lit(as_date(as_of)), F.col("due_date")).alias("days_overdue"),
    )
    order = [F.col("due_date").asc(), F.col("id").asc()]
    return add_position(inv, order, order_buckets("due_date", False, False, "id", False))


def ledger_posting(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Two ledger legs per live payment, against its invoice's client."""
    live = payments.where(is_false("is_deleted")).select(
        F.col("id").alias("payment_id"), "invoice_id", "amount", "created_at"
    )
    clients = invoices.select(F.col("id").alias("inv_id"), F.col("client_id"))
    joined = live.join(clients, live["invoice_id"] == clients["inv_id"], "left")
    zero = F.lit(0).cast(MONEY)
    legs = F.array(
        F.struct(F.lit("PAYMENT_DEBIT").alias("reference_type"), F.col("amount").alias("debit"), zero.alias("credit")),
        F.struct(F.lit("PAYMENT_CREDIT").alias("reference_type"), zero.alias("debit"), F.col("amount").alias("credit")),
    )
    return joined.select(
        "payment_id",
        F.col("invoice_id").cast("string").alias("reference_id"),
        "client_id",
        "created_at",
        F.inline(legs),
    ).select("payment_id", "reference_type", "reference_id", "client_id", "debit", "credit", "created_at")


def client_ledger_summary(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per client: Σ debit, Σ credit and their difference over the payment ledger."""
    return (
        ledger_posting(payments, invoices)
        .groupBy("client_id")
        .agg(money_sum("debit").alias("total_debit"), money_sum("credit").alias("total_credit"))
        .withColumn("balance", (F.col("total_debit") - F.col("total_credit")).cast(MONEY_SUM))
    )


def client_ledger_lines(payments: DataFrame, invoices: DataFrame, client_id: int | None = None) -> DataFrame:
    """Each client's ledger lines, newest first, numbered per client."""
    lines = ledger_posting(payments, invoices)
    if client_id is not None:
        lines = lines.where(F.col("client_id") == F.lit(client_id))
    order = [
        F.col("created_at").desc_nulls_first(),
        F.col("payment_id").desc(),
        F.col("reference_type").desc(),
    ]
    return add_position(
        lines,
        order,
        order_buckets("created_at", True, True, "payment_id", True),
        partition=["client_id"],
    )


def receivables_aging(invoices: DataFrame, users: DataFrame, accounts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open balances per client by days overdue; invoices without a client share one row.

    Balances are summed per stored client_id first, so only one row per id is
    resolved to its user, however many invoices a client has.
    """
    late = F.coalesce(F.datediff(F.lit(as_date(as_of)), F.col("due_date")), F.lit(0))
    spans = {
        "not_due": late <= 0, "days_1_30": late.between(1, 30), "days_31_60": late.between(31, 60),
        "days_61_90": late.between(61, 90), "over_90": late > 90,
    }
    taken = invoices.where(not_true("is_deleted") & (F.col("balance_amount") != 0))
    stored = taken.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("invoice_count"), *[money_sum(F.when(span, F.col("balance_amount"))).alias(name) for name, span in spans.items()],
        money_sum("balance_amount").alias("total"),
    )
    return (
        resolve_ids(stored, users, accounts)
        .groupBy(F.col("resolved_user_id").alias("client_id"))
        .agg(F.sum("invoice_count").alias("invoice_count"), *[money_sum(name).alias(name) for name in [*spans, "total"]])
    )


def client_statements(invoices: DataFrame, payments: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every client's invoices and live payments in date order, with the balance after each line.

    Line numbers and balances come from ordered buckets, so one client with a
    large share of all documents is spread over many tasks.
    """
    kept = invoices.where(not_true("is_deleted")).select("id", "client_id", "invoice_date", "total_amount")
    parties = resolve_ids(kept.select("client_id").where("client_id IS NOT NULL").distinct(), users, accounts)
    parties = parties.select(F.col("client_id").alias("stored_id"), "resolved_user_id")
    owned = kept.join(parties, F.col("client_id") == F.col("stored_id"), "left").select(
        F.col("resolved_user_id").alias("client_id"), F.col("id").alias("invoice_id"), "invoice_date", "total_amount"
    )
    billed = owned.select(
        "client_id", F.col("invoice_date").alias("line_date"), F.lit("INVOICE").alias("kind"), F.col("invoice_id").alias("document_id"),
        "invoice_id", F.coalesce("total_amount", F.lit(0)).cast(MONEY).alias("amount"),
    )
    paid = payments.where(is_false("is_deleted")).select("id", "invoice_id", "payment_date", F.col("amount").alias("paid"))
    received = paid.join(owned.select("client_id", "invoice_id"), "invoice_id").select(
        "client_id", F.col("payment_date").alias("line_date"), F.lit("PAYMENT").alias("kind"), F.col("id").alias("document_id"),
        "invoice_id", (-F.col("paid")).cast(MONEY).alias("amount"),
    )
    # Among lines without a date, all invoices stand before all payments.
    undated = F.col("document_id") + F.when(F.col("kind") == "PAYMENT", F.lit(1 << 50)).otherwise(F.lit(0))
    order = [F.col("line_date").asc_nulls_first(), F.col("kind"), F.col("document_id")]
    lines = add_position(
        billed.unionByName(received), order, order_buckets("line_date", False, True, undated, False), "line_no", partition=["client_id"]
    )
    return running_sum(checkpointed(lines), ["client_id"], "line_no", "amount", "balance").select(
        "client_id", "line_no", "line_date", "kind", "document_id", "invoice_id", "amount", F.col("balance").cast(MONEY_SUM).alias("balance")
    )


def invoice_payment_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices whose stored paid amount, balance or status disagree with live payments."""
    live = (
        payments.where(is_false("is_deleted"))
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("live_sum"))
    )
    inv = invoices.join(live, invoices["id"] == live["invoice_id"], "left")
    live_paid = F.coalesce(F.col("live_sum"), F.lit(0)).cast(MONEY_SUM)
    paid0 = F.coalesce(F.col("amount_paid"), F.lit(0))
    total0 = F.coalesce(F.col("total_amount"), F.lit(0))
    status = F.upper(F.trim("status"))
    paid_mismatch = paid0 != live_paid
    balance_mismatch = F.col("balance_amount").isNull() | (F.col("balance_amount") != total0 - paid0)
    status_mismatch = F.coalesce(
        ((status == "PAID") & (F.col("balance_amount") != 0))
        | (~F.coalesce(status == "PAID", F.lit(False)) & (F.col("balance_amount") == 0) & (F.col("total_amount") > 0)),
        F.lit(False),
    )
    out = inv.select(
        F.col("id").alias("invoice_id"),
        "total_amount",
        "amount_paid",
        "balance_amount",
        live_paid.alias("live_paid"),
        "status",
        paid_mismatch.alias("paid_mismatch"),
        balance_mismatch.alias("balance_mismatch"),
        status_mismatch.alias("status_mismatch"),
    )
    return out.where(F.col("paid_mismatch") | F.col("balance_mismatch") | F.col("status_mismatch"))
