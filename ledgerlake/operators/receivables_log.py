"""Every payment-changing request of the log, applied to one shared state.

Payments, credit-control payments, reversals, edits and invoice status changes
act on the same invoices: a payment that was accepted can be reversed later,
and whether the next one fits depends on all of them.  All five kinds are
therefore folded together, per invoice and in order of arrival.  A payment
that a request creates gets that request's ``seq`` as its id.

The result is one event per request.  Final states, the next tables and the
ledger are all derived from the events, so the fold runs once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY, MONEY_SUM, blank_to_null, first_present, is_false, json_money, json_text, try_long
from ledgerlake.functions.folds import exact_fold, last_by
from ledgerlake.operators.identity import resolve_invoice_refs
from ledgerlake.operators.payments import CENT, DEFAULT_DIVISION, ZERO, _status, with_credit_approval
from ledgerlake.session import written
from ledgerlake.sources.requests import without_copies

# Kind of change by method and route of the request.
ROUTES = {
    ("POST", "/api/payments"): "PAYMENT",
    ("POST", "/api/v1/credit-control/payments"): "CREDIT_PAYMENT",
    ("DELETE", "/api/payments/:id"): "REVERSAL",
    ("PUT", "/api/payments/:id"): "AMENDMENT",
    ("PATCH", "/api/invoices/:id/status"): "STATUS",
}
CREATING = ("PAYMENT", "CREDIT_PAYMENT")

_CARRIED = ["seq", "kind", "invoice_id", "payment_id", "client_id", "user_id", "division", "received_at"]
# What the rules read besides.
_READ = [
    "amount", "method", "notes", "status", "in_division", "named_later", "total_amount", "amount_paid", "balance_amount",
    "stored_amount", "stored_live", "stored_method", "stored_notes",
]
EVENT_SCHEMA = (
    "seq BIGINT, kind STRING, invoice_id BIGINT, payment_id BIGINT, client_id BIGINT, user_id BIGINT, division STRING, "
    "received_at TIMESTAMP_NTZ, accepted BOOLEAN, reason STRING, amount_before DECIMAL(15,2), amount DECIMAL(15,2), method STRING, "
    "notes STRING, paid_after DECIMAL(15,2), balance_after DECIMAL(15,2), status_after STRING, delta DECIMAL(15,2)"
)


@dataclass
class Payment:
    amount: Decimal
    live: bool
    method: str | None
    notes: str | None


@dataclass
class Receivable:
    """One invoice while its requests are applied; only payments that requests name are remembered."""

    total: Decimal
    paid: Decimal
    balance: Decimal
    payments: dict[int, Payment] = field(default_factory=dict)


def _create(invoice: Receivable, row: dict[str, Any]) -> str | dict[str, Any]:
    """A new payment; both routes differ in what they tolerate and how they name the invoice's status."""
    amount, by_credit_control = row["amount"], row["kind"] == "CREDIT_PAYMENT"
    if by_credit_control and not row["in_division"]:
        return "division_mismatch"
    if amount is None or amount <= 0:
        return "invalid_amount"
    paid = invoice.paid + amount
    balance = invoice.total - paid
    if balance < (-CENT if by_credit_control else ZERO):
        return "overpayment"
    if row["named_later"]:
        invoice.payments[row["payment_id"]] = Payment(amount, True, row["method"], row["notes"])
    status = ("PAID" if balance <= CENT else "PARTIAL") if by_credit_control else _status(paid, invoice.total, "UNPAID")
    return {"paid": paid, "status": status, "amount": amount, "method": row["method"], "notes": row["notes"]}


def _change(invoice: Receivable, row: dict[str, Any]) -> str | dict[str, Any]:
    """A reversal or an edit of a payment that is stored or was created earlier in the log."""
    payment = invoice.payments.get(row["payment_id"])
    if payment is None:
        if row["stored_amount"] is None:
            return "payment_not_found"
        payment = Payment(row["stored_amount"], row["stored_live"], row["stored_method"], row["stored_notes"])
    if not payment.live:
        return "not_live"
    if row["kind"] == "REVERSAL":
        now, paid = Payment(payment.amount, False, payment.method, payment.notes), max(ZERO, invoice.paid - payment.amount)
    else:
        if row["amount"] is not None and row["amount"] < 0:
            return "negative_amount"
        now = Payment(row["amount"] or payment.amount, True, row["method"] or payment.method, row["notes"] or payment.notes)
        paid = invoice.paid - payment.amount + now.amount
        if paid > invoice.total:
            return "exceeds_total"
    invoice.payments[row["payment_id"]] = now
    return {"paid": paid, "status": _status(paid, invoice.total, "PENDING"), "amount_before": payment.amount,
            "amount": now.amount if now.live else None, "method": now.method, "notes": now.notes}


def _set_status(invoice: Receivable, row: dict[str, Any]) -> str | dict[str, Any]:
    if not row["status"]:
        return "missing_status"
    return {"paid": invoice.total if row["status"].upper() == "PAID" else ZERO, "status": row["status"]}


_RULES = {"PAYMENT": _create, "CREDIT_PAYMENT": _create, "REVERSAL": _change, "AMENDMENT": _change, "STATUS": _set_status}


def _opened(row: dict[str, Any]) -> Receivable:
    return Receivable(row["total_amount"] or ZERO, row["amount_paid"] or ZERO, row["balance_amount"] or ZERO)


def _applied(invoice: Receivable, row: dict[str, Any]) -> dict[str, Any]:
    event = {name: row[name] for name in _CARRIED}
    result = _RULES[row["kind"]](invoice, row)
    if isinstance(result, str):
        return event | {"accepted": False, "reason": result, "amount": row["amount"]}
    balance = invoice.total - result["paid"]
    event |= {"accepted": True, "paid_after": result["paid"], "balance_after": balance, "status_after": result["status"], "delta": balance - invoice.balance}
    invoice.paid, invoice.balance = result["paid"], balance
    return event | {name: result.get(name) for name in ("amount_before", "amount", "method", "notes")}


def payment_changing_requests(requests: DataFrame) -> DataFrame:
    """The payment-changing requests, each once, with the fields their kinds read."""
    kind = F.coalesce(*(F.when((F.col("method") == m) & (F.col("route") == r), F.lit(k)) for (m, r), k in ROUTES.items()))
    picked = without_copies(requests.withColumn("kind", kind).where(F.col("kind").isNotNull()))
    number = F.trim(json_text("body", "invoiceId")).try_cast("decimal(38,6)")
    return picked.select(
        "seq", "kind", "user_id", "user_division", "received_at",
        try_long(F.col("target_id")).alias("target"),
        F.when(F.col("kind") == "PAYMENT", F.coalesce(json_text("body", "invoice_id"), json_text("body", "invoiceId"))).alias("reference"),
        F.when(number == F.floor(number), number.cast("bigint")).alias("invoice_no"),
        json_money("body", "amount").alias("amount"),
        first_present(json_text("body", "method")).alias("method"),
        first_present(json_text("body", "notes")).alias("notes"),
        json_text("body", "status").alias("status"),
        json_text("body", "division").alias("body_division"),
    )


def _references_over_time(asked: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each reference with the stored invoice it means, when that one is deleted, and the created invoice it means otherwise."""
    stored = resolve_invoice_refs(asked, invoices.where("created_seq IS NULL")).select("reference", F.col("invoice_id").alias("referred"))
    later = resolve_invoice_refs(asked, invoices.where("created_seq IS NOT NULL")).select("reference", F.col("invoice_id").alias("referred_later"))
    gone = invoices.where("deleted_seq IS NOT NULL").select(F.col("id").alias("referred"), F.col("deleted_seq").alias("gone"))
    return stored.join(gone, "referred", "left").join(later, "reference")


def replay_payments(requests: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """One event per payment-changing request, accepted or refused with a reason.

    ``delta`` is the change of the invoice's balance, ``amount_before`` and
    ``amount`` are those of the payment (NULL once it is reversed).  Requests
    that name no existing invoice or payment have a NULL invoice_id.

    ``invoices`` may have the columns ``created_seq`` and ``deleted_seq``: an
    invoice then exists only for requests between the two, NULL meaning always.
    """
    asked = written(payment_changing_requests(requests))
    if "created_seq" not in invoices.columns:
        invoices = invoices.withColumns({"created_seq": F.lit(None).cast("bigint"), "deleted_seq": F.lit(None).cast("bigint")})
        by_reference = resolve_invoice_refs(asked, invoices).select("reference", F.col("invoice_id").alias("referred"), F.lit(None).cast("bigint").alias("referred_later"), F.lit(None).cast("bigint").alias("gone"))
    else:
        by_reference = _references_over_time(asked, invoices)
    direct = F.when(F.col("kind") == "CREDIT_PAYMENT", F.col("invoice_no")).when(F.col("kind") == "STATUS", F.col("target"))
    changes = F.col("kind").isin("REVERSAL", "AMENDMENT")

    named = asked.where(changes & F.col("target").isNotNull()).select(F.col("target").alias("payment_id")).distinct()
    referred = F.when(F.coalesce(F.col("seq") > F.col("gone"), F.lit(False)), F.col("referred_later")).otherwise(F.coalesce("referred", "referred_later"))
    opening = asked.where(~changes).join(by_reference, "reference", "left").select(
        "*", F.coalesce(referred, direct).alias("of_invoice"), F.when(F.col("kind").isin(*CREATING), F.col("seq")).alias("payment_id")
    ).join(named.withColumn("named_later", F.lit(True)), "payment_id", "left")

    created = opening.where(F.col("named_later")).select("payment_id", "of_invoice")
    stored = payments.select(
        F.col("id").alias("payment_id"), F.col("invoice_id").alias("of_invoice"), F.col("amount").alias("stored_amount"),
        is_false("is_deleted").alias("stored_live"), F.col("payment_method").alias("stored_method"), F.col("notes").alias("stored_notes"),
    )
    known = stored.unionByName(created, allowMissingColumns=True)
    changing = asked.where(changes).withColumn("payment_id", F.col("target")).join(known, "payment_id", "left")

    states = invoices.select(
        F.col("id").alias("invoice_id"), "total_amount", "amount_paid", "balance_amount", "client_id", F.col("division").alias("invoice_division"),
        "created_seq", "deleted_seq",
    )
    exists = F.coalesce(F.col("seq") > F.col("created_seq"), F.lit(True)) & F.coalesce(F.col("seq") < F.col("deleted_seq"), F.lit(True))
    staged = opening.unionByName(changing, allowMissingColumns=True).join(states, (F.col("of_invoice") == F.col("invoice_id")) & exists, "left")
    owner = F.upper(F.coalesce(blank_to_null("invoice_division"), blank_to_null("body_division"), F.lit(DEFAULT_DIVISION)))
    staged = staged.withColumns({
        "in_division": F.coalesce(F.col("invoice_division") == F.col("user_division"), F.lit(False)),
        "division": F.when(F.col("kind") == "PAYMENT", owner).when(F.col("kind") == "CREDIT_PAYMENT", F.col("user_division")),
    })
    events = exact_fold(staged.where(F.col("invoice_id").isNotNull()).select(*_CARRIED, *_READ), "invoice_id", "seq", _opened, _applied, EVENT_SCHEMA)
    reason = F.when(changes & F.col("of_invoice").isNull(), F.lit("payment_not_found")).when(
        (F.col("kind") == "PAYMENT") & F.col("reference").isNull(), F.lit("missing_reference")
    ).otherwise(F.lit("invoice_not_found"))
    lost = staged.where(F.col("invoice_id").isNull()).select(*_CARRIED, F.lit(False).alias("accepted"), reason.alias("reason"), "amount")
    return events.unionByName(lost, allowMissingColumns=True)


def final_receivables(events: DataFrame, invoices: DataFrame, payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The state of every invoice that an accepted request touched, after the last one."""
    accepted = events.where("accepted")
    last = last_by(accepted, "invoice_id", "seq", ["paid_after", "balance_after", "status_after"])
    judged = with_credit_approval(accepted, invoices, accounts).where(F.col("kind") == "CREDIT_PAYMENT")
    approvals = last_by(judged, "invoice_id", "seq", ["approval_after"]).drop("last_seq")

    live_change = F.when(F.col("kind").isin(*CREATING), 1).when(F.col("kind") == "REVERSAL", -1).otherwise(0)
    money_change = F.coalesce("amount", F.lit(0)) - F.coalesce("amount_before", F.lit(0))
    stored = payments.where(is_false("is_deleted")).select("invoice_id", F.lit(1).alias("n"), F.col("amount").cast(MONEY_SUM).alias("money"))
    moved = accepted.select("invoice_id", live_change.alias("n"), money_change.cast(MONEY_SUM).alias("money"))
    live = stored.unionByName(moved).groupBy("invoice_id").agg(F.sum("n").alias("live_payments"), F.sum("money").cast(MONEY_SUM).alias("live_payment_total"))

    before = invoices.select(F.col("id").alias("invoice_id"), "approval_status")
    return last.join(before, "invoice_id").join(approvals, "invoice_id", "left").join(live, "invoice_id").select(
        "invoice_id", F.col("paid_after").alias("amount_paid"), F.col("balance_after").alias("balance_amount"), F.col("status_after").alias("status"),
        F.coalesce("approval_after", "approval_status").alias("approval_status"), "live_payments", "live_payment_total",
    )


def next_invoices(invoices: DataFrame, finals: DataFrame) -> DataFrame:
    """``invoices`` with the payment state of :func:`final_receivables`; all other columns and rows stay."""
    replaced = ["amount_paid", "balance_amount", "status", "approval_status"]
    new = finals.select(F.col("invoice_id").alias("_id"), F.struct(*replaced).alias("_new"))
    both = invoices.join(new, F.col("id") == F.col("_id"), "left")
    return both.withColumns({c: F.when(F.col("_id").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in replaced}).drop("_id", "_new")


def next_payments(payments: DataFrame, events: DataFrame) -> DataFrame:
    """``payments`` after the accepted events: new ones appended, edited ones changed, reversed ones marked deleted."""
    made = F.col("kind").isin(*CREATING)
    now = F.struct(F.coalesce("amount", "amount_before").alias("amount"), (F.col("kind") == "REVERSAL").alias("is_deleted"), F.col("method"), F.col("notes"))
    changed = events.where(F.col("accepted") & F.col("payment_id").isNotNull()).groupBy(F.col("payment_id").alias("_id")).agg(
        F.max_by(now, "seq").alias("_now"), F.max(F.when(made, F.struct("invoice_id", "division", "received_at"))).alias("_made")
    )
    both = payments.join(changed, F.col("id") == F.col("_id"), "full")
    touched = F.col("_id").isNotNull()
    values = {
        "id": F.coalesce("id", "_id"),
        "invoice_id": F.coalesce("invoice_id", "_made.invoice_id"),
        "payment_date": F.coalesce("payment_date", F.col("_made.received_at").cast("date").cast(payments.schema["payment_date"].dataType)),
        "amount": F.when(touched, F.col("_now.amount")).otherwise(F.col("amount")).cast(MONEY),
        "payment_method": F.when(touched, F.col("_now.method")).otherwise(F.col("payment_method")),
        "notes": F.when(touched, F.col("_now.notes")).otherwise(F.col("notes")),
        "is_deleted": F.when(touched, F.col("_now.is_deleted")).otherwise(F.col("is_deleted")),
        "division": F.coalesce("division", "_made.division"),
        "created_at": F.coalesce("created_at", "_made.received_at"),
    }
    return both.select(*(values.get(c, F.col(c)).alias(c) for c in payments.columns))


def payment_ledger(events: DataFrame) -> DataFrame:
    """Two ledger rows for every amount that an accepted event posts: an edit posts its old and its new amount."""
    posting = {
        "PAYMENT": [("PAYMENT", "amount")],
        "CREDIT_PAYMENT": [("CREDIT_PAYMENT", "amount")],
        "REVERSAL": [("PAYMENT_REVERSAL", "amount_before")],
        "AMENDMENT": [("PAYMENT_UPDATE_REVERSAL", "amount_before"), ("PAYMENT_UPDATED", "amount")],
    }
    posts = F.coalesce(*(
        F.when(F.col("kind") == kind, F.array(*(F.struct(F.lit(name).alias("posted"), F.col(value).alias("value")) for name, value in entries)))
        for kind, entries in posting.items()
    ))
    reference = F.when(F.col("kind") == "CREDIT_PAYMENT", F.col("invoice_id")).otherwise(F.col("payment_id"))
    rows = events.where("accepted").select("seq", reference.cast("string").alias("reference_id"), "client_id", F.col("received_at").alias("created_at"), F.inline(posts))
    return both_legs(rows)


def both_legs(rows: DataFrame) -> DataFrame:
    """A debit and a credit row for each row with ``posted`` (the type) and ``value``."""
    zero, value = F.lit(0).cast(MONEY), F.col("value").cast(MONEY)
    legs = F.array(
        F.struct(F.concat("posted", F.lit("_DEBIT")).alias("reference_type"), value.alias("debit"), zero.alias("credit")),
        F.struct(F.concat("posted", F.lit("_CREDIT")).alias("reference_type"), zero.alias("debit"), value.alias("credit")),
    )
    return rows.select("seq", "reference_id", "client_id", "created_at", F.inline(legs)).select(
        "seq", "reference_type", "reference_id", "client_id", "debit", "credit", "created_at"
    )
