"""The shared replay of payment requests, its next tables and its ledger, against a plain replay and across restarts."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake.operators import receivables_log as log
from ledgerlake.sources.tables import Tables
from tests import replay

FINAL = ("amount_paid", "balance_amount", "status", "approval_status", "live_payments", "live_payment_total")


def final_rows(df) -> dict:
    return {r["invoice_id"]: tuple(r[c] for c in FINAL) for r in df.collect()}


def test_created_payments_can_be_edited_and_reversed(spark, data_root):
    """Corrections name payments by the request that created them; the next payments table shows where they end."""
    root = os.path.join(data_root, "odd")
    erp = Tables(spark, root)
    requests = erp.api_requests.unionByName(erp.payment_corrections, allowMissingColumns=True)
    events = log.replay_payments(requests, erp.invoices, erp.payments)
    got = {r["id"]: (r["invoice_id"], r["amount"], r["is_deleted"]) for r in log.next_payments(erp.payments, events).collect()}
    _, _, payments = replay.receivables(root, ["api_requests", "payment_corrections"])
    assert got == {p["id"]: (p["invoice_id"], p["amount"], p["is_deleted"]) for p in payments.values()}
