"""Plain-Python replays of the request log, used as brute-force references in tests.

They read the parquet tables with pandas and apply each request in arrival
order, one at a time, exactly as the rules describe; no Spark is involved.
"""

from __future__ import annotations

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

CENT = Decimal("0.01")


def load(root: str, name: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
    df = df.astype(object).where(pd.notna(df), None)
    return df.to_dict("records")


def requests(root: str, method: str, route: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(load(root, "api_requests"), key=lambda r: r["seq"]):
        if r["method"] == method and r["route"] == route and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


def body(r: dict) -> dict:
    try:
        b = json.loads(r["body"], parse_float=Decimal) if r["body"] else {}
    except ValueError:
        return {}
    return b if isinstance(b, dict) else {}


def text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return str(float(v))
    return str(v)


def money(v):
    t = text(v)
    if t is None:
        return None
    try:
        return Decimal(t.strip()).quantize(CENT, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def like(pattern: str, value: str) -> bool:
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, re.S) is not None


def resolve_invoice(ref, invoices: list[dict]):
    if ref is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", ref.strip()):
        n = int(ref.strip())
        return n if any(i["id"] == n for i in invoices) else None
    hits = [i["id"] for i in invoices if i["invoice_number"] is not None and like(ref.lower(), i["invoice_number"].lower())]
    return min(hits) if hits else None


def dec(v):
    return Decimal("0.00") if v is None else Decimal(v)


def payment_posting(root: str) -> dict:
    invoices = load(root, "invoices")
    by_id = {i["id"]: i for i in invoices}
    state = {}
    out = {}
    for r in requests(root, "POST", "/api/payments"):
        b = body(r)
        ref = text(b.get("invoice_id")) if b.get("invoice_id") is not None else text(b.get("invoiceId"))
        inv_id = resolve_invoice(ref, invoices)
        amount = money(b.get("amount"))
        if inv_id is None:
            out[r["seq"]] = (None, False, None, None)
            continue
        inv = by_id[inv_id]
        st = state.setdefault(inv_id, {"paid": dec(inv["amount_paid"]), "balance": inv["balance_amount"], "total": dec(inv["total_amount"])})
        if amount is None or amount <= 0 or st["paid"] + amount > st["total"]:
            out[r["seq"]] = (inv_id, False, st["paid"], st["balance"])
            continue
        st["paid"] += amount
        st["balance"] = st["total"] - st["paid"]
        out[r["seq"]] = (inv_id, True, st["paid"], st["balance"])
    return out


def payment_reversal(root: str) -> dict:
    invoices = {i["id"]: i for i in load(root, "invoices")}
    payments = {p["id"]: p for p in load(root, "payments")}
    reversed_, paid, out = set(), {}, {}
    for r in requests(root, "DELETE", "/api/payments/:id"):
        t = (r["target_id"] or "").strip()
        pid = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and int(t) > 0 else None
        p = payments.get(pid)
        if p is None or p["is_deleted"] is not False or pid in reversed_ or p["invoice_id"] not in invoices:
            out[r["seq"]] = (False, None)
            continue
        reversed_.add(pid)
        inv = invoices[p["invoice_id"]]
        cur = paid.get(inv["id"], dec(inv["amount_paid"]))
        cur = max(Decimal("0.00"), cur - dec(p["amount"]))
        paid[inv["id"]] = cur
        out[r["seq"]] = (True, cur)
    return out


def payment_amendment(root: str) -> dict:
    invoices = {i["id"]: i for i in load(root, "invoices")}
    payments = {p["id"]: p for p in load(root, "payments")}
    paid, amounts, out = {}, {}, {}
    for r in requests(root, "PUT", "/api/payments/:id"):
        t = (r["target_id"] or "").strip()
        pid = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
        p = payments.get(pid)
        if p is None or p["is_deleted"] is not False or p["invoice_id"] not in invoices:
            out[r["seq"]] = (False, None)
            continue
        b = body(r)
        new = money(b.get("amount"))
        if new is not None and new < 0:
            out[r["seq"]] = (False, None)
            continue
        inv = invoices[p["invoice_id"]]
        old = amounts.get(pid, p["amount"])
        amount = old if new is None or new == 0 else new
        cur = paid.get(inv["id"], dec(inv["amount_paid"])) - dec(old) + dec(amount)
        if cur > dec(inv["total_amount"]):
            out[r["seq"]] = (False, None)
            continue
        paid[inv["id"]] = cur
        amounts[pid] = amount
        out[r["seq"]] = (True, cur)
    return out


def _whole_number(value) -> int | None:
    try:
        number = Decimal(str(value).strip())
        return int(number) if number == int(number) else None
    except (InvalidOperation, ValueError, OverflowError):
        return None


def _money(value) -> Decimal | None:
    try:
        return Decimal(str(value).strip()).quantize(CENT, ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None


def credit_payment_posting(root: str) -> dict[int, tuple]:
    """seq -> (accepted, reason, paid_after, status_after, approval_after)."""
    invoices = {r["id"]: r for r in load(root, "invoices")}
    limits = {r["id"]: r["credit_limit"] for r in load(root, "client_accounts") if r["credit_limit"] is not None}
    paid = {i: r["amount_paid"] or Decimal(0) for i, r in invoices.items()}
    balance = {i: r["balance_amount"] or Decimal(0) for i, r in invoices.items()}
    owed: dict = {}
    for i, r in invoices.items():
        if r["client_id"] is not None:
            owed[r["client_id"]] = owed.get(r["client_id"], 0) + balance[i]
    out = {}
    for r in requests(root, "POST", "/api/v1/credit-control/payments"):
        b = body(r)
        i, amount = _whole_number(b.get("invoiceId")), _money(b.get("amount"))
        invoice = invoices.get(i)
        reason = None
        if invoice is None:
            reason = "invoice_not_found"
        elif invoice["division"] is None or invoice["division"] != r["user_division"]:
            reason = "division_mismatch"
        elif amount is None or amount <= 0:
            reason = "invalid_amount"
        elif (invoice["total_amount"] or 0) - paid[i] - amount < -CENT:
            reason = "overpayment"
        if reason:
            out[r["seq"]] = (False, reason, None, None, None)
            continue
        paid[i] += amount
        left = (invoice["total_amount"] or 0) - paid[i]
        client = invoice["client_id"]
        if client is not None:
            owed[client] += left - balance[i]
        balance[i] = left
        over = client in limits and owed[client] > limits[client]
        out[r["seq"]] = (True, None, paid[i], "PAID" if left <= CENT else "PARTIAL", "pending" if over else "approved")
    return out


def quotation_statuses(root: str) -> dict[int, tuple]:
    """seq -> (accepted, status_after) of quotation creates and updates."""
    quotations = {r["id"]: r for r in load(root, "quotations")}
    status = {i: r["status"] for i, r in quotations.items()}
    total = {i: r["total_amount"] for i, r in quotations.items()}
    clients = {r["id"] for r in load(root, "erp_users") if r["role"] == "CLIENT"}
    accounts = sorted(load(root, "client_accounts"), key=lambda r: r["id"])
    users = {r["id"]: r["user_id"] for r in accounts}
    by_id = {r["id"]: r["credit_limit"] for r in accounts}
    by_user: dict = {}
    for r in accounts:
        if r["user_id"] is not None:
            by_user.setdefault(r["user_id"], r["credit_limit"])
    owed: dict = {}
    for r in load(root, "invoices"):
        if r["client_id"] is not None and r["status"] is not None and r["status"] != "PAID":
            owed[r["client_id"]] = owed.get(r["client_id"], 0) + (r["balance_amount"] or 0)

    def over(x, amount) -> bool:
        limit = by_user[x] if x in by_user else by_id.get(x)
        keys = {k for k in (x, users.get(x)) if k is not None}
        return sum(owed.get(k, 0) for k in keys) + (amount or 0) > (Decimal(10000) if limit is None else limit)

    out = {}
    log = requests(root, "POST", "/api/quotations") + requests(root, "PUT", "/api/quotations/:id")
    for r in sorted(log, key=lambda r: r["seq"]):
        b = body(r)
        asked = None if b.get("status") is None else str(b["status"]).upper()
        amount = _money(b.get("total_amount"))
        if r["method"] == "POST":
            x = _whole_number(b.get("client_id"))
            if x is None:
                out[r["seq"]] = (False, None)
                continue
            x = x if x in clients else users.get(x) or x
            after = asked or "PENDING_APPROVAL"
            out[r["seq"]] = (True, "PENDING_APPROVAL" if after == "APPROVED" and over(x, amount) else after)
            continue
        i = _whole_number(r["target_id"])
        quotation, client = quotations.get(i), r["role"] == "CLIENT"
        if quotation is None or client and (asked is None or quotation["client_id"] is None or quotation["client_id"] != r["user_id"]):
            out[r["seq"]] = (False, None)
            continue
        if amount is not None:
            total[i] = amount
        after = status[i] if asked is None else asked
        if after == "APPROVED" and not client and status[i] != "APPROVED" and over(quotation["client_id"], total[i]):
            after = "PENDING_APPROVAL"
        status[i] = after
        out[r["seq"]] = (True, after)
    return out


def _target(r: dict) -> int | None:
    found = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", r["target_id"] or "")
    return int(found[1]) if found else None


def credit_limit_decisions(root: str) -> dict[int, tuple]:
    """client -> (new limit, seq of the deciding request)."""
    owners = {int(q["id"]): (int(a["id"]), q["amount"]) for a in load(root, "client_accounts") for q in a["credit_requests"]}
    limits = {}
    for r in requests(root, "PUT", "/api/credit-requests/:id"):
        if body(r).get("approval_status") == "approved" and _target(r) in owners:
            client, amount = owners[_target(r)]
            limits[client] = (amount, r["seq"])
    return limits


def invoice_status_updates(root: str) -> dict[int, tuple]:
    """invoice -> (status, paid amount, balance) after its last accepted request."""
    totals = {int(i["id"]): dec(i["total_amount"]) for i in load(root, "invoices")}
    states = {}
    for r in requests(root, "PATCH", "/api/invoices/:id/status"):
        status = text(body(r).get("status"))
        if status and _target(r) in totals:
            total = totals[_target(r)]
            states[_target(r)] = (status, total, 0) if status.upper() == "PAID" else (status, 0, total)
    return states


def all_requests(root: str, tables: list[str]) -> list[dict]:
    seen = {r["request_id"]: r for name in tables for r in load(root, name)}
    return sorted(seen.values(), key=lambda r: r["seq"])


def receivables(root: str, tables: list[str] = ["api_requests"]) -> tuple[dict, list, dict]:
    """All payment-changing requests on one state: final invoices, ledger rows (seq, type, reference, client, amount), and payments."""
    invoices = {i["id"]: i for i in load(root, "invoices")}
    listed = list(invoices.values())
    payments = {p["id"]: p for p in load(root, "payments")}
    limits = {a["id"]: a["credit_limit"] for a in load(root, "client_accounts") if a["credit_limit"] is not None}
    exposure: dict = {}
    for i in listed:
        exposure[i["client_id"]] = exposure.get(i["client_id"], 0) + dec(i["balance_amount"])
    touched, ledger, numbers = set(), [], {}

    def settle(inv, paid, status):
        balance = dec(inv["total_amount"]) - paid
        exposure[inv["client_id"]] += balance - dec(inv["balance_amount"])
        inv.update(amount_paid=paid, balance_amount=balance, status=status)
        touched.add(inv["id"])

    def by_amount(inv, paid, nothing):
        return nothing if paid == 0 else "PARTIAL" if paid < dec(inv["total_amount"]) else "PAID"

    for r in all_requests(root, tables):
        b, call = body(r), (r["method"], r["route"])
        amount, seq = money(b.get("amount")), r["seq"]
        if call == ("POST", "/api/payments"):
            ref = text(b.get("invoice_id")) if b.get("invoice_id") is not None else text(b.get("invoiceId"))
            if ref not in numbers:
                numbers[ref] = resolve_invoice(ref, listed)
            inv = invoices.get(numbers[ref])
            if inv is None or amount is None or amount <= 0 or dec(inv["amount_paid"]) + amount > dec(inv["total_amount"]):
                continue
            paid = dec(inv["amount_paid"]) + amount
            settle(inv, paid, by_amount(inv, paid, "UNPAID"))
            payments[seq] = {"id": seq, "invoice_id": inv["id"], "amount": amount, "is_deleted": False}
            ledger.append((seq, "PAYMENT", str(seq), inv["client_id"], amount))
        elif call == ("POST", "/api/v1/credit-control/payments"):
            try:
                inv = invoices.get(Decimal((text(b.get("invoiceId")) or "").strip()))
            except InvalidOperation:
                inv = None
            if inv is None or inv["division"] is None or inv["division"] != r["user_division"] or amount is None or amount <= 0:
                continue
            balance = dec(inv["total_amount"]) - dec(inv["amount_paid"]) - amount
            if balance < -CENT:
                continue
            settle(inv, dec(inv["amount_paid"]) + amount, "PAID" if balance <= CENT else "PARTIAL")
            limit = limits.get(inv["client_id"])
            inv["approval_status"] = "pending" if limit is not None and exposure[inv["client_id"]] > limit else "approved"
            payments[seq] = {"id": seq, "invoice_id": inv["id"], "amount": amount, "is_deleted": False}
            ledger.append((seq, "CREDIT_PAYMENT", str(inv["id"]), inv["client_id"], amount))
        elif r["route"] == "/api/payments/:id" and r["method"] in ("PUT", "DELETE"):
            t = (r["target_id"] or "").strip()
            p = payments.get(int(t)) if re.fullmatch(r"[+-]?[0-9]+", t) else None
            inv = invoices.get(p["invoice_id"]) if p else None
            if inv is None or p["is_deleted"] is not False:
                continue
            old = p["amount"]
            if r["method"] == "DELETE":
                p["is_deleted"] = True
                paid = max(Decimal(0), dec(inv["amount_paid"]) - old)
                ledger.append((seq, "PAYMENT_REVERSAL", t, inv["client_id"], old))
            else:
                new = amount or old
                paid = dec(inv["amount_paid"]) - old + new
                if new < 0 and amount is not None or paid > dec(inv["total_amount"]):
                    continue
                p["amount"] = new
                ledger += [(seq, "PAYMENT_UPDATE_REVERSAL", t, inv["client_id"], old), (seq, "PAYMENT_UPDATED", t, inv["client_id"], new)]
            settle(inv, paid, by_amount(inv, paid, "PENDING"))
        elif call == ("PATCH", "/api/invoices/:id/status"):
            t = (r["target_id"] or "").strip()
            inv = invoices.get(int(t)) if re.fullmatch(r"[+-]?[0-9]+", t) else None
            status = text(b.get("status"))
            if inv is not None and status:
                settle(inv, dec(inv["total_amount"]) if status.upper() == "PAID" else Decimal(0), status)
    live: dict = {}
    for p in payments.values():
        if p["is_deleted"] is False:
            n, total = live.get(p["invoice_id"], (0, 0))
            live[p["invoice_id"]] = (n + 1, total + p["amount"])
    columns = ("amount_paid", "balance_amount", "status", "approval_status")
    finals = {i: (*(invoices[i][c] for c in columns), *live.get(i, (0, 0))) for i in touched}
    return finals, ledger, payments


def activity_entries(root: str) -> set:
    """(seq, user, action, module, entity type, entity id) of every accepted change and posted activity, without payments."""
    found = set()
    invoices = {i["id"] for i in load(root, "invoices")}
    expenses = {e["id"] for e in load(root, "internal_expenses")}
    targets = {"INVOICE": set(invoices), "EXPENSE": expenses, "QUOTATION": {q["id"] for q in load(root, "quotations")}}
    for r in all_requests(root, ["api_requests"]):
        b, call, seq, user = body(r), (r["method"], r["route"]), r["seq"], r["user_id"]
        t = (r["target_id"] or "").strip()
        target = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None

        def shares():
            given = b.get("allocations")
            given = given if isinstance(given, list) else []
            return [(text(s.get("division")), text(s.get("percentage"))) for s in given]

        def whole(parts):
            try:
                return sum(Decimal(p) for _, p in parts) == 100 and len({d for d, _ in parts}) == len(parts)
            except (InvalidOperation, TypeError):
                return False

        if call == ("POST", "/api/invoices"):
            client, total = (text(b.get("client_id")) or "").strip(), money(b.get("total_amount"))
            if re.fullmatch(r"[+-]?[0-9]+", client) and text(b.get("invoice_date")) and text(b.get("due_date")) and total:
                found.add((seq, user, "CREATE_INVOICE", "INVOICE", None, None))
        elif call == ("DELETE", "/api/invoices/:id") and target in invoices:
            invoices.remove(target)
            found.add((seq, user, "DELETE_INVOICE", "INVOICE", None, None))
        elif call == ("POST", "/api/v1/expenses"):
            total, split = money(b.get("totalAmount")), text(b.get("allocationType")) != "SMART" or whole(shares())
            allowed = r["role"] != "CLIENT" and (r["role"] != "PROJECT_MANAGER" or b.get("expenseType") == "project")
            if allowed and text(b.get("category")) and total is not None and total > 0 and split:
                found.add((seq, user, "CREATE_EXPENSE", "EXPENSE", "EXPENSE", str(seq)))
        elif r["method"] == "PUT" and r["route"] in ("/api/v1/expenses/:expenseId/approve", "/api/v1/expenses/:expenseId/reject"):
            approve = r["route"].endswith("approve")
            if r["role"] in ("ADMIN", "SUPER_ADMIN") and target in expenses and not (approve and shares() and not whole(shares())):
                found.add((seq, user, "APPROVE_EXPENSE" if approve else "REJECT_EXPENSE", "EXPENSE", "EXPENSE", str(target)))
        elif call == ("POST", "/api/approvals/process"):
            kind, status, entity = text(b.get("entityType")), text(b.get("status")), (text(b.get("entityId")) or "").strip()
            if status is not None and re.fullmatch(r"[+-]?[0-9]+", entity) and int(entity) in targets.get(kind, ()):
                found.add((seq, user, f"DECISION_{status}", "APPROVAL", kind, str(int(entity))))
        elif call == ("POST", "/api/activities") and text(b.get("action")) and text(b.get("module")):
            found.add((seq, user, text(b["action"]), text(b["module"]), None, None))
    return found
