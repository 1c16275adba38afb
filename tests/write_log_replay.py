"""A plain-Python replay of the whole write log on one state of all tables, one request after another."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

from tests.replay import CENT, all_requests, body, dec, like, load, money, text

SHOWN = {
    "invoices": ("status", "approval_status", "balance_amount"), "payments": (None, None, "amount"), "internal_expenses": (None, "approval_status", "total_amount"),
    "quotations": ("status", None, "total_amount"), "boqs": ("status", None, "total_amount"), "projects": ("status", None, "contract_value"),
    "leads": ("status", None, None), "client_accounts": ("status", None, "credit_limit"),
}
STAGES = ["New", "Contacted", "Follow-up", "Converted", "Lost"]
BOQ_STAFF = {("PENDING", "UNDER PROCESS"), ("UNDER PROCESS", "APPROVED")}
BOQ_MOVES = {"ADMIN": BOQ_STAFF, "ACCOUNTS": BOQ_STAFF, "PROJECT_MANAGER": BOQ_STAFF, "CLIENT": {("UNDER PROCESS", "APPROVED"), ("UNDER PROCESS", "REJECTED")}}


def number(value) -> int | None:
    found = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text(value) or "")
    return int(found[1]) if found else None


def split_is_valid(shares) -> bool:
    shares = shares if isinstance(shares, list) else []
    parts = [money(s.get("percentage")) for s in shares]
    return None not in parts and sum(parts) == 100 and len({s.get("division") for s in shares}) == len(shares)


class State:
    def __init__(self, root: str):
        self.tables = {name: {r["id"]: r for r in load(root, name)} for name in SHOWN}
        self.stored = {name: set(rows) for name, rows in self.tables.items()}
        self.clients = {u["id"] for u in load(root, "erp_users") if u["role"] == "CLIENT"}
        self.credit_requests = {e["id"]: (a["id"], e["amount"]) for a in self.tables["client_accounts"].values() for e in (a["credit_requests"] if a["credit_requests"] is not None else [])}
        self.accounts_of = defaultdict(list)
        for a in self.tables["client_accounts"].values():
            if a["user_id"] is not None:
                self.accounts_of[a["user_id"]].append(a["id"])
        for lead in self.tables["leads"].values():
            lead["followed_up"] = lead["follow_ups"] is not None and len(lead["follow_ups"]) > 0
        series = re.compile(r"(TRD-INV|CON-INV)-([0-9]+)")
        self.last = defaultdict(int)
        for i in self.tables["invoices"].values():
            if found := series.fullmatch(i["invoice_number"] or ""):
                self.last[found[1]] = max(self.last[found[1]], int(found[2]))

    def shown(self, table: str, row_id: int) -> tuple:
        row = self.tables[table].get(row_id)
        return (None, None, None) if row is None else tuple(row[c] if c else None for c in SHOWN[table])

    def find(self, table: str, target) -> dict | None:
        return self.tables[table].get(number(target))

    def owed(self, x) -> Decimal:
        account = self.tables["client_accounts"].get(x)
        keys = {x, account and account["user_id"]} - {None}
        return sum((dec(i["balance_amount"]) for i in self.tables["invoices"].values() if i["client_id"] in keys and i["status"] not in (None, "PAID")), Decimal(0))

    def limit(self, x) -> Decimal:
        accounts = self.tables["client_accounts"]
        account = accounts[min(self.accounts_of[x])] if x in self.accounts_of else accounts.get(x)
        return Decimal(10000) if account is None or account["credit_limit"] is None else account["credit_limit"]

    def user_of(self, x: int) -> int:
        account = self.tables["client_accounts"].get(x)
        return x if x in self.clients or account is None or account["user_id"] is None else account["user_id"]

    def invoice_named(self, ref: str | None) -> dict | None:
        if ref is None:
            return None
        if number(ref) is not None:
            return self.find("invoices", ref)
        named = [i for i, r in self.tables["invoices"].items() if r["invoice_number"] is not None and like(ref.lower(), r["invoice_number"].lower())]
        return self.tables["invoices"][min(named)] if named else None


def touched_by(s: State, r: dict) -> list[tuple[str, int]] | None:
    """Apply one request; the rows it touched, or None if it is refused."""
    b, seq, method, route, t = body(r), r["seq"], r["method"], r["route"], s.tables
    entity, amount = route.split("/")[2], money(b.get("amount"))

    if method == "DELETE" and entity != "payments":
        row = s.find(entity, r["target_id"])
        if row is None:
            return None
        del t[entity][row["id"]]
        gone = [p for p, v in t["payments"].items() if v["invoice_id"] == row["id"]] if entity == "invoices" else []
        for p in gone:
            del t["payments"][p]
        return [(entity, row["id"]), *(("payments", p) for p in gone)]

    if (method, route) == ("POST", "/api/invoices"):
        x, total = number(b.get("client_id")), money(b.get("total_amount"))
        if x is None or not text(b.get("invoice_date")) or not text(b.get("due_date")) or not total:
            return None
        given, balance = text(b.get("invoice_number")), money(b.get("balance_amount"))
        if not given:
            prefix = "TRD-INV" if (text(b.get("division")) or "").strip().upper() == "TRADING" else "CON-INV"
            s.last[prefix] += 1
            given = f"{prefix}-{s.last[prefix]:03d}"
        approval = "pending" if s.owed(x) + total > s.limit(x) else text(b.get("approval_status")) or "approved"
        t["invoices"][seq] = dict(id=seq, invoice_number=given, client_id=s.user_of(x), division=text(b.get("division")), total_amount=total, amount_paid=Decimal(0),
                                  balance_amount=total if balance is None else balance, status=text(b.get("status")) or "DRAFT", approval_status=approval)
        return [("invoices", seq)]

    if entity == "payments" or route == "/api/v1/credit-control/payments" or route == "/api/invoices/:id/status":
        return payment(s, r, b, amount)

    if route == "/api/approvals/process":
        table = {"INVOICE": "invoices", "QUOTATION": "quotations", "EXPENSE": "internal_expenses"}.get(b.get("entityType"))
        row, status = table and s.find(table, b.get("entityId")), text(b.get("status"))
        if not row or status is None:
            return None
        row["status" if table == "quotations" else "approval_status"] = status
        return [(table, row["id"])]

    if route == "/api/boqs/:id/status":
        row, wanted, role = s.find("boqs", r["target_id"]), text(b.get("status")), (r["role"] or "").strip().upper()
        if row is None or wanted is None or role != "SUPER_ADMIN" and ((row["status"] or "").strip().upper(), wanted.strip().upper()) not in BOQ_MOVES.get(role, ()):
            return None
        row["status"] = wanted
        return [("boqs", row["id"])]

    if (method, route) == ("PUT", "/api/projects/:id"):
        row = s.find("projects", r["target_id"])
        if row is None or r["role"] == "PROJECT_MANAGER" and (row["manager_id"] is None or row["manager_id"] != r["user_id"]):
            return None
        row.update({k: f(b[k]) for k, f in (("status", text), ("contract_value", money)) if k in b})
        return [("projects", row["id"])]

    if entity == "leads":
        lead = s.find("leads", r["target_id"])
        if lead is None:
            return None
        if route.endswith("/follow-up"):
            lead["followed_up"] = True
            lead["status"] = "Follow-up" if lead["status"] in ("New", "Contacted") else lead["status"]
            return [("leads", lead["id"])]
        if route.endswith("/status"):
            at, wanted = STAGES.index(lead["status"]) if lead["status"] in STAGES else -1, text(b.get("status"))
            if wanted != "Lost" and (wanted not in STAGES or STAGES.index(wanted) != at + 1 or wanted == "Converted" and not lead["followed_up"]):
                return None
            lead["status"] = wanted
            return [("leads", lead["id"])]
        taken = lead["email"] is not None and any(a["email"] == lead["email"] for a in t["client_accounts"].values())
        if lead["status"] == "Converted" or not lead["followed_up"] or taken:
            return None
        lead["status"] = "Converted"
        t["client_accounts"][seq] = dict(id=seq, email=lead["email"], user_id=None, status="Active", credit_limit=Decimal(0))
        return [("leads", lead["id"]), ("client_accounts", seq)]

    if entity == "credit-requests":
        if method == "POST":
            account = s.find("client_accounts", b.get("client_id"))
            if account is None:
                return None
            s.credit_requests[seq] = account["id"], amount
            return [("client_accounts", account["id"])]
        asked, decision = s.credit_requests.get(number(r["target_id"])), b.get("approval_status")
        if asked is None or decision not in ("approved", "rejected"):
            return None
        if decision == "approved":
            t["client_accounts"][asked[0]]["credit_limit"] = asked[1]
        return [("client_accounts", asked[0])]

    if entity == "quotations":
        return quotation(s, r, b)
    return expense(s, r, b)


def payment(s: State, r: dict, b: dict, amount: Decimal | None) -> list | None:
    invoices, payments, seq, method, touched = s.tables["invoices"], s.tables["payments"], r["seq"], r["method"], []
    if method == "PATCH":
        inv, status = s.find("invoices", r["target_id"]), text(b.get("status"))
        if inv is None or not status:
            return None
        paid = dec(inv["total_amount"]) if status.upper() == "PAID" else Decimal(0)
    elif method == "POST":
        credit = r["route"] != "/api/payments"
        if credit:
            try:
                inv = invoices.get(Decimal((text(b.get("invoiceId")) or "").strip()))
            except InvalidOperation:
                inv = None
            if inv is not None and (inv["division"] is None or inv["division"] != r["user_division"]):
                return None
        else:
            inv = s.invoice_named(text(b.get("invoice_id")) if b.get("invoice_id") is not None else text(b.get("invoiceId")))
        if inv is None or amount is None or amount <= 0:
            return None
        paid, total = dec(inv["amount_paid"]) + amount, dec(inv["total_amount"])
        if paid > total + (CENT if credit else 0):
            return None
        status = "PAID" if total - paid <= (CENT if credit else 0) else "PARTIAL"
        payments[seq] = dict(id=seq, invoice_id=inv["id"], amount=amount, is_deleted=False)
        touched.append(("payments", seq))
    else:
        p = s.find("payments", r["target_id"])
        inv = invoices.get(p["invoice_id"]) if p else None
        if inv is None or p["is_deleted"] is not False:
            return None
        paid, total = dec(inv["amount_paid"]) - p["amount"], dec(inv["total_amount"])
        if method == "DELETE":
            paid, p["is_deleted"] = max(Decimal(0), paid), True
        else:
            new = amount or p["amount"]
            if amount is not None and amount < 0 or paid + new > total:
                return None
            paid, p["amount"] = paid + new, new
        status = "PENDING" if paid == 0 else "PARTIAL" if paid < total else "PAID"
        touched.append(("payments", p["id"]))
    inv.update(amount_paid=paid, balance_amount=dec(inv["total_amount"]) - paid, status=status)
    if r["route"] == "/api/v1/credit-control/payments":
        account = s.tables["client_accounts"].get(inv["client_id"])
        total = sum(dec(i["balance_amount"]) for i in invoices.values() if i["client_id"] == inv["client_id"])
        inv["approval_status"] = "pending" if account and account["credit_limit"] is not None and total > account["credit_limit"] else "approved"
    return [("invoices", inv["id"]), *touched]


def quotation(s: State, r: dict, b: dict) -> list | None:
    asked, total = text(b.get("status")), money(b.get("total_amount"))
    asked = None if asked is None else asked.upper()
    if r["method"] == "POST":
        x = number(b.get("client_id"))
        if x is None:
            return None
        row = dict(id=r["seq"], client_id=s.user_of(x), status=None, total_amount=None)
        after, free = "PENDING_APPROVAL" if asked is None else asked, False
    else:
        row, free = s.find("quotations", r["target_id"]), r["role"] == "CLIENT"
        if row is None or free and (asked is None or row["client_id"] is None or row["client_id"] != r["user_id"]):
            return None
        after = row["status"] if asked is None else asked
    total = row["total_amount"] if total is None else total
    if after == "APPROVED" and not free and row["status"] != "APPROVED" and s.owed(row["client_id"]) + (total or 0) > s.limit(row["client_id"]):
        after = "PENDING_APPROVAL"
    row.update(status=after, total_amount=total)
    s.tables["quotations"][row["id"]] = row
    return [("quotations", row["id"])]


def expense(s: State, r: dict, b: dict) -> list | None:
    expenses, shares, total = s.tables["internal_expenses"], b.get("allocations"), money(b.get("totalAmount"))
    if r["method"] == "POST":
        project = r["role"] != "PROJECT_MANAGER" or b.get("expenseType") == "project"
        if r["role"] == "CLIENT" or not project or not text(b.get("category")) or total is None or total <= 0 or b.get("allocationType") == "SMART" and not split_is_valid(shares):
            return None
        expenses[r["seq"]] = dict(id=r["seq"], is_deleted=False, total_amount=total, allocation_type=text(b.get("allocationType")), approval_status="PENDING_APPROVAL")
        return [("internal_expenses", r["seq"])]
    row = s.find("internal_expenses", r["target_id"])
    if row is None:
        return None
    if r["route"].endswith("/:expenseId"):
        kind = row["allocation_type"] if b.get("allocationType") is None else text(b["allocationType"])
        if row["is_deleted"] is not False or kind == "SMART" and not split_is_valid(shares):
            return None
        row.update(allocation_type=kind, total_amount=row["total_amount"] if total is None else total)
    elif r["role"] not in ("ADMIN", "SUPER_ADMIN") or r["route"].endswith("/approve") and shares and not split_is_valid(shares):
        return None
    else:
        row["approval_status"] = "APPROVED" if r["route"].endswith("/approve") else "REJECTED"
    return [("internal_expenses", row["id"])]


def replay(root: str) -> tuple[dict, set]:
    """(table, id) -> the final row of ``next_snapshot``, and the rows of ``record_history`` without times."""
    s = State(root)
    shown = {(table, i): s.shown(table, i) for table, rows in s.tables.items() for i in rows}
    history, last = set(), {}
    for r in all_requests(root, ["api_requests", "payment_corrections"]):
        for key in (touched_by(s, r) or []) if r["route"] != "/api/activities" else []:
            change = "deleted" if key[1] not in s.tables[key[0]] else "updated" if key in shown else "created"
            history.add((r["seq"], *key, change, shown.get(key, (None,) * 3), s.shown(*key)))
            shown[key], last[key] = s.shown(*key), r["seq"]
    finals = {}
    for (table, row_id), seq in last.items():
        stored, now = row_id in s.stored[table], row_id in s.tables[table]
        if stored or now:
            finals[table, row_id] = ("deleted" if not now else "updated" if stored else "created", *s.shown(table, row_id), seq)
    return finals, history
