"""The whole write log, applied to one shared state of all business tables.

Requests of one route change what requests of others meet: a payment needs
its invoice, a conversion its follow-up, an approval the client's open
balance.  These dependencies have a direction, so no single loop over all
requests is needed.  The steps run one after another, each spread by record:

1. deletions, which only depend on what exists,
2. leads, the client accounts they become, and credit limits,
3. payments and invoice balances,
4. approvals that depend on a client's open balance and limit at that moment,
5. quotations and expenses.

Every step returns changes as :mod:`ledgerlake.operators.record_changes`
describes them, and refused requests as changes of the kind ``refused``.
A row that a request creates gets that request's ``seq`` as its id.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY, MONEY_SUM, first_present, has_key, is_false, json_money, json_text, try_long
from ledgerlake.functions.folds import exact_fold, range_buckets, running_sum
from ledgerlake.functions.numbering import highest_by_prefix, issue_numbers
from ledgerlake.operators.intake import QUOTATION_NUMBER_PREFIXES, quotation_requests, valid_invoices, with_invoice_numbers
from ledgerlake.operators.receivables import DEFAULT_CREDIT_LIMIT
from ledgerlake.operators.receivables_log import CREATING, replay_payments
from ledgerlake.operators.record_changes import CHANGE_COLUMNS, change, no_patch, record_history
from ledgerlake.operators.workflow import DELETE_ROUTES, body_shares, boq_status_changes, expense_intake, split_expense, stage_refusal
from ledgerlake.session import written
from ledgerlake.sources.requests import requests_for, without_copies

# What the steps read of a request.
REQUEST_FIELDS = ["seq", "received_at", "user_id", "role", "user_division", "method", "route", "target_id", "body"]
CHANGED_TABLES = ("invoices", "payments", "internal_expenses", "quotations", "boqs", "projects", "leads", "client_accounts")


def _never() -> Column:
    return F.lit(None).cast("bigint")


def _refused(rows: DataFrame, reason: Column | str = "reason") -> DataFrame:
    reason = F.col(reason) if isinstance(reason, str) else reason
    return change(rows.where(reason.isNotNull()), "", "seq", "refused", {"reason": reason}).withColumn("id", _never())


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (part.select(*CHANGE_COLUMNS) for part in parts))


def deletions(log: DataFrame, tables: dict[str, DataFrame], new_invoices: DataFrame) -> DataFrame:
    """(entity, id, deleted_seq) of every invoice, lead, project and BOQ that a request deletes."""
    asked = requests_for(log, "DELETE", tuple(DELETE_ROUTES)).select("seq", F.split("route", "/")[2].alias("entity"), try_long(F.col("target_id")).alias("id"))
    known = [tables[name].select(F.lit(name).alias("entity"), "id", _never().alias("created_seq")) for name in DELETE_ROUTES.values()]
    known.append(new_invoices.select(F.lit("invoices").alias("entity"), F.col("seq").alias("id"), F.col("seq").alias("created_seq")))
    found = asked.join(reduce(DataFrame.unionByName, known), ["entity", "id"]).where("created_seq IS NULL OR created_seq < seq")
    return found.groupBy("entity", "id").agg(F.min("seq").alias("deleted_seq"))


def before_deletion(log: DataFrame, deleted: DataFrame) -> DataFrame:
    """``log`` without requests whose target was deleted before they arrived."""
    aimed = log.where("target_id IS NOT NULL").select("seq", F.split("route", "/")[2].alias("entity"), try_long(F.col("target_id")).alias("id"))
    late = written(aimed.join(deleted, ["entity", "id"]).where("seq > deleted_seq").select("seq"))
    return log.join(late, "seq", "left_anti")


def boq_changes(log: DataFrame, boqs: DataFrame) -> DataFrame:
    moves = boq_status_changes(log, boqs)
    return _union([change(moves.where("accepted"), "boqs", "boq_id", "updated", {"status": F.col("status_after")}), _refused(moves)])


def project_changes(log: DataFrame, projects: DataFrame) -> DataFrame:
    known = projects.select(F.col("id").alias("project_id"), "manager_id")
    asked = requests_for(log, "PUT", "/api/projects/:id").withColumn("target", try_long(F.col("target_id")))
    rows = asked.join(known, F.col("target") == F.col("project_id"), "left")
    foreign = (F.col("role") == "PROJECT_MANAGER") & ~F.coalesce(F.col("manager_id") == F.col("user_id"), F.lit(False))
    rows = rows.withColumn("reason", F.when(F.col("project_id").isNull(), F.lit("project_not_found")).when(foreign, F.lit("not_manager")))
    patch = {"status": json_text("body", "status"), "contract_value": json_money("body", "contract_value"), "description": json_text("body", "description")}
    ok = rows.where("reason IS NULL")
    return _union([change(ok, "projects", "project_id", "updated", patch, {name: has_key("body", name) for name in patch}), _refused(rows)])


@dataclass
class Lead:
    status: str | None
    followed_up: bool


@dataclass
class Contact:
    """An e-mail address: whether a client account has it, and the leads that have it."""

    taken: bool
    leads: dict[int, Lead] = field(default_factory=dict)


def _lead_step(contact: Contact, row: dict[str, Any]) -> dict[str, Any]:
    lead = contact.leads.setdefault(row["lead_id"], Lead(row["stored_status"], row["followed_up"]))
    reason = None
    if row["kind"] == "follow_up":
        lead.status, lead.followed_up = "Follow-up" if lead.status in ("New", "Contacted") else lead.status, True
    elif row["kind"] == "stage":
        reason = stage_refusal(lead.status, row["wanted"], lead.followed_up)
        lead.status = lead.status if reason else row["wanted"]
    elif lead.status == "Converted":
        reason = "already_converted"
    elif not lead.followed_up:
        reason = "no_follow_up"
    elif contact.taken:
        reason = "email_exists"
    else:
        lead.status, contact.taken = "Converted", row["email"] is not None
    return {"seq": row["seq"], "kind": row["kind"], "lead_id": row["lead_id"], "reason": reason, "status": lead.status}


def lead_changes(log: DataFrame, leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Follow-ups, stage changes and conversions, with the client accounts that conversions create."""
    kinds = {("POST", "/api/leads/:id/follow-up"): "follow_up", ("PATCH", "/api/leads/:id/status"): "stage", ("POST", "/api/leads/:id/convert"): "convert"}
    asked = reduce(DataFrame.unionByName, (requests_for(log, *call).withColumn("kind", F.lit(kind)) for call, kind in kinds.items()))
    known = leads.select(
        F.col("id").alias("lead_id"), "name", "company", "email", "phone", "division", F.col("status").alias("stored_status"),
        (F.coalesce(F.size("follow_ups"), F.lit(0)) > 0).alias("followed_up"),
    )
    taken = accounts.where("email IS NOT NULL").select("email", F.lit(True).alias("taken")).distinct()
    rows = asked.select("seq", "kind", "user_id", "received_at", "body", try_long(F.col("target_id")).alias("target"))
    rows = written(rows.join(known, F.col("target") == F.col("lead_id"), "left"))
    found = rows.where("lead_id IS NOT NULL").join(taken, "email", "left").select(
        "seq", "kind", "lead_id", "email", "stored_status", "followed_up", "taken", json_text("body", "status").alias("wanted"),
        F.coalesce(F.concat(F.lit("e"), "email"), F.concat(F.lit("l"), F.col("lead_id").cast("string"))).alias("contact"),
    )
    schema = "seq BIGINT, kind STRING, lead_id BIGINT, reason STRING, status STRING"
    results = written(exact_fold(found, "contact", "seq", lambda row: Contact(bool(row["taken"])), _lead_step, schema))
    done = results.where("reason IS NULL").select("seq", F.col("status").alias("status_after")).join(rows, "seq")

    supplied = first_present(json_text("body", "next_follow_up_date"))
    note = F.to_json(F.struct(F.col("seq").alias("id"), "user_id", json_text("body", "note").alias("note"), supplied.alias("next_follow_up_date"), F.col("received_at").alias("created_at")))
    follow_up, stage = F.col("kind") == "follow_up", F.col("kind") == "stage"
    patch = {"status": F.col("status_after"), "next_follow_up_date": supplied, "follow_ups+": note, "reason_lost": json_text("body", "reason_lost")}
    only_if = {"next_follow_up_date": follow_up & supplied.try_cast("date").isNotNull(), "follow_ups+": follow_up, "reason_lost": stage}

    new = done.where(F.col("kind") == "convert").withColumn("prefix", F.when(F.col("division") == "Trading", F.lit("TRD")).otherwise(F.lit("CON")))
    last = highest_by_prefix(accounts, "client_code", ["TRD", "CON"])
    new = issue_numbers(range_buckets(new, "seq", "_sb"), "prefix", [F.col("seq").asc()], [F.col("_sb")], last, "client_code")
    account = {
        "name": F.coalesce(first_present("company"), F.col("name")), "email": F.col("email"), "phone": F.col("phone"), "division": F.col("division"),
        "contact_person": F.col("name"), "client_code": F.col("client_code"), "status": F.lit("Active"), "credit_limit": F.lit(0), "is_deleted": F.lit(False),
        "created_at": F.col("received_at"),
    }
    missing = rows.where("lead_id IS NULL").withColumn("reason", F.lit("lead_not_found"))
    return _union([change(done, "leads", "lead_id", "updated", patch, only_if), change(new, "client_accounts", "seq", "created", account), _refused(results), _refused(missing)])


def credit_request_changes(log: DataFrame, accounts: DataFrame, new_accounts: DataFrame) -> DataFrame:
    """Credit requests added to client accounts, and decisions on them; an approval replaces the credit limit."""
    posted = requests_for(log, "POST", "/api/credit-requests").select(
        "seq", "user_id", "received_at", try_long(json_text("body", "client_id")).alias("client"), json_money("body", "amount").alias("amount"), json_text("body", "reason").alias("why")
    )
    known = accounts.select(F.col("id").alias("client_id"), _never().alias("created_seq")).unionByName(new_accounts.select(F.col("id").alias("client_id"), F.col("id").alias("created_seq")))
    asked = posted.join(known, (F.col("client") == F.col("client_id")) & F.coalesce(F.col("created_seq") < F.col("seq"), F.lit(True)), "left")
    opened = asked.where("client_id IS NOT NULL").select("seq", "client_id", F.struct(
        F.col("seq").alias("id"), "amount", F.col("why").alias("reason"), F.lit("pending").alias("approval_status"), F.col("user_id").alias("requested_by"), F.col("received_at").alias("created_at")
    ).alias("entry"))
    stored = accounts.select(_never().alias("opened_seq"), F.col("id").alias("client_id"), F.explode("credit_requests").alias("entry"))
    entries = stored.unionByName(opened.withColumnRenamed("seq", "opened_seq"))
    decided = requests_for(log, "PUT", "/api/credit-requests/:id").select("seq", try_long(F.col("target_id")).alias("target"), json_text("body", "approval_status").alias("decision"))
    valid = F.col("decision").isin("approved", "rejected") & F.coalesce(F.col("opened_seq") < F.col("seq"), F.lit(True))
    decisions = decided.join(entries, (F.col("target") == F.col("entry.id")) & valid, "left")
    ok = decisions.where("client_id IS NOT NULL")
    patch = {"credit_requests+": F.to_json(F.col("entry").withField("approval_status", F.col("decision"))), "credit_limit": F.col("entry.amount")}
    return _union([
        change(opened, "client_accounts", "client_id", "updated", {"credit_requests+": F.to_json("entry")}),
        change(ok, "client_accounts", "client_id", "updated", patch, {"credit_limit": F.col("decision") == "approved"}),
        _refused(asked, F.when(F.col("client_id").isNull(), F.lit("client_not_found"))),
        _refused(decisions, F.when(F.col("client_id").isNull(), F.lit("no_such_decision"))),
    ])


@dataclass(frozen=True)
class CreditBook:
    """What clients owe and may owe at any moment of the log.

    ``stored`` has (k, open, total) for each client id: the balances of its
    invoices that are not paid, and of all.  ``moves`` has their changes
    (seq, k, open, total), and ``limits`` those of credit limits (seq, account_id, credit_limit).
    """

    accounts: DataFrame
    stored: DataFrame
    moves: DataFrame
    limits: DataFrame

    def owed(self, asked: DataFrame, value: str, after: bool) -> DataFrame:
        """(seq, owed): the sum of ``value`` over the clients ``k`` of each request, before or after the request itself."""
        zero = F.lit(0).cast(MONEY_SUM)
        moves = self.moves.select("seq", "k", F.col(value).cast(MONEY_SUM).alias("v"), (F.col("seq") * 2).alias("o"), F.lit(False).alias("asked"))
        points = asked.select("seq", "k", zero.alias("v"), (F.col("seq") * 2 + (1 if after else -1)).alias("o"), F.lit(True).alias("asked"))
        moved = running_sum(moves.unionByName(points), ["k"], "o", "v", "moved").where("asked")
        both = moved.join(self.stored.select("k", F.col(value).alias("at_first")), "k", "left")
        return both.groupBy("seq").agg(F.sum(F.coalesce("at_first", zero) + F.col("moved")).alias("owed"))

    def limit(self, asked: DataFrame) -> DataFrame:
        """(seq, credit_limit) of the account ``account_id`` when each request arrives; NULL if it has none."""
        so_far = Window.partitionBy("account_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        moves = self.limits.select("seq", "account_id", F.struct("credit_limit").alias("moved"), F.lit(False).alias("asked"))
        points = asked.where("account_id IS NOT NULL").select("seq", "account_id", F.lit(None).alias("moved"), F.lit(True).alias("asked"))
        rows = moves.unionByName(points).withColumn("moved", F.last("moved", ignorenulls=True).over(so_far)).where("asked")
        stored = self.accounts.select(F.col("id").alias("account_id"), F.col("credit_limit").alias("at_first"))
        return rows.join(stored, "account_id", "left").select("seq", F.when(F.col("moved").isNotNull(), F.col("moved.credit_limit")).otherwise(F.col("at_first")).alias("credit_limit"))

    def position(self, asked: DataFrame) -> DataFrame:
        """``asked`` (seq, x, ...) with the open balance and the limit of client ``x``, who may be a user or an account."""
        users = self.accounts.select(F.col("id").alias("x"), F.col("user_id").alias("x_user"))
        keys = asked.select("seq", "x").join(users, "x", "left").select("seq", F.explode(F.array_distinct(F.array_compact(F.array("x", "x_user")))).alias("k"))
        of_user = self.accounts.where("user_id IS NOT NULL").groupBy(F.col("user_id").alias("x")).agg(F.min("id").alias("of_user"))
        limits = self.limit(asked.select("seq", "x").join(of_user, "x", "left").select("seq", F.coalesce("of_user", "x").alias("account_id")))
        both = asked.join(self.owed(keys, "open", after=False), "seq", "left").join(limits, "seq", "left")
        return both.withColumns({"owed": F.coalesce("owed", F.lit(0)).cast(MONEY_SUM), "credit_limit": F.coalesce("credit_limit", F.lit(DEFAULT_CREDIT_LIMIT)).cast(MONEY)})


def _open_balance(values: str) -> Column:
    return F.when(F.col(f"{values}.status") != "PAID", F.coalesce(F.col(f"{values}.amount"), F.lit(0))).otherwise(0)


def credit_book(invoices: DataFrame, accounts: DataFrame, balances: DataFrame, clients: DataFrame, account_changes: DataFrame) -> CreditBook:
    """``balances`` are changes of invoices, ``clients`` (id, client_id) names the client of every invoice."""
    shown = F.struct("status", F.col("balance_amount").alias("amount"))
    stored = invoices.where("client_id IS NOT NULL").select(F.col("client_id").alias("k"), shown.alias("now")).groupBy("k").agg(
        F.sum(_open_balance("now")).cast(MONEY_SUM).alias("open"), F.sum(F.coalesce("now.amount", F.lit(0))).cast(MONEY_SUM).alias("total")
    )
    total = lambda values: F.coalesce(F.col(f"{values}.amount"), F.lit(0))
    history = record_history(balances, {"invoices": invoices}).join(clients.where("client_id IS NOT NULL"), "id")
    moves = history.select("seq", F.col("client_id").alias("k"), (_open_balance("new") - _open_balance("old")).alias("open"), (total("new") - total("old")).alias("total"))
    limits = account_changes.where((F.col("table_name") == "client_accounts") & F.map_contains_key("patch", F.lit("credit_limit"))).select(
        "seq", F.col("id").alias("account_id"), F.col("patch")["credit_limit"].cast(MONEY).alias("credit_limit")
    )
    return CreditBook(accounts, written(stored), written(moves), written(limits))


# Columns of a new invoice that are taken from the request as they are.
INVOICE_FIELDS = ["division", "client_name", "project_name", "invoice_date", "due_date", "subtotal", "tax_rate", "tax_amount", "discount", "invoice_type", "payment_terms", "notes", "manager_id"]
INVOICE_LINES = "array<struct<description:string,quantity:string,unit_price:string,amount:string>>"


def _new_invoice(rows: DataFrame) -> DataFrame:
    sent = F.from_json(F.get_json_object("body", "$.items"), INVOICE_LINES)
    lines = F.transform(sent, lambda e: F.struct(e["description"].alias("description"), e["quantity"].alias("quantity"), e["unit_price"].alias("unit_price"), e["amount"].alias("total")))
    patch = {name: json_text("body", name) for name in INVOICE_FIELDS} | {
        "invoice_number": F.col("invoice_number"), "client_id": F.col("client_user_id"), "total_amount": F.col("total_amount"), "amount_paid": F.lit(0),
        "balance_amount": F.col("balance_amount"), "status": F.col("status"), "is_deleted": F.lit(False), "created_at": F.col("received_at"), "items": F.to_json(lines),
    }
    return change(rows, "invoices", "seq", "created", patch)


def _payment_changes(events: DataFrame) -> list[DataFrame]:
    """Both sides of accepted payment events: the invoice and the payment."""
    done = events.where("accepted")
    settled = change(done, "invoices", "invoice_id", "updated", {"amount_paid": F.col("paid_after"), "balance_amount": F.col("balance_after"), "status": F.col("status_after")})
    values = {"amount": F.col("amount"), "payment_method": F.col("method"), "notes": F.col("notes")}
    made = values | {
        "invoice_id": F.col("invoice_id"), "division": F.col("division"), "payment_date": F.col("received_at").cast("date"), "created_at": F.col("received_at"), "is_deleted": F.lit(False)
    }
    kind = F.col("kind")
    return [
        settled, change(done.where(kind.isin(*CREATING)), "payments", "payment_id", "created", made),
        change(done.where(kind == "AMENDMENT"), "payments", "payment_id", "updated", values),
        change(done.where(kind == "REVERSAL"), "payments", "payment_id", "updated", {"is_deleted": F.lit(True)}),
    ]


def _decisions(log: DataFrame) -> DataFrame:
    return requests_for(log, "POST", "/api/approvals/process").select(
        "seq", json_text("body", "entityType").alias("entity_type"), try_long(json_text("body", "entityId")).alias("entity_id"), json_text("body", "status").alias("decision")
    )


def _quotation_step(quotation: dict[str, Any], row: dict[str, Any]) -> dict[str, Any]:
    result = {"seq": row["seq"], "kind": row["kind"], "id": row["id"]}
    if row["kind"] != "create" and not quotation["exists"]:
        return result | {"reason": "quotation_not_found"}
    if row["kind"] == "decision":
        quotation["status"] = row["asked"]
        return result | {"status": quotation["status"], "total": quotation["total"]}
    by_client = row["kind"] == "update" and row["role"] == "CLIENT"
    if by_client and row["asked"] is None:
        return result | {"reason": "missing_status"}
    if by_client and (row["x"] is None or row["x"] != row["user_id"]):
        return result | {"reason": "not_owner"}
    status = row["asked"]
    if status is None:
        status = "PENDING_APPROVAL" if row["kind"] == "create" else quotation["status"]
    total = quotation["total"] if row["body_total"] is None else row["body_total"]
    if status == "APPROVED" and quotation["status"] != "APPROVED" and not by_client and row["owed"] + (total or 0) > row["credit_limit"]:
        status = "PENDING_APPROVAL"
    quotation.update(exists=True, status=status, total=total)
    return result | {"status": status, "total": total}


def quotation_changes(log: DataFrame, quotations: DataFrame, accounts: DataFrame, users: DataFrame, book: CreditBook) -> DataFrame:
    """Quotations created, updated and decided on; approval waits while the client is over its credit limit."""
    asked = quotation_requests(log)
    client_users = users.where("role = 'CLIENT'").select(F.col("id").alias("x0"), F.lit(True).alias("is_user")).distinct()
    of_account = accounts.select(F.col("id").alias("x0"), F.col("user_id").alias("acct_user"))
    new = asked.where("kind = 'create'").join(client_users, "x0", "left").join(of_account, "x0", "left")
    new = written(new.withColumns({"id": F.col("seq"), "x": F.when(F.col("is_user"), F.col("x0")).otherwise(F.coalesce("acct_user", "x0"))}))
    ok = new.where("x IS NOT NULL")
    known = quotations.select("id", F.col("client_id").alias("x"), F.col("status").alias("stored_status"), F.col("total_amount").alias("stored_total"), F.lit(True).alias("stored"))
    known = known.unionByName(ok.select("id", "x"), allowMissingColumns=True)
    changing = asked.where("kind = 'update'").withColumn("id", F.col("qid")).unionByName(
        _decisions(log).where("entity_type = 'QUOTATION' AND decision IS NOT NULL").select("seq", F.lit("decision").alias("kind"), F.col("entity_id").alias("id"), F.col("decision").alias("asked")),
        allowMissingColumns=True,
    ).join(known, "id", "left").withColumn("found", F.col("stored").isNotNull() | F.col("x").isNotNull())
    fields = ["seq", "id", "kind", "role", "user_id", "asked", "body_total", "x"]
    rows = ok.select(*fields).unionByName(changing.where("found").select(*fields, "stored_status", "stored_total", "stored"), allowMissingColumns=True)
    opened = lambda row: {"exists": bool(row["stored"]), "status": row["stored_status"], "total": row["stored_total"]}
    schema = "seq BIGINT, kind STRING, id BIGINT, reason STRING, status STRING, total DECIMAL(15,2)"
    results = written(exact_fold(book.position(rows), "id", "seq", opened, _quotation_step, schema))

    done = results.where("reason IS NULL")
    created = done.select("seq", "status", "total").join(ok, "seq")
    created = created.withColumn("prefix", F.when(F.lower("division") == "trading", F.lit("TRD-QUO")).otherwise(F.lit("CON-QUO")))
    free = range_buckets(created.where("given_number IS NULL"), "seq", "_sb")
    last = highest_by_prefix(quotations, "qtn_number", QUOTATION_NUMBER_PREFIXES)
    numbered = issue_numbers(free, "prefix", [F.col("seq").asc()], [F.col("_sb")], last, "qtn_number").drop("_sb")
    created = numbered.unionByName(created.where("given_number IS NOT NULL").withColumn("qtn_number", F.col("given_number")))
    sent = {name: json_text("body", name) for name in ("discount", "items", "valid_until", "terms", "project_name", "client_name", "salesman", "division")}
    values = {"status": F.col("status"), "total_amount": F.col("total")}
    missing = new.where("x IS NULL").select("seq", F.lit("missing_client").alias("reason")).unionByName(changing.where("NOT found").select("seq", F.lit("quotation_not_found").alias("reason")))
    return _union([
        change(created, "quotations", "seq", "created", sent | values | {"qtn_number": F.col("qtn_number"), "client_id": F.col("x"), "created_at": F.col("received_at")}),
        change(done.where("kind <> 'create'"), "quotations", "id", "updated", values), _refused(results), _refused(missing),
    ])


def _expense_step(expense: dict[str, Any], row: dict[str, Any]) -> dict[str, Any]:
    result, kind = {"seq": row["seq"], "kind": row["kind"], "id": row["id"]}, row["kind"]
    if kind != "create" and not expense["exists"]:
        return result | {"reason": "expense_not_found"}
    shares = [(s["division"], s["percentage"]) for s in row["shares"] or []]
    split = None
    if kind == "create":
        expense.update(exists=True, live=True, total=row["total"], type=row["type"], approval="PENDING_APPROVAL", division=row["division"])
        split = split_expense(row["total"], row["type"], shares, row["division"])
    elif kind == "edit":
        total = expense["total"] if row["total"] is None else row["total"]
        of_type = expense["type"] if row["type"] is None else row["type"]
        split = split_expense(total or Decimal(0), of_type, shares, expense["division"]) if expense["live"] else None
        if split is None:
            return result | {"reason": "invalid_split" if expense["live"] else "not_live"}
        expense.update(total=total, type=of_type)
    elif kind == "approve" and shares:
        split = split_expense(expense["total"] or Decimal(0), "SMART", shares, None)
        if split is None:
            return result | {"reason": "invalid_split"}
    if kind in ("approve", "reject", "decision"):
        expense["approval"] = row["decision"]
    allocations = None if split is None else [{"division": d, "percentage": p, "amount": a} for d, p, a in split]
    return result | {"approval": expense["approval"], "total": expense["total"], "type": expense["type"], "allocations": allocations}


def expense_changes(log: DataFrame, expenses: DataFrame) -> DataFrame:
    """Expenses created, edited, approved and rejected."""
    intake = expense_intake(log).select("seq", "accepted", "reason")
    posted = requests_for(log, "POST", "/api/v1/expenses").join(intake.where("accepted").select("seq"), "seq")
    total, of_type, shares = json_money("body", "totalAmount").alias("total"), json_text("body", "allocationType").alias("type"), body_shares(F.col("body")).alias("shares")
    new = posted.select("seq", F.lit("create").alias("kind"), F.col("seq").alias("id"), total, of_type, shares, json_text("body", "division").alias("division"))
    target = try_long(F.col("target_id")).alias("id")
    edits = requests_for(log, "PUT", "/api/v1/expenses/:expenseId").select("seq", F.lit("edit").alias("kind"), target, total, of_type, shares)
    ruled = requests_for(log, "PUT", ("/api/v1/expenses/:expenseId/approve", "/api/v1/expenses/:expenseId/reject"))
    approves = F.col("route").endswith("/approve")
    ruled = ruled.withColumn("may", F.coalesce(F.col("role").isin("ADMIN", "SUPER_ADMIN"), F.lit(False)))
    rulings = ruled.where("may").select(
        "seq", F.when(approves, F.lit("approve")).otherwise(F.lit("reject")).alias("kind"), target, shares, F.when(approves, F.lit("APPROVED")).otherwise(F.lit("REJECTED")).alias("decision")
    )
    decided = _decisions(log).where("entity_type = 'EXPENSE' AND decision IS NOT NULL").select("seq", F.lit("decision").alias("kind"), F.col("entity_id").alias("id"), "decision")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [new, edits, rulings, decided])
    stored = expenses.select(
        "id", F.lit(True).alias("stored"), is_false("is_deleted").alias("live"), F.col("total_amount").alias("stored_total"), F.col("allocation_type").alias("stored_type"),
        F.col("division").alias("stored_division"), F.col("approval_status").alias("stored_approval"),
    )
    opened = lambda row: {"exists": bool(row["stored"]), "live": row["live"], "total": row["stored_total"], "type": row["stored_type"], "division": row["stored_division"], "approval": row["stored_approval"]}
    schema = "seq BIGINT, kind STRING, id BIGINT, reason STRING, approval STRING, total DECIMAL(15,2), type STRING, allocations ARRAY<STRUCT<division: STRING, percentage: DECIMAL(5,2), amount: DECIMAL(15,2)>>"
    results = written(exact_fold(rows.where("id IS NOT NULL").join(stored, "id", "left"), "id", "seq", opened, _expense_step, schema))

    done = results.where("reason IS NULL")
    values = {"approval_status": F.col("approval"), "total_amount": F.col("total"), "allocation_type": F.col("type"), "allocations": F.to_json("allocations")}
    fields = {"vendor": "vendor", "payment_method": "paymentMethod", "reference_id": "referenceId", "notes": "notes", "expense_type": "expenseType", "division": "division", "category": "category", "description": "description", "date": "date"}
    made = values | {name: json_text("body", key) for name, key in fields.items()} | {"user_id": F.col("user_id"), "is_deleted": F.lit(False), "created_at": F.col("received_at")}
    return _union([
        change(done.where("kind = 'create'").join(posted.select("seq", "body", "user_id", "received_at"), "seq"), "internal_expenses", "id", "created", made),
        change(done.where("kind <> 'create'"), "internal_expenses", "id", "updated", values, {"allocations": F.col("allocations").isNotNull()}),
        _refused(results), _refused(intake), _refused(ruled.where("NOT may"), F.lit("role_not_allowed")), _refused(rows.where("id IS NULL"), F.lit("expense_not_found")),
    ])


@dataclass(frozen=True)
class AppliedLog:
    """All changes and refusals of a log, its payment events, from which the ledger follows, and its requests, each once."""

    changes: DataFrame
    refusals: DataFrame
    payment_events: DataFrame
    requests: DataFrame


def apply_log(log: DataFrame, tables: dict[str, DataFrame], users: DataFrame) -> AppliedLog:
    """Every write request applied in order of arrival; ``tables`` holds :data:`CHANGED_TABLES` as they are before."""
    invoices, accounts = tables["invoices"], tables["client_accounts"]
    # Copies meet before they are sorted; afterwards each step reads only its own routes, which lie together.
    whole_log = written(without_copies(log.repartition("request_id")).select(*REQUEST_FIELDS).sortWithinPartitions("route"))
    valid, all_new = valid_invoices(whole_log, accounts, users)
    new = written(with_invoice_numbers(written(valid), invoices))
    deleted = written(deletions(whole_log, tables, new))
    log = before_deletion(whole_log, deleted)

    of_leads = written(lead_changes(log, tables["leads"], accounts))
    of_credit = written(credit_request_changes(log, accounts, of_leads.where("change = 'created'").select("id")))

    ends = deleted.where("entity = 'invoices'").select("id", "deleted_seq")
    fields = ["id", "invoice_number", "client_id", "division", "total_amount", "amount_paid", "balance_amount"]
    made = new.select(
        F.col("seq").alias("id"), "invoice_number", F.col("client_user_id").alias("client_id"), "division", "total_amount", F.lit(0).cast(MONEY).alias("amount_paid"), "balance_amount", F.col("seq").alias("created_seq")
    )
    all_invoices = invoices.select(*fields, _never().alias("created_seq")).unionByName(made).join(ends, "id", "left")
    events = written(replay_payments(log, all_invoices, tables["payments"]))
    settled, *paid = _payment_changes(events)

    removed = deleted.select(F.col("deleted_seq").alias("seq"), F.col("entity").alias("table_name"), "id", F.lit("deleted").alias("change"), no_patch().alias("patch"))
    owned = tables["payments"].select("id", "invoice_id").unionByName(events.where(F.col("accepted") & F.col("kind").isin(*CREATING)).select(F.col("payment_id").alias("id"), "invoice_id"))
    with_invoice = owned.join(ends.withColumnRenamed("id", "invoice_id"), "invoice_id").withColumnRenamed("deleted_seq", "seq")
    opened = change(new, "invoices", "seq", "created", {"status": F.col("status"), "balance_amount": F.col("balance_amount")})
    later = [settled, removed.where("table_name = 'invoices'")]

    book = credit_book(invoices, accounts, _union([opened, *later]), all_invoices.select("id", "client_id"), of_leads.unionByName(of_credit))
    gated = book.position(new.select("seq", "x", "total_amount", "asked_approval"))
    held = F.col("owed") + F.col("total_amount") > F.col("credit_limit")
    first = gated.select("seq", F.when(held, F.lit("pending")).otherwise(F.coalesce("asked_approval", F.lit("approved"))).alias("approval"))
    credited = events.where("accepted AND kind = 'CREDIT_PAYMENT'").select("seq", F.col("client_id").alias("k"), F.col("client_id").alias("account_id"))
    judged = credited.join(book.owed(credited.where("k IS NOT NULL"), "total", after=True), "seq", "left").join(book.limit(credited), "seq", "left")
    again = judged.select("seq", F.when(F.col("owed") > F.col("credit_limit"), F.lit("pending")).otherwise(F.lit("approved")).alias("approval"))
    decided = _union([_new_invoice(new), *later]).join(first.unionByName(again), "seq", "left").withColumn(
        "patch", F.when(F.col("approval").isNull(), F.col("patch")).otherwise(F.map_concat("patch", F.create_map(F.lit("approval_status"), F.col("approval"))))
    )

    decisions = _decisions(log)
    asked = decisions.where("entity_type = 'INVOICE' AND decision IS NOT NULL").join(
        all_invoices.select(F.col("id").alias("entity_id"), "created_seq", "deleted_seq", F.lit(True).alias("known")), "entity_id", "left"
    )
    there = F.coalesce(F.col("known") & F.coalesce(F.col("seq") > F.col("created_seq"), F.lit(True)) & F.coalesce(F.col("seq") < F.col("deleted_seq"), F.lit(True)), F.lit(False))
    unreadable = decisions.where("decision IS NULL OR entity_type IS NULL OR entity_type NOT IN ('INVOICE', 'QUOTATION', 'EXPENSE')")
    everything = written(_union([
        decided, *paid, removed.where("table_name <> 'invoices'"), change(with_invoice, "payments", "id", "deleted"),
        change(asked.where(there), "invoices", "entity_id", "updated", {"approval_status": F.col("decision")}), _refused(asked.where(~there), F.lit("invoice_not_found")),
        of_leads, of_credit, boq_changes(log, tables["boqs"]), project_changes(log, tables["projects"]),
        quotation_changes(log, tables["quotations"], accounts, users, book), expense_changes(log, tables["internal_expenses"]),
        _refused(all_new), _refused(events.where("NOT accepted")), _refused(unreadable, F.lit("missing_field")),
    ]))
    # What is left names a row that never existed or was deleted before.
    silent = whole_log.where("route <> '/api/activities'").select("seq").distinct().join(everything, "seq", "left_anti")
    refused = everything.where("change = 'refused'").select("seq", F.col("patch")["reason"].alias("reason")).unionByName(silent.withColumn("reason", F.lit("target_not_found")))
    return AppliedLog(everything.where("change <> 'refused'"), refused, events, whole_log)
