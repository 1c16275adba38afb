"""Workflow jobs: approvals, request line items, activity, patches, deletes and stages.

Every job reads one kind of request from the API log, keeps each request_id
once and applies requests in ``seq`` order.  Where a request's fate does not
depend on earlier ones, the job is a join plus a "last accepted request per
key" aggregation; where it does (stage machines), requests are folded per
key with :func:`ledgerlake.functions.folds.ordered_fold`.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    MONEY,
    PERCENT,
    first_present,
    has_key,
    is_false,
    json_money,
    json_text,
    norm,
    not_true,
    try_long,
)
from ledgerlake.functions.folds import last_by, ordered_fold, range_buckets
from ledgerlake.functions.numbering import highest_by_prefix, issue_numbers
from ledgerlake.functions.ranking import add_position, order_buckets
from ledgerlake.sources.requests import requests_for

ALLOCATION = "array<struct<division:string,percentage:decimal(5,2),amount:decimal(15,2)>>"
# Central expenses are split between the two operating divisions in these shares.
CENTRAL_SPLIT = (("CONTRACTING", Decimal("75")), ("TRADING", Decimal("25")))
# The sales funnel, in order.
LEAD_STAGES = ("New", "Contacted", "Follow-up", "Converted", "Lost")


def approval_queue(
    invoices: DataFrame, quotations: DataFrame, expenses: DataFrame, status: str = "PENDING", division: str | None = None
) -> DataFrame:
    """Live invoices, quotations and live expenses awaiting ``status``, newest first."""
    s = status.upper()
    pending = s == "PENDING"
    inv_ok = norm("approval_status") == s
    if pending:
        inv_ok = inv_ok | F.col("approval_status").isNull()
    inv = invoices.where(not_true("is_deleted") & inv_ok)
    q_ok = norm("status") == s
    ex_ok = norm("approval_status") == s
    if pending:
        q_ok = q_ok | (norm("status") == "PENDING_APPROVAL")
        ex_ok = ex_ok | (norm("approval_status") == "PENDING_APPROVAL")
    q = quotations.where(q_ok)
    if division is not None:
        inv = inv.where(norm("division") == F.lit(division))
        q = q.where(norm("division") == F.lit(division))
    ex = expenses.where(not_true("is_deleted") & ex_ok)
    rows = (
        inv.select(F.lit("INVOICE").alias("type"), "id", F.col("invoice_number").alias("number"), "total_amount",
                   F.col("division").alias("division_id"), "created_at")
        .unionByName(q.select(F.lit("QUOTATION").alias("type"), "id", F.col("qtn_number").alias("number"), "total_amount",
                              F.col("division").alias("division_id"), "created_at"))
        .unionByName(ex.select(F.lit("EXPENSE").alias("type"), "id", F.col("category").alias("number"), "total_amount",
                               F.lit("ALL").alias("division_id"), "created_at"))
    )
    order = [F.col("created_at").desc_nulls_last(), F.col("type").asc(), F.col("id").asc()]
    # Rows without a time follow each other by type and id.
    kind = F.when(F.col("type") == "EXPENSE", 0).when(F.col("type") == "INVOICE", 1).otherwise(2).cast("bigint")
    return add_position(rows, order, order_buckets("created_at", True, False, kind * (1 << 40) + F.col("id"), False))


def _json_entries(text: Column) -> Column:
    """Entries of a JSON array (each as JSON text); empty for anything else."""
    return F.coalesce(F.from_json(text, "array<string>"), F.array().cast("array<string>"))


def invoice_request_lines(requests: DataFrame) -> DataFrame:
    """One row per line item carried in POST /api/invoices requests, amounts as sent."""
    reqs = requests_for(requests, "POST", "/api/invoices")
    lines = reqs.select("seq", F.posexplode(_json_entries(F.get_json_object("body", "$.items"))).alias("i", "e"))
    return lines.select(
        "seq",
        (F.col("i") + 1).cast("int").alias("line_no"),
        json_text("e", "description").alias("description"),
        json_money("e", "quantity").alias("quantity"),
        json_money("e", "unit_price").alias("unit_price"),
        json_money("e", "amount").alias("amount"),
    )


def quotation_line_items(quotations: DataFrame) -> DataFrame:
    """Each stored quotation's JSON items as line rows, with their sum beside the stored total."""
    entries = _json_entries(F.col("items"))
    line_sum = F.aggregate(
        entries, F.lit(0).cast("decimal(25,2)"),
        lambda acc, e: (acc + F.coalesce(json_money(e, "amount"), F.lit(0))).cast("decimal(25,2)"),
    )
    rows = quotations.select(
        F.col("id").alias("quotation_id"), "total_amount", line_sum.alias("line_total_sum"), F.posexplode(entries).alias("i", "e")
    )
    return rows.select(
        "quotation_id",
        (F.col("i") + 1).cast("int").alias("line_no"),
        json_text("e", "description").alias("description"),
        json_money("e", "quantity").alias("quantity"),
        json_money("e", "unitPrice").alias("unit_price"),
        json_money("e", "amount").alias("amount"),
        "line_total_sum",
        "total_amount",
    )


def activity_rows(reqs: DataFrame) -> DataFrame:
    """Activity-log rows of POST /api/activities requests with an action and a module."""
    action, module = json_text("body", "action"), json_text("body", "module")
    details = F.coalesce(F.get_json_object("body", "$.details"), F.lit("{}"))
    picked = reqs.where((F.col("method") == "POST") & (F.col("route") == "/api/activities"))
    return picked.where(F.coalesce(action != "", F.lit(False)) & F.coalesce(module != "", F.lit(False))).select(
        "seq", "user_id", action.alias("action"), module.alias("module"), details.alias("details"),
        "ip_address", "user_agent", F.col("received_at").alias("created_at"),
    )


def activity_log_build(requests: DataFrame) -> DataFrame:
    """The activity log from POST /api/activities, redelivered copies dropped."""
    return activity_rows(requests_for(requests, "POST", "/api/activities"))


def activity_feed(
    log: DataFrame, user_id=None, module=None, start=None, end=None, page: int = 1, limit: int = 10
) -> DataFrame:
    """One page of the activity log, newest first, with the filtered total."""
    from ledgerlake.functions.columns import as_datetime, ts_lit
    from ledgerlake.operators.registers import page_of

    rows = log
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    if module is not None:
        rows = rows.where(F.col("module") == F.lit(module))
    if start is not None:
        rows = rows.where(F.col("created_at") >= ts_lit(as_datetime(start)))
    if end is not None:
        rows = rows.where(F.col("created_at") <= ts_lit(as_datetime(end)))
    rows = rows.select("seq", "user_id", "action", "module", "details", "created_at")
    order = [F.col("created_at").desc(), F.col("seq").desc()]
    ranked = add_position(rows, order, order_buckets("created_at", True, False, "seq", True))
    return page_of(ranked, page, limit)


def credit_limit_decisions(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Approved credit requests replace their client's limit; the latest approval wins."""
    reqs = requests_for(requests, "PUT", "/api/credit-requests/:id").select(
        "seq", try_long(F.col("target_id")).alias("rid"), json_text("body", "approval_status").alias("decision")
    )
    owned = accounts.select(F.col("id").alias("client_id"), F.col("credit_limit").alias("old_limit"),
                            F.explode("credit_requests").alias("r")).select("client_id", "old_limit",
                                                                           F.col("r.id").alias("req_id"), F.col("r.amount").alias("amount"))
    approved = reqs.where(F.col("decision") == "approved").join(owned, F.col("rid") == F.col("req_id"))
    last = last_by(approved, "client_id", "seq", ["old_limit", "amount"])
    return last.select("client_id", "old_limit", F.col("amount").alias("new_limit"), F.col("last_seq").alias("decided_seq"))


def project_patches(requests: DataFrame, projects: DataFrame) -> DataFrame:
    """PUT /api/projects/:id partial updates; each supplied field's last accepted value wins."""
    reqs = requests_for(requests, "PUT", "/api/projects/:id").select(
        "seq", "user_id", "role", try_long(F.col("target_id")).alias("pid"), "body"
    )
    prj = projects.select(F.col("id").alias("project_id"), "manager_id", F.col("status").alias("s0"),
                          F.col("contract_value").alias("v0"), F.col("description").alias("d0"))
    joined = reqs.join(prj, F.col("pid") == F.col("project_id"))
    ok = joined.where((F.col("role") != "PROJECT_MANAGER") | F.col("role").isNull() | (F.col("manager_id") == F.col("user_id")))

    def latest(key: str, value: Column) -> Column:
        return F.max_by(F.struct(value.alias("v")), F.when(has_key("body", key), F.col("seq")))

    agg = ok.groupBy("project_id", "s0", "v0", "d0").agg(
        latest("status", json_text("body", "status")).alias("st"),
        latest("contract_value", json_money("body", "contract_value")).alias("cv"),
        latest("description", json_text("body", "description")).alias("de"),
        F.count(F.lit(1)).alias("patches"),
        F.max("seq").alias("last_seq"),
    )
    def pick(s: str, old: str) -> Column:
        return F.when(F.col(s).isNotNull(), F.col(f"{s}.v")).otherwise(F.col(old))

    return agg.select(
        "project_id",
        pick("st", "s0").alias("status"),
        pick("cv", "v0").cast(MONEY).alias("contract_value"),
        pick("de", "d0").alias("description"),
        "patches",
        "last_seq",
    )


# Routes whose DELETE removes a row, with the table it lives in.
DELETE_ROUTES = {
    "/api/invoices/:id": "invoices",
    "/api/leads/:id": "leads",
    "/api/projects/:id": "projects",
    "/api/boqs/:id": "boqs",
}


def cascade_deletes(
    requests: DataFrame, invoices: DataFrame, payments: DataFrame, leads: DataFrame, projects: DataFrame, boqs: DataFrame
) -> DataFrame:
    """DELETE requests with their dependants: nested children, and payments of invoices."""
    spark = requests.sparkSession
    reqs = requests_for(requests, "DELETE", tuple(DELETE_ROUTES)).select("seq", "route", try_long(F.col("target_id")).alias("tid"))
    routes = spark.createDataFrame(list(DELETE_ROUTES.items()), "r_route string, entity string")
    reqs = reqs.join(F.broadcast(routes), F.col("route") == F.col("r_route")).drop("r_route", "route")
    pay_counts = payments.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.count(F.lit(1)).alias("pays"))
    rows = (
        invoices.join(pay_counts, invoices["id"] == pay_counts["invoice_id"], "left").select(
            F.lit("invoices").alias("entity"), F.col("id").alias("row_id"), F.size("items").alias("children"),
            F.coalesce("pays", F.lit(0)).alias("pays"))
        .unionByName(leads.select(F.lit("leads").alias("entity"), F.col("id").alias("row_id"),
                                  F.size("follow_ups").alias("children"), F.lit(0).cast("bigint").alias("pays")))
        .unionByName(projects.select(F.lit("projects").alias("entity"), F.col("id").alias("row_id"),
                                     (F.size("expenses") + F.size("jobs")).alias("children"), F.lit(0).cast("bigint").alias("pays")))
        .unionByName(boqs.select(F.lit("boqs").alias("entity"), F.col("id").alias("row_id"), F.lit(0).alias("children"),
                                 F.lit(0).cast("bigint").alias("pays")))
    )
    hit = reqs.join(rows, (reqs["entity"] == rows["entity"]) & (F.col("tid") == F.col("row_id")), "left").select(
        "seq", reqs["entity"], "tid", "row_id", "children", "pays"
    )
    first = F.row_number().over(Window.partitionBy("entity", F.coalesce("tid", -F.col("seq"))).orderBy("seq"))
    hit = hit.withColumn("_n", first)
    accepted = F.col("row_id").isNotNull() & (F.col("_n") == 1)
    return hit.select(
        "seq",
        "entity",
        F.col("tid").alias("entity_id"),
        accepted.alias("accepted"),
        F.when(accepted, F.col("children")).otherwise(F.lit(0)).cast("int").alias("children_deleted"),
        F.when(accepted, F.col("pays")).otherwise(F.lit(0)).cast("bigint").alias("payments_deleted"),
    )


# Status moves each role may make on a BOQ (trimmed, upper-cased), besides SUPER_ADMIN's any.
BOQ_MOVES = {
    "ADMIN": {("PENDING", "UNDER PROCESS"), ("UNDER PROCESS", "APPROVED")},
    "ACCOUNTS": {("PENDING", "UNDER PROCESS"), ("UNDER PROCESS", "APPROVED")},
    "PROJECT_MANAGER": {("PENDING", "UNDER PROCESS"), ("UNDER PROCESS", "APPROVED")},
    "CLIENT": {("UNDER PROCESS", "APPROVED"), ("UNDER PROCESS", "REJECTED")},
}

BOQ_SCHEMA = "seq BIGINT, boq_id BIGINT, accepted BOOLEAN, reason STRING, status_before STRING, status_after STRING"


def boq_status_changes(requests: DataFrame, boqs: DataFrame) -> DataFrame:
    """PUT /api/boqs/:id/status under the role-based BOQ workflow, in arrival order."""
    reqs = requests_for(requests, "PUT", "/api/boqs/:id/status").select(
        "seq", "role", try_long(F.col("target_id")).alias("bid"), json_text("body", "status").alias("wanted")
    )
    b = boqs.select(F.col("id").alias("boq_id"), F.col("status").alias("stored"))
    staged = reqs.join(b, F.col("bid") == F.col("boq_id"), "left")

    def init(row):
        return {"status": row["stored"]}

    def step(state, row):
        before = state["status"]
        out = {"seq": row["seq"], "boq_id": int(row["boq_id"]), "status_before": before}
        wanted = row["wanted"]
        if wanted is None:
            return state, {**out, "accepted": False, "reason": "missing_status", "status_after": before}
        role = (row["role"] or "").strip().upper()
        move = ((before or "").strip().upper(), wanted.strip().upper())
        if role != "SUPER_ADMIN" and move not in BOQ_MOVES.get(role, set()):
            return state, {**out, "accepted": False, "reason": "move_not_allowed", "status_after": before}
        return {"status": wanted}, {**out, "accepted": True, "reason": None, "status_after": wanted}

    folded = ordered_fold(staged.where(F.col("boq_id").isNotNull()), "boq_id", "seq", init, step, BOQ_SCHEMA)
    missing = staged.where(F.col("boq_id").isNull()).select(
        "seq", F.col("bid").alias("boq_id"), F.lit(False).alias("accepted"), F.lit("boq_not_found").alias("reason"),
        F.lit(None).cast("string").alias("status_before"), F.lit(None).cast("string").alias("status_after"),
    )
    return folded.unionByName(missing)


def _follow_up_requests(requests: DataFrame, leads: DataFrame) -> DataFrame:
    reqs = requests_for(requests, "POST", "/api/leads/:id/follow-up").select(
        "seq", "user_id", try_long(F.col("target_id")).alias("lead_id"),
        json_text("body", "note").alias("note"),
        first_present(json_text("body", "next_follow_up_date")).alias("next_text"),
    )
    return reqs.join(leads.select(F.col("id").alias("lead_id")), "lead_id", "inner")


def lead_follow_up_posting(requests: DataFrame, leads: DataFrame) -> DataFrame:
    """Follow-up notes appended to existing leads; New or Contacted leads move to Follow-up."""
    fu = _follow_up_requests(requests, leads)
    agg = fu.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("follow_ups_added"),
        F.max_by(F.col("next_text"), F.when(F.col("next_text").isNotNull(), F.col("seq"))).alias("next_text"),
    )
    led = leads.select(F.col("id").alias("lead_id"), F.col("status").alias("s0"), F.col("next_follow_up_date").alias("n0"))
    out = agg.join(led, "lead_id")
    return out.select(
        "lead_id",
        "follow_ups_added",
        F.when(F.col("s0").isin("New", "Contacted"), F.lit("Follow-up")).otherwise(F.col("s0")).alias("status"),
        F.coalesce(F.col("next_text").try_cast("date"), F.col("n0")).alias("next_follow_up_date"),
    )


LEAD_SCHEMA = (
    "seq BIGINT, lead_id BIGINT, accepted BOOLEAN, reason STRING, status_before STRING, status_after STRING, reason_lost STRING"
)


def stage_refusal(before: str | None, wanted: str | None, has_follow_up: bool) -> str | None:
    """Why a lead may not move from one stage to another; None if it may."""
    if before in LEAD_STAGES:
        following = LEAD_STAGES[LEAD_STAGES.index(before) + 1] if before != LEAD_STAGES[-1] else None
    else:
        following = "New"
    if wanted is None or wanted not in ("Lost", following):
        return "move_not_allowed"
    return "no_follow_up" if wanted == "Converted" and not has_follow_up else None


def lead_stage_changes(requests: DataFrame, leads: DataFrame) -> DataFrame:
    """PATCH /api/leads/:id/status under the strict stage order, with follow-ups interleaved."""
    changes = requests_for(requests, "PATCH", "/api/leads/:id/status").select(
        "seq", try_long(F.col("target_id")).alias("lead_id"), F.lit("stage").alias("kind"),
        json_text("body", "status").alias("wanted"), json_text("body", "reason_lost").alias("reason_lost"),
    )
    fus = _follow_up_requests(requests, leads).select(
        "seq", "lead_id", F.lit("follow_up").alias("kind"), F.lit(None).cast("string").alias("wanted"),
        F.lit(None).cast("string").alias("reason_lost"),
    )
    led = leads.select(F.col("id").alias("l_id"), F.col("status").alias("stored"),
                       (F.coalesce(F.size("follow_ups"), F.lit(0)) > 0).alias("has_fu"))
    events = changes.unionByName(fus).join(led, F.col("lead_id") == F.col("l_id"), "left")

    def init(row):
        return {"status": row["stored"], "has_fu": bool(row["has_fu"])}

    def step(state, row):
        if row["kind"] == "follow_up":
            status = "Follow-up" if state["status"] in ("New", "Contacted") else state["status"]
            return {"status": status, "has_fu": True}, {"seq": row["seq"], "lead_id": None, "accepted": None, "reason": "skip",
                                                          "status_before": None, "status_after": None, "reason_lost": None}
        before, wanted = state["status"], row["wanted"]
        out = {"seq": row["seq"], "lead_id": int(row["l_id"]), "status_before": before}
        refusal = stage_refusal(before, wanted, state["has_fu"])
        if refusal:
            return state, {**out, "accepted": False, "reason": refusal, "status_after": before, "reason_lost": None}
        state = {**state, "status": wanted}
        return state, {**out, "accepted": True, "reason": None, "status_after": wanted, "reason_lost": row["reason_lost"]}

    folded = ordered_fold(events.where(F.col("l_id").isNotNull()), "l_id", "seq", init, step, LEAD_SCHEMA)
    folded = folded.where(F.col("reason").isNull() | (F.col("reason") != "skip"))
    missing = events.where(F.col("l_id").isNull() & (F.col("kind") == "stage")).select(
        "seq", "lead_id", F.lit(False).alias("accepted"), F.lit("lead_not_found").alias("reason"),
        F.lit(None).cast("string").alias("status_before"), F.lit(None).cast("string").alias("status_after"),
        F.lit(None).cast("string").alias("reason_lost"),
    )
    return folded.unionByName(missing)


def lead_conversion(requests: DataFrame, leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """POST /api/leads/:id/convert: new Active client accounts with fresh client codes.

    A request converts when its lead exists, is not Converted, has a
    follow-up by then, and no account (stored or created earlier) has its
    e-mail.  As a lead's e-mail never changes, the first such request per
    e-mail converts (per lead when the e-mail is NULL).
    """
    conv = requests_for(requests, "POST", "/api/leads/:id/convert").select("seq", try_long(F.col("target_id")).alias("tid"))
    led = leads.select(F.col("id").alias("lead_id"), "name", "company", "email", "phone", "division", "status",
                       (F.coalesce(F.size("follow_ups"), F.lit(0)) > 0).alias("has_fu"))
    first_fu = _follow_up_requests(requests, leads).groupBy("lead_id").agg(F.min("seq").alias("fu_seq"))
    taken = accounts.where(F.col("email").isNotNull()).select(F.col("email").alias("taken")).distinct()
    staged = conv.join(led, F.col("tid") == F.col("lead_id"), "left").join(first_fu, "lead_id", "left").join(
        taken, F.col("email") == F.col("taken"), "left"
    )
    reason = (
        F.when(F.col("lead_id").isNull(), F.lit("lead_not_found"))
        .when(F.col("status") == "Converted", F.lit("already_converted"))
        .when(~F.col("has_fu") & ~F.coalesce(F.col("fu_seq") < F.col("seq"), F.lit(False)), F.lit("no_follow_up"))
        .when(F.col("taken").isNotNull(), F.lit("email_exists"))
    )
    staged = staged.withColumn("pre", reason)
    group = F.coalesce(F.col("email"), F.concat(F.lit("\u0000lead:"), F.col("lead_id").cast("string")))
    rank = F.row_number().over(Window.partitionBy(group).orderBy("seq"))
    cand = staged.where(F.col("pre").isNull()).withColumn("_r", rank)
    later_reason = F.when(F.col("_r") > 1, F.when(F.col("email").isNull(), F.lit("already_converted")).otherwise(F.lit("email_exists")))
    cand = cand.withColumn("pre", later_reason)
    winners = cand.where(F.col("pre").isNull()).select(
        "seq", "lead_id",
        F.coalesce(first_present("company"), F.col("name")).alias("client_name"),
        "email", "division",
        F.when(F.col("division") == "Trading", F.lit("TRD")).otherwise(F.lit("CON")).alias("prefix"),
    )
    winners = range_buckets(winners, "seq", "_sb")
    last = highest_by_prefix(accounts, "client_code", ["TRD", "CON"])
    numbered = issue_numbers(winners, "prefix", [F.col("seq").asc()], [F.col("_sb")], last, "client_code")
    accepted = numbered.select(
        "seq", "lead_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        "client_name", "client_code", "email", "division",
    )
    refused = staged.where(F.col("pre").isNotNull()).unionByName(cand.where(F.col("pre").isNotNull()).drop("_r")).select(
        "seq", F.coalesce("lead_id", "tid").alias("lead_id"), F.lit(False).alias("accepted"), F.col("pre").alias("reason"),
        F.lit(None).cast("string").alias("client_name"), F.lit(None).cast("string").alias("client_code"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("division"),
    )
    return accepted.unionByName(refused)


def split_allocations(total: Column, kind: Column, shares: Column, single_division: Column) -> tuple[Column, Column]:
    """(allocations, ok) for an expense total and allocation type.

    CENTRAL splits 75/25 between CONTRACTING and TRADING; SMART uses the given
    shares and is valid only when they sum to exactly 100 with distinct
    divisions; anything else gives 100% to ``single_division``.  Each amount
    is rounded half up to cents on its own.
    """
    def alloc(division: Column, pct: Column) -> Column:
        amount = F.round(total * pct / F.lit(100), 2).cast(MONEY)
        return F.struct(division.cast("string").alias("division"), pct.cast(PERCENT).alias("percentage"), amount.alias("amount"))

    central = F.array(*[alloc(F.lit(d), F.lit(p)) for d, p in CENTRAL_SPLIT])
    smart = F.transform(shares, lambda s: alloc(s["division"], s["percentage"]))
    pct_sum = F.aggregate(shares, F.lit(0).cast("decimal(20,2)"), lambda acc, s: (acc + s["percentage"]).cast("decimal(20,2)"))
    distinct = F.size(F.array_distinct(F.transform(shares, lambda s: s["division"]))) == F.size(shares)
    smart_ok = F.coalesce((pct_sum == 100) & distinct, F.lit(False))
    single = F.array(alloc(single_division, F.lit(Decimal("100"))))
    allocs = F.when(kind == "CENTRAL", central).when(kind == "SMART", smart).otherwise(single)
    ok = F.when(kind == "SMART", smart_ok).otherwise(F.lit(True))
    return allocs.cast(ALLOCATION), ok


SHARES = "array<struct<division:string,percentage:string>>"


def body_shares(body: Column) -> Column:
    raw = F.coalesce(F.from_json(F.get_json_object(body, "$.allocations"), SHARES), F.array().cast(SHARES))
    return F.transform(raw, lambda s: F.struct(s["division"].alias("division"), F.trim(s["percentage"]).try_cast("decimal(20,2)").alias("percentage")))


def expense_intake(requests: DataFrame) -> DataFrame:
    """POST /api/v1/expenses validated and split into division allocations."""
    reqs = requests_for(requests, "POST", "/api/v1/expenses")
    total = json_money("body", "totalAmount")
    kind = json_text("body", "allocationType")
    category = json_text("body", "category")
    allocs, ok = split_allocations(total, kind, body_shares(F.col("body")), json_text("body", "division"))
    reason = (
        F.when(F.col("role") == "CLIENT", F.lit("client_not_allowed"))
        .when((F.col("role") == "PROJECT_MANAGER") & ~F.coalesce(json_text("body", "expenseType") == "project", F.lit(False)),
              F.lit("manager_needs_project_type"))
        .when(category.isNull() | (category == ""), F.lit("missing_category"))
        .when(total.isNull() | (total <= 0), F.lit("invalid_amount"))
        .when(~ok, F.lit("invalid_split"))
    )
    accepted = reason.isNull()
    return reqs.select(
        "seq",
        accepted.alias("accepted"),
        reason.alias("reason"),
        "user_id",
        total.alias("total_amount"),
        kind.alias("allocation_type"),
        F.when(accepted, F.lit("PENDING_APPROVAL")).alias("approval_status"),
        F.when(accepted, allocs).otherwise(F.array().cast(ALLOCATION)).alias("allocations"),
    )


def split_expense(total: Decimal, kind, shares, division):
    """The allocation rule of :func:`split_allocations` for one expense, in Python."""
    def amount(pct: Decimal) -> Decimal:
        return (total * pct / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    if kind == "CENTRAL":
        return [(d, p, amount(p)) for d, p in CENTRAL_SPLIT]
    if kind == "SMART":
        if any(p is None for _, p in shares) or sum(p for _, p in shares) != 100 or len({d for d, _ in shares}) != len(shares):
            return None
        return [(d, p, amount(p)) for d, p in shares]
    return [(division, Decimal("100"), amount(Decimal("100")))]


REALLOC_SCHEMA = (
    f"seq BIGINT, expense_id BIGINT, accepted BOOLEAN, reason STRING, total_amount DECIMAL(15,2), "
    f"allocation_type STRING, allocations {ALLOCATION}"
)


def expense_reallocation(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """PUT /api/v1/expenses/:expenseId edits of live expenses, rebuilding their allocations."""
    reqs = requests_for(requests, "PUT", "/api/v1/expenses/:expenseId").select(
        "seq", try_long(F.col("target_id")).alias("eid"),
        json_money("body", "totalAmount").alias("new_total"),
        json_text("body", "allocationType").alias("new_type"),
        F.to_json(body_shares(F.col("body"))).alias("shares_json"),
    )
    ex = expenses.select(F.col("id").alias("expense_id"), F.col("total_amount").alias("t0"),
                         F.col("allocation_type").alias("k0"), F.col("division").alias("d0"), "is_deleted")
    staged = reqs.join(ex, F.col("eid") == F.col("expense_id"), "left")
    live = F.col("expense_id").isNotNull() & is_false("is_deleted")

    def init(row):
        return {"total": row["t0"], "kind": row["k0"]}

    def step(state, row):
        import json

        total = row["new_total"] if row["new_total"] is not None else state["total"]
        kind = row["new_type"] if row["new_type"] is not None else state["kind"]
        shares = [(s.get("division"), None if s.get("percentage") is None else Decimal(str(s["percentage"])))
                  for s in json.loads(row["shares_json"] or "[]")]
        out = {"seq": row["seq"], "expense_id": int(row["expense_id"]), "total_amount": total, "allocation_type": kind}
        split = split_expense(Decimal(total or 0), kind, shares, row["d0"])
        if split is None:
            return state, {**out, "accepted": False, "reason": "invalid_split", "allocations": []}
        allocs = [{"division": d, "percentage": p, "amount": a} for d, p, a in split]
        return {"total": total, "kind": kind}, {**out, "accepted": True, "reason": None, "allocations": allocs}

    folded = ordered_fold(staged.where(live), "expense_id", "seq", init, step, REALLOC_SCHEMA)
    refused = staged.where(~live | F.col("expense_id").isNull()).select(
        "seq", F.col("eid").alias("expense_id"), F.lit(False).alias("accepted"),
        F.when(F.col("expense_id").isNull(), F.lit("expense_not_found")).otherwise(F.lit("not_live")).alias("reason"),
        F.lit(None).cast(MONEY).alias("total_amount"), F.lit(None).cast("string").alias("allocation_type"),
        F.array().cast(ALLOCATION).alias("allocations"),
    )
    return folded.unionByName(refused)


def accepted_expense_decisions(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """The approve and reject requests that take effect, with the new split if one is given."""
    reqs = requests_for(requests, "PUT", ("/api/v1/expenses/:expenseId/approve", "/api/v1/expenses/:expenseId/reject")).select(
        "seq", "role", "route", try_long(F.col("target_id")).alias("eid"), body_shares(F.col("body")).alias("shares")
    )
    ex = expenses.select(F.col("id").alias("expense_id"), "total_amount", "allocations")
    staged = reqs.join(ex, F.col("eid") == F.col("expense_id"))
    approve = F.col("route").endswith("/approve")
    allocs, ok = split_allocations(F.col("total_amount"), F.lit("SMART"), F.col("shares"), F.lit(None))
    replaces = approve & (F.size("shares") > 0)
    return staged.where(F.col("role").isin("ADMIN", "SUPER_ADMIN") & (~replaces | ok)).select(
        "seq", "expense_id", F.when(approve, F.lit("APPROVED")).otherwise(F.lit("REJECTED")).alias("approval_status"),
        replaces.alias("replaces"), F.when(replaces, allocs).alias("new_allocs"), "allocations",
    )


def expense_decisions(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Approve or reject requests by admins; an approval may re-split the stored total."""
    accepted = accepted_expense_decisions(requests, expenses)
    stored = F.transform(
        F.array_sort("allocations", lambda a, b: F.when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0)),
        lambda a: F.struct(a["division"].alias("division"), a["percentage"].alias("percentage"), a["amount"].alias("amount")),
    )
    agg = accepted.groupBy("expense_id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by("approval_status", "seq").alias("approval_status"),
        F.max(F.col("replaces").cast("int")).alias("replaced"),
        F.max_by("new_allocs", F.when(F.col("replaces"), F.col("seq"))).alias("new_allocs"),
        F.first(stored).alias("stored"),
    )
    return agg.select(
        "expense_id", "last_seq", "approval_status", (F.col("replaced") == 1).alias("allocations_replaced"),
        F.when(F.col("replaced") == 1, F.col("new_allocs")).otherwise(F.col("stored")).cast(ALLOCATION).alias("allocations"),
    )


def approval_decisions(requests: DataFrame, invoices: DataFrame, quotations: DataFrame, expenses: DataFrame) -> DataFrame:
    """POST /api/approvals/process decisions routed to invoices, quotations or expenses."""
    reqs = requests_for(requests, "POST", "/api/approvals/process").select(
        "seq",
        json_text("body", "entityType").alias("entity_type"),
        try_long(json_text("body", "entityId")).alias("entity_id"),
        json_text("body", "status").alias("status"),
    )
    targets = (
        invoices.select(F.lit("INVOICE").alias("t_type"), F.col("id").alias("t_id"), F.col("approval_status").alias("before0"),
                        F.col("total_amount").alias("t_total"))
        .unionByName(quotations.select(F.lit("QUOTATION").alias("t_type"), F.col("id").alias("t_id"),
                                       F.col("status").alias("before0"), F.col("total_amount").alias("t_total")))
        .unionByName(expenses.select(F.lit("EXPENSE").alias("t_type"), F.col("id").alias("t_id"),
                                     F.col("approval_status").alias("before0"), F.col("total_amount").alias("t_total")))
    )
    staged = reqs.join(targets, (F.col("entity_type") == F.col("t_type")) & (F.col("entity_id") == F.col("t_id")), "left")
    reason = (
        F.when(F.col("entity_type").isNull() | F.col("entity_id").isNull() | F.col("status").isNull(), F.lit("missing_field"))
        .when(~F.col("entity_type").isin("INVOICE", "QUOTATION", "EXPENSE"), F.lit("unknown_type"))
        .when(F.col("t_id").isNull(), F.lit("entity_not_found"))
    )
    staged = staged.withColumn("reason", reason)
    ok = staged.where(F.col("reason").isNull())
    prev = F.lag("status").over(Window.partitionBy("entity_type", "entity_id").orderBy("seq"))
    ok = ok.withColumn("before", F.coalesce(prev, F.col("before0")))
    posts = (F.col("entity_type") == "EXPENSE") & (F.col("status") == "APPROVED") & (F.col("t_total") > 0) & ~F.coalesce(
        norm("before") == "APPROVED", F.lit(False)
    )
    good = ok.select(
        "seq", "entity_type", "entity_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        F.col("status").alias("status_after"), posts.alias("posts_ledger"),
        F.when(posts, F.col("t_total")).cast(MONEY).alias("ledger_amount"),
    )
    bad = staged.where(F.col("reason").isNotNull()).select(
        "seq", "entity_type", "entity_id", F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast("string").alias("status_after"), F.lit(False).alias("posts_ledger"),
        F.lit(None).cast(MONEY).alias("ledger_amount"),
    )
    return good.unionByName(bad)
