"""Registers: the lists behind each screen, scoped to the caller and numbered.

Names and other lookups come from equi-joins against the dimension tables
(users, client accounts); adaptive execution broadcasts them when they are
small and splits skewed keys when they are not.  Nested children (invoice
lines, project costs and jobs, follow-ups, licences) are read in place from
their arrays, so no child table is ever shuffled to its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY, MONEY_SUM, first_present, is_false, wildcard_contains
from ledgerlake.functions.ranking import ID_BUCKET, add_position, newest_first, order_buckets
from ledgerlake.functions.scope import ADMIN, SUPER_ADMIN, Principal, division_caseless, division_exact, row_scope


def _users(users: DataFrame, *cols: str, prefix: str = "u_") -> DataFrame:
    """A narrow projection of users with prefixed column names, ready to join."""
    return users.select(*[F.col(c).alias(prefix + c) for c in ("id", *cols)])


def _client_users(users: DataFrame) -> DataFrame:
    """Users whose role is exactly CLIENT: the only ones whose names show on documents."""
    return _users(users.where(F.col("role") == "CLIENT"), "name")


def _sum_array(arr: str | Column, field: str) -> Column:
    """Σ of one field over an array of structs; 0 for an empty or NULL array."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    total = F.aggregate(
        F.coalesce(arr, F.array()),
        F.lit(0).cast(MONEY_SUM),
        lambda acc, x: (acc + F.coalesce(x[field], F.lit(0))).cast(MONEY_SUM),
    )
    return total


def _size(arr: str) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def invoice_register(
    invoices: DataFrame, users: DataFrame, principal: Principal = ADMIN, division: str | None = None
) -> DataFrame:
    """Visible invoices with the CLIENT user's name, newest first."""
    inv = invoices.where(row_scope(principal) & division_caseless("division", division))
    named = inv.join(_client_users(users), inv["client_id"] == F.col("u_id"), "left")
    out = named.select(
        "id",
        "invoice_number",
        "client_id",
        F.col("u_name").alias("client_name"),
        "division",
        "invoice_date",
        "due_date",
        "total_amount",
        "amount_paid",
        "balance_amount",
        "status",
        "approval_status",
        "created_at",
    )
    return newest_first(out)


def credit_invoice_register(
    invoices: DataFrame,
    users: DataFrame,
    division: str | None = None,
    status: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Credit-control list: exact division, status (PENDING meaning UNPAID), search."""
    inv = invoices.where(division_exact("division", division))
    if status is not None:
        wanted = "UNPAID" if status.upper() == "PENDING" else status.upper()
        inv = inv.where(F.upper("status") == F.lit(wanted))
    named = inv.join(_users(users, "name"), inv["client_id"] == F.col("u_id"), "left").withColumnRenamed(
        "u_name", "user_name"
    )
    if search is not None:
        named = named.where(
            F.coalesce(wildcard_contains("invoice_number", search), F.lit(False))
            | F.coalesce(wildcard_contains("user_name", search), F.lit(False))
        )
    out = named.select(
        "id", "invoice_number", "user_name", "division", "status", "total_amount", "balance_amount", "due_date", "created_at"
    )
    total = out.agg(F.count(F.lit(1)).alias("total_rows"))
    return newest_first(out).crossJoin(total)


def payment_register(
    payments: DataFrame,
    invoices: DataFrame,
    users: DataFrame,
    accounts: DataFrame,
    invoice_id: int | None = None,
    payment_method: str | None = None,
    start=None,
    end=None,
    search: str | None = None,
) -> DataFrame:
    """Live payments with invoice number and client names, one row per payment."""
    pay = payments.where(is_false("is_deleted"))
    if invoice_id is not None:
        pay = pay.where(F.col("invoice_id") == F.lit(invoice_id))
    if payment_method is not None:
        pay = pay.where(F.col("payment_method") == F.lit(payment_method))
    if start is not None:
        pay = pay.where(F.col("payment_date") >= F.lit(start))
    if end is not None:
        pay = pay.where(F.col("payment_date") <= F.lit(end))
    if search is not None:
        pay = pay.where(F.col("id").cast("string").contains(search))
    inv = invoices.select(
        F.col("id").alias("i_id"), "invoice_number", F.col("client_name").alias("stored_client_name"), F.col("client_id").alias("i_client")
    )
    direct = _users(users, "name", prefix="d_")
    linked_user = _users(users, "name", prefix="l_")
    via_account = accounts.select(F.col("id").alias("a_id"), F.col("user_id").alias("a_user")).join(
        linked_user, F.col("a_user") == F.col("l_id"), "inner"
    )
    out = (
        pay.join(inv, pay["invoice_id"] == F.col("i_id"), "left")
        .join(direct, F.col("i_client") == F.col("d_id"), "left")
        .join(via_account, F.col("i_client") == F.col("a_id"), "left")
    )
    out = out.select(
        "id",
        "invoice_id",
        "invoice_number",
        "stored_client_name",
        F.when(F.col("d_id").isNotNull(), F.col("d_name")).otherwise(F.col("l_name")).alias("user_name"),
        "payment_date",
        "amount",
        "payment_method",
        "created_at",
    )
    order = [F.col("payment_date").desc_nulls_first(), F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    # Payments without a date follow each other by day of creation.
    created = F.coalesce(F.unix_date(F.to_date("created_at")).cast("bigint"), F.lit(1 << 24)) * ID_BUCKET
    return add_position(out, order, order_buckets("payment_date", True, True, created, True))


def project_register(
    projects: DataFrame, users: DataFrame, principal: Principal = ADMIN, division: str | None = None
) -> DataFrame:
    """Visible projects with the CLIENT user's name, cost total and job count."""
    prj = projects.where(row_scope(principal) & division_caseless("division", division))
    named = prj.join(_client_users(users), prj["client_id"] == F.col("u_id"), "left")
    out = named.select(
        "id",
        "project_name",
        "client_id",
        F.col("u_name").alias("client_name"),
        "manager_id",
        "division",
        "status",
        "contract_value",
        "start_date",
        "end_date",
        _sum_array("expenses", "amount").alias("expense_total"),
        _size("jobs").alias("job_count"),
        "created_at",
    )
    return newest_first(out)


def quotation_register(
    quotations: DataFrame, users: DataFrame, principal: Principal = ADMIN, division: str | None = None
) -> DataFrame:
    """Quotations with the client user's name and company, latest update first."""
    q = quotations.where(division_caseless("division", division))
    if principal.role == "CLIENT":
        q = q.where(F.col("client_id") == F.lit(principal.id).cast("bigint"))
    named = q.join(_users(users, "name", "company_name"), q["client_id"] == F.col("u_id"), "left")
    out = named.select(
        "id",
        "qtn_number",
        "client_id",
        F.col("u_name").alias("user_name"),
        F.col("u_company_name").alias("company_name"),
        "division",
        "status",
        "total_amount",
        "updated_at",
    )
    return newest_first(out, ts="updated_at")


def boq_item_totals(items: Column) -> tuple[Column, Column]:
    """(entry count, Σ quantity × rate rounded to cents) of a BOQ's JSON items text.

    Quantities and rates may be JSON numbers or quoted numbers; a missing or
    unreadable one counts as 0.  Unparsable or non-array text gives (0, 0).
    """
    entries = F.coalesce(F.from_json(items, "array<string>"), F.array().cast("array<string>"))

    def number(e: Column, key: str) -> Column:
        return F.coalesce(F.trim(F.get_json_object(e, f"$.{key}")).try_cast("decimal(20,6)"), F.lit(0).cast("decimal(20,6)"))

    subtotal = F.aggregate(
        entries,
        F.lit(0).cast("decimal(38,12)"),
        lambda acc, e: (acc + number(e, "quantity") * number(e, "rate")).cast("decimal(38,12)"),
    )
    return F.size(entries).cast("int"), F.round(subtotal, 2).cast(MONEY)


def boq_totals(boqs: DataFrame) -> DataFrame:
    """Every BOQ's subtotal and total recomputed from its items, beside the stored total."""
    count, subtotal = boq_item_totals(F.col("items"))
    out = boqs.select("id", count.alias("item_count"), subtotal.alias("subtotal"), F.col("total_amount").alias("stored_total"))
    return out.select(
        "id",
        "item_count",
        "subtotal",
        F.col("subtotal").alias("total"),
        "stored_total",
        (F.col("stored_total").isNull() | (F.col("stored_total") != F.col("subtotal"))).alias("differs"),
    )


def boq_register(boqs: DataFrame, users: DataFrame, principal: Principal = ADMIN, sector: str | None = None) -> DataFrame:
    """Visible BOQs with an effective sector and a total recomputed when missing."""
    b = boqs.where(row_scope(principal))
    if sector is not None:
        b = b.where(F.upper("sector") == F.lit(sector.upper()))
    named = b.join(_users(users, "sector", "division"), b["client_id"] == F.col("u_id"), "left")
    _, items_total = boq_item_totals(F.col("items"))
    stored = F.col("total_amount")
    out = named.select(
        "id",
        "boq_number",
        "project_name",
        "client_id",
        "status",
        first_present("sector", "u_sector", "u_division").alias("sector_effective"),
        F.when(stored.isNull() | (stored == 0), items_total).otherwise(stored).alias("total_effective"),
        F.col("created_at").alias("date_effective"),
        "created_at",
    )
    return newest_first(out).drop("created_at")


def proposal_register(proposals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Proposals whose client account exists, with its name and the items total."""
    acc = accounts.select(F.col("id").alias("a_id"), F.col("name").alias("client_name"))
    joined = proposals.join(acc, proposals["client_id"] == F.col("a_id"), "inner")
    out = joined.select(
        "id",
        "proposal_number",
        "client_id",
        "client_name",
        "project_title",
        "proposal_date",
        "status",
        "total_amount",
        _sum_array("items", "total").alias("items_total"),
    )
    order = [F.col("proposal_date").desc_nulls_first(), F.col("id").desc()]
    return add_position(out, order, order_buckets("proposal_date", True, True, "id", True))


def lead_scope(p: Principal) -> Column:
    """Sales scoping: managers see their division's leads they own or created; accounts see won leads."""
    if p.role == "PROJECT_MANAGER":
        mine = (F.col("assigned_to") == F.lit(p.id).cast("bigint")) | (F.col("created_by") == F.lit(p.id).cast("bigint"))
        return (F.col("division") == F.lit(p.division)) & mine
    if p.role == "ACCOUNTS":
        return F.col("status") == "Converted"
    return F.lit(True)


def lead_register(leads: DataFrame, users: DataFrame, principal: Principal = ADMIN, division: str | None = None) -> DataFrame:
    """Leads visible under the sales scoping rules, with the assignee's name."""
    led = leads.where(lead_scope(principal) & division_caseless("division", division))
    named = led.join(_users(users, "name"), led["assigned_to"] == F.col("u_id"), "left")
    out = named.select(
        "id", "name", "company", "email", "status", "division", "assigned_to",
        F.col("u_name").alias("assignee_name"), "created_at",
    )
    return newest_first(out)


def credit_request_register(
    accounts: DataFrame,
    users: DataFrame,
    principal: Principal = ADMIN,
    approval_status: str | None = None,
    client_id: int | None = None,
) -> DataFrame:
    """Every nested credit request with its account's contact, company and sector."""
    acc = accounts
    if principal.role == "CLIENT":
        acc = acc.where(F.col("user_id") == F.lit(principal.id).cast("bigint"))
    if client_id is not None:
        acc = acc.where(F.col("id") == F.lit(client_id))
    req = acc.select(
        F.col("id").alias("client_id"),
        "contact_person",
        F.col("name").alias("company_name"),
        F.col("sector").alias("division"),
        F.explode("credit_requests").alias("r"),
    ).select("client_id", "contact_person", "company_name", "division", "r.*")
    if approval_status is not None:
        req = req.where(F.col("approval_status") == F.lit(approval_status))
    named = req.join(_users(users, "name"), req["requested_by"] == F.col("u_id"), "left")
    out = named.select(
        "id", "client_id", "contact_person", "company_name", "division",
        F.col("u_name").alias("requester_name"), "amount", "reason", "approval_status", "created_at",
    )
    return newest_first(out)


def user_directory(
    users: DataFrame, principal: Principal = SUPER_ADMIN, sector: str | None = None, role: str | None = None
) -> DataFrame:
    """Users with their roles, by sector or division; callers below ACCOUNTS see their own sector."""
    wanted = sector if principal.role in ("SUPER_ADMIN", "ACCOUNTS") else principal.sector
    u = users
    if wanted is not None:
        w = F.lit(wanted.upper())
        u = u.where((F.upper("sector") == w) | (F.upper("division") == w))
    if role is not None:
        u = u.where(F.col("role") == F.lit(role))
    out = u.select("id", "name", "email", "role", "role_id", "division", "sector", "status", "is_deleted", "created_at")
    return newest_first(out)


def page_of(ranked: DataFrame, page: int, limit: int) -> DataFrame:
    """Rows of one page of a numbered list, with the list's total and page count."""
    total = ranked.agg(F.count(F.lit(1)).alias("total"))
    lo, hi = (page - 1) * limit + 1, page * limit
    out = ranked.where((F.col("position") >= lo) & (F.col("position") <= hi)).crossJoin(total)
    return out.withColumn("total_pages", F.ceil(F.col("total") / F.lit(limit)).cast("bigint"))


def client_directory(
    accounts: DataFrame,
    principal: Principal = SUPER_ADMIN,
    division: str | None = None,
    sector: str | None = None,
    search: str | None = None,
    page: int = 1,
    limit: int = 10,
) -> DataFrame:
    """One page of live client accounts, newest first."""
    limit = min(max(int(limit), 1), 100)
    acc = accounts.where(is_false("is_deleted"))
    wanted = division if principal.role == "SUPER_ADMIN" else principal.division
    if wanted is not None:
        acc = acc.where(F.col("division") == F.lit(wanted))
    if sector is not None:
        acc = acc.where(F.col("sector") == F.lit(sector))
    if search is not None:
        acc = acc.where(
            F.coalesce(wildcard_contains("name", search), F.lit(False))
            | F.coalesce(wildcard_contains("email", search), F.lit(False))
        )
    out = acc.select("id", "name", "email", "division", "sector", "client_code", "status", "created_at")
    return page_of(newest_first(out), page, limit).drop("created_at")


def invoice_detail(invoices: DataFrame, payments: DataFrame, users: DataFrame, principal: Principal = ADMIN) -> DataFrame:
    """Each visible invoice with its client user's name, its lines and all its payments."""
    inv = invoices.where(row_scope(principal))
    pay = payments.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.collect_list(
            F.struct("id", "payment_date", "amount", "payment_method", "is_deleted")
        ).alias("pays")
    )

    def newest_payment_first(a: Column, b: Column) -> Column:
        da, db = a["payment_date"], b["payment_date"]
        by_date = (
            F.when(da.isNull() & db.isNull(), F.lit(0))
            .when(da.isNull(), F.lit(-1))
            .when(db.isNull(), F.lit(1))
            .when(da > db, F.lit(-1))
            .when(da < db, F.lit(1))
            .otherwise(F.lit(0))
        )
        return F.when(by_date != 0, by_date).otherwise(
            F.when(a["id"] > b["id"], F.lit(-1)).when(a["id"] < b["id"], F.lit(1)).otherwise(F.lit(0))
        )

    lines = F.transform(
        F.array_sort(
            F.coalesce("items", F.array()),
            lambda a, b: F.when(a["id"] < b["id"], F.lit(-1)).when(a["id"] > b["id"], F.lit(1)).otherwise(F.lit(0)),
        ),
        lambda x: F.struct(
            x["id"].alias("id"),
            x["description"].alias("description"),
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
            x["total"].alias("total"),
        ),
    )
    joined = inv.join(pay, inv["id"] == pay["invoice_id"], "left").join(
        _users(users, "name"), F.col("client_id") == F.col("u_id"), "left"
    )
    empty = F.array().cast("array<struct<id:bigint,payment_date:date,amount:decimal(15,2),payment_method:string,is_deleted:boolean>>")
    return joined.select(
        "id",
        "invoice_number",
        F.col("u_name").alias("user_name"),
        "total_amount",
        "balance_amount",
        lines.alias("items"),
        F.coalesce(F.array_sort("pays", newest_payment_first), empty).alias("payments"),
    )


def client_profile(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Each client account with its linked user's registration and contract fields."""
    u = _users(users, "qid", "cr_number", "start_date", "renewal_date", "contract_type", "company_name")
    joined = accounts.join(u, accounts["user_id"] == F.col("u_id"), "left")
    return joined.select(
        F.col("id").alias("client_id"),
        "name",
        "email",
        "division",
        "sector",
        "client_code",
        "credit_limit",
        "user_id",
        F.col("u_qid").alias("qid"),
        F.col("u_cr_number").alias("cr_number"),
        F.col("u_start_date").alias("start_date"),
        F.col("u_renewal_date").alias("renewal_date"),
        F.col("u_contract_type").alias("contract_type"),
        F.col("u_company_name").alias("company_name"),
        _size("licenses").alias("license_count"),
        _size("agreements").alias("agreement_count"),
    )


def proposal_detail(proposals: DataFrame) -> DataFrame:
    """Each proposal with its line count, items total and recomputed total."""
    items = F.coalesce(F.col("items"), F.array())
    computed = F.aggregate(
        items,
        F.lit(0).cast(MONEY_SUM),
        lambda acc, x: (acc + F.coalesce(F.round(x["quantity"] * x["unit_price"], 2), F.lit(0))).cast(MONEY_SUM),
    )
    return proposals.select(
        "id",
        "proposal_number",
        _size("items").alias("line_count"),
        _sum_array("items", "total").alias("items_total"),
        computed.alias("computed_total"),
        "total_amount",
    )


def lead_follow_up_history(leads: DataFrame, users: DataFrame) -> DataFrame:
    """Every follow-up note with its author, numbered newest first within each lead."""

    def newest_first_cmp(a: Column, b: Column) -> Column:
        ca, cb = a["created_at"], b["created_at"]
        by_time = (
            F.when(ca.isNull() & cb.isNull(), F.lit(0))
            .when(ca.isNull(), F.lit(-1))
            .when(cb.isNull(), F.lit(1))
            .when(ca > cb, F.lit(-1))
            .when(ca < cb, F.lit(1))
            .otherwise(F.lit(0))
        )
        return F.when(by_time != 0, by_time).otherwise(
            F.when(a["id"] > b["id"], F.lit(-1)).when(a["id"] < b["id"], F.lit(1)).otherwise(F.lit(0))
        )

    fu = leads.select(
        F.col("id").alias("lead_id"),
        F.posexplode(F.array_sort(F.coalesce("follow_ups", F.array()), newest_first_cmp)).alias("pos", "f"),
    )
    named = fu.join(_users(users, "name"), F.col("f.user_id") == F.col("u_id"), "left")
    return named.select(
        "lead_id",
        F.col("f.id").alias("follow_up_id"),
        F.col("u_name").alias("author_name"),
        F.col("f.note").alias("note"),
        F.col("f.next_follow_up_date").alias("next_follow_up_date"),
        F.col("f.created_at").alias("created_at"),
        (F.col("pos") + 1).cast("int").alias("position"),
    )


def _k_newest(df: DataFrame, k: int, ts: str = "created_at", key: str = "id") -> DataFrame:
    """The k newest rows (NULL time first, ties by key descending) with position 1..k."""
    from pyspark.sql import Window

    order = [F.col(ts).desc_nulls_first(), F.col(key).desc()]
    head = df.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_invoices(
    invoices: DataFrame, users: DataFrame, view: str = "admin", k: int = 5, division: str | None = None
) -> DataFrame:
    """The k newest invoices, named as the admin or the accounts dashboard shows them."""
    inv = invoices
    if view == "admin":
        inv = inv.where(division_caseless("division", division))
    head = _k_newest(inv.select("id", "invoice_number", "client_id", "client_name", "total_amount", "status", "division", "created_at"), k)
    if view == "admin":
        client = F.coalesce(first_present("client_name"), F.lit("Unknown"))
        out = head.select("invoice_number", client.alias("client"), "total_amount", "status", "division", "position")
    else:
        named = head.join(_users(users, "name"), F.col("client_id") == F.col("u_id"), "left")
        client = F.coalesce(first_present("u_name"), F.lit("Walk-in Client"))
        out = named.select("invoice_number", client.alias("client"), "total_amount", "status", "division", "position")
    return out


def pending_payment_invoices(invoices: DataFrame, k: int = 5, division: str | None = None) -> DataFrame:
    """The k newest invoices still carrying a balance, shown with their full total."""
    inv = invoices.where((F.col("balance_amount") > 0) & division_caseless("division", division))
    head = _k_newest(inv.select("id", "invoice_number", "client_name", "total_amount", "status", "division", "created_at"), k)
    return head.select(
        "id",
        "invoice_number",
        F.coalesce(first_present("client_name"), F.lit("N/A")).alias("client"),
        F.col("total_amount").alias("amount"),
        "status",
        "division",
        "position",
    )


def recent_projects(projects: DataFrame, k: int = 5, division: str | None = None) -> DataFrame:
    """The k newest active projects with client, deadline and job count."""
    from ledgerlake.operators.dashboards import ADMIN_ACTIVE_PROJECT

    prj = projects.where(F.col("status").isin(*ADMIN_ACTIVE_PROJECT) & division_caseless("division", division))
    head = _k_newest(
        prj.select("id", "project_name", "client_name", "division", "status", "end_date", _size("jobs").alias("job_count"), "created_at"), k
    )
    return head.select(
        "id",
        "project_name",
        F.coalesce(F.col("client_name"), F.lit("N/A")).alias("client"),
        "division",
        "status",
        F.col("end_date").alias("deadline"),
        "job_count",
        "position",
    )
