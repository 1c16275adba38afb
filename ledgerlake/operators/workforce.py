"""Workforce and compliance: the staff roster, staffing contracts and document expiry.

Documents come from three places: flat identity columns and a JSON list on
employees, file columns on users, and nested licences and agreements on
client accounts.  Each becomes rows of one shape so that one register can
follow every expiry date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    DEFAULT_AS_OF,
    as_date,
    as_datetime,
    count_where,
    expiry_status,
    first_present,
    is_false,
    ts_lit,
)
from ledgerlake.functions.scope import division_caseless

# Company shown on a staffing contract when neither the client user nor the
# employee names one.
DEFAULT_COMPANY = "In-house"

DOCUMENT_SCHEMA = "array<struct<type:string,number:string,expiryDate:string,fileUrl:string>>"


def _document_entries() -> Column:
    """The entries of the ``documents`` JSON; none unless it is an array."""
    entries = F.when(F.trim("documents").startswith("["), F.from_json("documents", DOCUMENT_SCHEMA))
    return F.coalesce(entries, F.array().cast(DOCUMENT_SCHEMA))


def eligible_users(users: DataFrame) -> DataFrame:
    """Users who count as staff: not deleted and not SUPER_ADMIN (NULL role excluded)."""
    return users.where(is_false("is_deleted") & (F.col("role") != "SUPER_ADMIN"))


def _key(c: str) -> Column:
    """Lower-cased matching key; empty text never matches."""
    k = F.lower(F.col(c))
    return F.when(k == "", F.lit(None).cast("string")).otherwise(k)


def employee_roster(employees: DataFrame, users: DataFrame) -> DataFrame:
    """Every employee, then each eligible user whose e-mail and name are both unseen.

    Users are taken in id order and only users who join add their keys, so
    the choice is greedy.  It is computed in rounds: a user who comes first
    in both its e-mail group and its name group among the undecided users
    certainly joins; users sharing a key with a new member are dropped; the
    rest wait for the next round.  Each round cuts lineage with a checkpoint.
    """
    from ledgerlake.session import checkpoint_dir

    spark = employees.sparkSession
    emp_rows = employees.select(
        F.concat(F.lit("EMP-"), F.col("id").cast("string")).alias("roster_id"),
        F.lit("EMPLOYEE").alias("source"),
        F.col("id").alias("source_id"),
        "name",
        "email",
        "division",
        "status",
    )
    emp_email = employees.select(_key("email").alias("k")).where("k IS NOT NULL").distinct()
    emp_name = employees.select(_key("name").alias("k")).where("k IS NOT NULL").distinct()
    cand = eligible_users(users).select("id", "name", "email", "division", "status", _key("email").alias("ek"), _key("name").alias("nk"))
    cand = cand.join(emp_email, cand["ek"] == emp_email["k"], "left_anti")
    cand = cand.join(emp_name, cand["nk"] == emp_name["k"], "left_anti")
    checkpoint_dir(spark)
    pending = cand.checkpoint()
    joined_parts: list[DataFrame] = []
    while not pending.isEmpty():
        first_e = pending.where("ek IS NOT NULL").groupBy("ek").agg(F.min("id").alias("fe"))
        first_n = pending.where("nk IS NOT NULL").groupBy("nk").agg(F.min("id").alias("fn"))
        marked = pending.join(first_e, "ek", "left").join(first_n, "nk", "left")
        winners = marked.where(
            (F.col("ek").isNull() | (F.col("fe") == F.col("id"))) & (F.col("nk").isNull() | (F.col("fn") == F.col("id")))
        ).drop("fe", "fn").checkpoint()
        joined_parts.append(winners)
        rest = pending.join(winners.select("id"), "id", "left_anti")
        rest = rest.join(winners.select(F.col("ek").alias("wk")).where("wk IS NOT NULL"), F.col("ek") == F.col("wk"), "left_anti")
        rest = rest.join(winners.select(F.col("nk").alias("wn")).where("wn IS NOT NULL"), F.col("nk") == F.col("wn"), "left_anti")
        pending = rest.checkpoint()
    user_rows = [
        w.select(
            F.concat(F.lit("USR-"), F.col("id").cast("string")).alias("roster_id"),
            F.lit("USER").alias("source"),
            F.col("id").alias("source_id"),
            "name",
            "email",
            "division",
            "status",
        )
        for w in joined_parts
    ]
    out = emp_rows
    for part in user_rows:
        out = out.unionByName(part)
    return out


def workforce_kpis(employees: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF, roster: DataFrame | None = None) -> DataFrame:
    """One row: roster size, active staff, and people with documents expiring or expired."""
    if roster is None:
        roster = employee_roster(employees, users)
    now = ts_lit(as_datetime(as_of))
    soon = now + F.expr("INTERVAL 30 DAYS")

    def within(c: str) -> Column:
        t = F.col(c).cast("timestamp_ntz")
        return (t >= now) & (t <= soon)

    def before(c: str) -> Column:
        return F.col(c).cast("timestamp_ntz") < now

    size = roster.agg(F.count(F.lit(1)).alias("roster_size"), count_where(F.col("status") == "Active").alias("active"))
    emp = employees.agg(
        count_where(within("qid_expiry") | within("passport_expiry")).alias("e_soon"),
        count_where(before("qid_expiry") | before("passport_expiry")).alias("e_gone"),
    )
    usr = eligible_users(users).agg(
        count_where(within("renewal_date")).alias("u_soon"), count_where(before("renewal_date")).alias("u_gone")
    )
    return size.crossJoin(emp).crossJoin(usr).select(
        "roster_size",
        "active",
        (F.col("e_soon") + F.col("u_soon")).alias("expiring"),
        (F.col("e_gone") + F.col("u_gone")).alias("expired"),
    )


def company_matches(users: DataFrame) -> DataFrame:
    """For each lower-cased user name or company name, the newest user carrying it."""
    keys = users.select(
        F.explode(F.array_distinct(F.array_compact(F.array(F.lower("name"), F.lower("company_name"))))).alias("company_key"),
        F.struct(
            F.col("created_at").isNull().alias("undated"),
            F.col("created_at").alias("created_at"),
            F.col("id").alias("id"),
            F.col("name").alias("name"),
            F.col("company_name").alias("company_name"),
        ).alias("u"),
    )
    return keys.groupBy("company_key").agg(F.max("u").alias("u")).select(
        "company_key", F.col("u.name").alias("m_name"), F.col("u.company_name").alias("m_company")
    )


def _with_company(employees: DataFrame, users: DataFrame, default_company: str) -> DataFrame:
    matched = employees.join(company_matches(users), F.lower(employees["company"]) == F.col("company_key"), "left")
    return matched.withColumn(
        "company_name", F.coalesce(first_present("m_company", "company"), F.lit(default_company))
    )


def staff_contracts(employees: DataFrame, users: DataFrame, default_company: str = DEFAULT_COMPANY) -> DataFrame:
    """Per employee: the client user their company names, company, role, sector and status."""
    e = _with_company(employees, users, default_company)
    return e.select(
        F.concat(F.lit("EMP-"), F.col("id").cast("string")).alias("contract_id"),
        F.col("id").alias("employee_id"),
        F.col("name").alias("employee_name"),
        F.coalesce(F.col("m_name"), F.lit("N/A")).alias("client_name"),
        "company_name",
        F.coalesce(first_present("role"), F.lit("Staff")).alias("role"),
        F.coalesce(first_present("division"), F.lit("N/A")).alias("sector"),
        F.when(F.col("status") == "Active", F.lit("Active")).otherwise(F.lit("Inactive")).alias("status"),
        F.col("joined_date").alias("start_date"),
    )


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def employee_documents(
    employees: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF, default_company: str = DEFAULT_COMPANY
) -> DataFrame:
    """One row per employee document: identity columns first, then complete JSON entries."""
    e = _with_company(employees, users, default_company)
    doc = "struct<name:string,number:string,expiry_date:date,document_url:string>"
    qid = F.when(
        _present(F.col("qid_number")) & F.col("qid_expiry").isNotNull(),
        F.array(F.struct(F.lit("QID").alias("name"), F.col("qid_number").alias("number"),
                         F.col("qid_expiry").alias("expiry_date"), F.lit(None).cast("string").alias("document_url"))),
    ).otherwise(F.array().cast(f"array<{doc}>"))
    passport = F.when(
        _present(F.col("passport_number")) & F.col("passport_expiry").isNotNull(),
        F.array(F.struct(F.lit("Passport").alias("name"), F.col("passport_number").alias("number"),
                         F.col("passport_expiry").alias("expiry_date"), F.lit(None).cast("string").alias("document_url"))),
    ).otherwise(F.array().cast(f"array<{doc}>"))
    parsed = _document_entries()
    extra = F.transform(
        F.filter(
            parsed,
            lambda d: _present(d["type"]) & _present(d["number"]) & _present(d["expiryDate"]) & ~d["type"].isin("QID", "Passport"),
        ),
        lambda d: F.struct(d["type"].alias("name"), d["number"].alias("number"),
                           d["expiryDate"].try_cast("date").alias("expiry_date"), d["fileUrl"].alias("document_url")),
    )
    docs = F.concat(qid, passport, extra)
    rows = e.select("id", "company_name", F.posexplode(docs).alias("i", "d"))
    days = F.datediff(F.col("d.expiry_date"), F.lit(as_date(as_of)))
    return rows.select(
        F.col("id").alias("employee_id"),
        (F.col("i") + 1).cast("int").alias("doc_index"),
        F.concat(F.lit("emp-"), F.col("id").cast("string"), F.lit("-"),
                 F.regexp_replace(F.lower("d.name"), r"\s+", "-")).alias("doc_id"),
        F.col("d.name").alias("name"),
        F.col("d.number").alias("number"),
        F.col("d.expiry_date").alias("expiry_date"),
        days.alias("days_left"),
        expiry_status(days).alias("status"),
        F.col("d.document_url").alias("document_url"),
        "company_name",
    )


def promote_identity_documents(employees: DataFrame) -> DataFrame:
    """Flat QID and passport columns corrected from the first matching JSON entries."""
    parsed = _document_entries()

    def first_of(kind: str) -> Column:
        return F.get(F.filter(parsed, lambda d: d["type"] == kind), 0)

    qid, pas = first_of("QID"), first_of("Passport")

    def number(entry: Column, stored: str) -> Column:
        return F.when(_present(entry["number"]), entry["number"]).otherwise(F.col(stored))

    def expiry(entry: Column, stored: str) -> Column:
        read = F.when(_present(entry["expiryDate"]), entry["expiryDate"].try_cast("date"))
        return F.coalesce(read, F.col(stored))

    out = employees.select(
        F.col("id").alias("employee_id"),
        number(qid, "qid_number").alias("qid_number"),
        expiry(qid, "qid_expiry").alias("qid_expiry"),
        number(pas, "passport_number").alias("passport_number"),
        expiry(pas, "passport_expiry").alias("passport_expiry"),
        F.col("qid_number").alias("o1"),
        F.col("qid_expiry").alias("o2"),
        F.col("passport_number").alias("o3"),
        F.col("passport_expiry").alias("o4"),
    )
    changed = (
        ~F.col("qid_number").eqNullSafe(F.col("o1"))
        | ~F.col("qid_expiry").eqNullSafe(F.col("o2"))
        | ~F.col("passport_number").eqNullSafe(F.col("o3"))
        | ~F.col("passport_expiry").eqNullSafe(F.col("o4"))
    )
    return out.select("employee_id", "qid_number", "qid_expiry", "passport_number", "passport_expiry", changed.alias("changed"))


def user_documents(users: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """QID and CR document rows of live users, both expiring on the renewal date."""
    live = users.where(is_false("is_deleted"))
    docs = F.array_compact(
        F.array(
            F.when(_present(F.col("qid_doc_url")), F.struct(F.lit("QID").alias("type"),
                   F.coalesce(first_present("qid"), F.lit("N/A")).alias("number"), F.col("qid_doc_url").alias("file_url"))),
            F.when(_present(F.col("cr_doc_url")), F.struct(F.lit("CR Number").alias("type"),
                   F.lit("N/A").alias("number"), F.col("cr_doc_url").alias("file_url"))),
        )
    )
    rows = live.select(F.col("id").alias("user_id"), "renewal_date", F.explode(docs).alias("d"))
    days = F.datediff(F.col("renewal_date"), F.lit(as_date(as_of)))
    return rows.select(
        "user_id",
        F.col("d.type").alias("type"),
        F.col("d.number").alias("number"),
        F.col("renewal_date").alias("expiry_date"),
        days.alias("days_left"),
        expiry_status(days).alias("status"),
        F.col("d.file_url").alias("file_url"),
    )


def client_documents(accounts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every client licence and agreement with days left and expiry status."""
    lic = accounts.select(F.col("id").alias("client_id"), F.explode("licenses").alias("l")).select(
        F.concat(F.lit("lic-"), F.col("l.id").cast("string")).alias("doc_id"),
        "client_id",
        F.lit("Compliance").alias("category"),
        F.col("l.license_type").alias("name"),
        F.col("l.license_number").alias("number"),
        F.col("l.expiry_date").alias("expiry_date"),
    )
    agr = accounts.select(F.col("id").alias("client_id"), F.explode("agreements").alias("a")).select(
        F.concat(F.lit("agr-"), F.col("a.id").cast("string")).alias("doc_id"),
        "client_id",
        F.lit("Contract").alias("category"),
        F.col("a.title").alias("name"),
        F.concat(F.lit("AGR-"), F.col("a.id").cast("string")).alias("number"),
        F.col("a.end_date").alias("expiry_date"),
    )
    days = F.datediff(F.col("expiry_date"), F.lit(as_date(as_of)))
    return lic.unionByName(agr).select("*", days.alias("days_left"), expiry_status(days).alias("status"))


def document_expiry_register(accounts: DataFrame, employees: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All tracked documents of clients, employees and users in one register."""
    cols = ["doc_key", "owner_type", "owner_id", "name", "number", "expiry_date", "days_left", "status"]
    c = client_documents(accounts, as_of).select(
        F.col("doc_id").alias("doc_key"), F.lit("CLIENT").alias("owner_type"), F.col("client_id").alias("owner_id"),
        "name", "number", "expiry_date", "days_left", "status",
    )
    e = employee_documents(employees, users, as_of).select(
        F.concat(F.lit("emp-"), F.col("employee_id").cast("string"), F.lit("-"), F.col("doc_index").cast("string")).alias("doc_key"),
        F.lit("EMPLOYEE").alias("owner_type"), F.col("employee_id").alias("owner_id"),
        "name", "number", "expiry_date", "days_left", "status",
    )
    u = user_documents(users, as_of).select(
        F.concat(F.lit("usr-"), F.col("user_id").cast("string"), F.lit("-"),
                 F.regexp_replace(F.lower("type"), " ", "-")).alias("doc_key"),
        F.lit("USER").alias("owner_type"), F.col("user_id").alias("owner_id"),
        F.col("type").alias("name"), "number", "expiry_date", "days_left", "status",
    )
    return c.select(*cols).unionByName(e.select(*cols)).unionByName(u.select(*cols))


def recent_employees(employees: DataFrame, users: DataFrame, k: int = 5, division: str | None = None) -> DataFrame:
    """The k newest people across employees and eligible users, not de-duplicated."""
    people = employees.select(
        F.concat(F.lit("EMP-"), F.col("id").cast("string")).alias("roster_id"), "name", "division", "created_at"
    ).unionByName(
        eligible_users(users).select(
            F.concat(F.lit("USR-"), F.col("id").cast("string")).alias("roster_id"), "name", "division", "created_at"
        )
    )
    people = people.where(division_caseless("division", division))
    order = [F.col("created_at").desc_nulls_last(), F.col("roster_id").asc()]
    head = people.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
