"""Client accounts and users kept in step, and records that stand for the same party."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import norm, not_true
from ledgerlake.functions.groups import connected_groups, links_by_key
from ledgerlake.functions.numbering import highest_by_prefix, issue_numbers
from ledgerlake.functions.ranking import id_buckets

# Client code prefix of each normalised division; any other division is general.
CLIENT_CODE_PREFIX = {"TRADING": "TRD", "CONTRACTING": "CON"}
GENERAL_PREFIX = "GEN"


def client_code_prefix(division) -> F.Column:
    d = division
    return F.when(d == "TRADING", F.lit("TRD")).when(d == "CONTRACTING", F.lit("CON")).otherwise(F.lit(GENERAL_PREFIX))


def client_user_sync(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """A new client account for every live CLIENT user without one, with the next client code."""
    linked = accounts.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("linked"))
    todo = users.where((F.col("role") == "CLIENT") & ~F.coalesce(F.col("is_deleted"), F.lit(False)))
    todo = todo.join(linked, todo["id"] == linked["linked"], "left_anti")
    division = norm("division")
    division = F.when(division == "", F.lit(None)).otherwise(division)
    rows = todo.select(
        F.col("id").alias("user_id"),
        F.coalesce("company_name", F.lit("")).alias("name"),
        "email",
        F.col("name").alias("contact_person"),
        F.coalesce(division, F.col("division")).alias("division"),
        F.coalesce(division, F.col("sector")).alias("sector"),
        client_code_prefix(division).alias("prefix"),
    )
    last = highest_by_prefix(accounts, "client_code", ["TRD", "CON", GENERAL_PREFIX])
    order = [F.col("user_id").asc()]
    numbered = issue_numbers(rows, "prefix", order, id_buckets("user_id"), last, "client_code")
    return numbered.select("user_id", "name", "email", "contact_person", "division", "sector", "client_code")


# Details that a client account passes on to its user, as user column: account column.
SHARED_DETAILS = {"company_name": "name", "address": "address", "phone": "phone", "division": "division", "sector": "sector"}


def client_details_sync(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Users whose linked client account was edited after them, with the details they take over from it.

    Blank details change nothing, and users that already agree are left out.
    """
    newest = F.max_by(F.struct("id", *SHARED_DETAILS.values()), F.struct("updated_at", "id"))
    edited = accounts.where(not_true("is_deleted") & F.col("updated_at").isNotNull() & F.col("user_id").isNotNull())
    latest = edited.groupBy("user_id").agg(newest.alias("account"), F.max("updated_at").alias("edited_at"))
    both = users.join(latest, users["id"] == F.col("user_id")).where(F.col("updated_at").isNull() | (F.col("edited_at") > F.col("updated_at")))
    taken = {mine: F.when(F.col(f"account.{theirs}").rlike(r"\S"), F.col(f"account.{theirs}")).otherwise(F.col(mine)) for mine, theirs in SHARED_DETAILS.items()}
    changed = reduce(lambda a, b: a | b, (~value.eqNullSafe(F.col(mine)) for mine, value in taken.items()))
    return both.where(changed).select("user_id", F.col("account.id").alias("client_id"), *(value.alias(mine) for mine, value in taken.items()))


def with_client_details(users: DataFrame, synced: DataFrame) -> DataFrame:
    """``users`` with the details found by :func:`client_details_sync`."""
    new = synced.select(F.col("user_id").alias("_id"), F.struct(*SHARED_DETAILS).alias("_new"))
    both = users.join(new, F.col("id") == F.col("_id"), "left")
    return both.withColumns({c: F.when(F.col("_id").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in SHARED_DETAILS}).select(*users.columns)


# Tables whose records may stand for one party, the one that names it first.
PARTY_SOURCES = ("client_accounts", "erp_users", "employees", "leads")


def party_resolution(accounts: DataFrame, users: DataFrame, employees: DataFrame, leads: DataFrame) -> DataFrame:
    """The party of every account, user, employee and lead: records connected by e-mail, phone digits or the account's user."""
    def blank_to_none(text):
        return F.when(text != "", text)

    def records(place: int, table: DataFrame) -> DataFrame:
        node = F.struct(F.lit(place).alias("place"), F.col("id").alias("id"))
        return table.select(node.alias("node"), blank_to_none(F.lower(F.trim("email"))).alias("email"), blank_to_none(F.regexp_replace("phone", "[^0-9]", "")).alias("phone"))

    everyone = reduce(DataFrame.unionByName, (records(n, table) for n, table in enumerate((accounts, users, employees, leads))))
    known = users.select(F.col("id").alias("user_id"), F.struct(F.lit(1).alias("place"), F.col("id").alias("id")).alias("b"))
    logins = accounts.join(known, "user_id").select(F.struct(F.lit(0).alias("place"), F.col("id").alias("id")).alias("a"), "b")
    groups = connected_groups(links_by_key(everyone, "node", "email").union(links_by_key(everyone, "node", "phone")).union(logins))
    found = everyone.select("node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    source = lambda node: F.array(*map(F.lit, PARTY_SOURCES))[F.col(f"{node}.place")]
    return found.join(sizes, "root", "left").select(
        source("node").alias("source"), F.col("node.id").alias("id"), source("root").alias("party_source"), F.col("root.id").alias("party_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("party_size")
    )
