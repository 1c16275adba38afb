"""Records derived from accepted business events: notifications, audit rows, purges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import is_false


def notification_feed(
    intake: DataFrame, postings: DataFrame, limit_decisions: DataFrame, invoices: DataFrame, matches: DataFrame
) -> DataFrame:
    """One notification per accepted event, addressed to the user it concerns.

    Credit-limit breaches on new invoices go to administrators (no single
    user), payments to the invoice's client user, credit-limit decisions to
    the user matched to the client account.
    """
    breach = intake.where(F.col("accepted") & (F.col("approval_status") == "pending")).select(
        F.col("seq").alias("event_seq"),
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit("ADMIN").alias("audience"),
        F.lit("Credit limit exceeded").alias("title"),
        F.format_string("Invoice %s for client %s exceeds the credit limit", F.col("invoice_number"),
                        F.col("client_user_id").cast("string")).alias("message"),
        F.lit("APPROVAL").alias("type"),
        F.lit(None).cast("bigint").alias("reference_id"),
    )
    clients = invoices.select(F.col("id").alias("i_id"), F.col("client_id").alias("i_client"), "invoice_number")
    paid = postings.where(F.col("accepted")).join(clients, F.col("invoice_id") == F.col("i_id"), "left").select(
        F.col("seq").alias("event_seq"),
        F.col("i_client").alias("user_id"),
        F.lit("CLIENT").alias("audience"),
        F.lit("Payment received").alias("title"),
        F.format_string("Payment of %s received for invoice %s", F.format_number("amount", 2), F.col("invoice_number")).alias("message"),
        F.lit("PAYMENT").alias("type"),
        F.col("invoice_id").alias("reference_id"),
    )
    credit = limit_decisions.join(matches.where(F.col("user_id").isNotNull()), "client_id").select(
        F.col("decided_seq").alias("event_seq"),
        "user_id",
        F.lit("CLIENT").alias("audience"),
        F.lit("Credit limit updated").alias("title"),
        F.format_string("Your credit limit is now %s", F.format_number("new_limit", 2)).alias("message"),
        F.lit("INFO").alias("type"),
        F.col("client_id").alias("reference_id"),
    )
    return breach.unionByName(paid).unionByName(credit)


def audit_trail_build(
    approvals: DataFrame, invoices: DataFrame, status_updates_raw: DataFrame, intake: DataFrame
) -> DataFrame:
    """One audit row with old and new values per real status change and credit override."""
    inv = invoices.select(F.col("id").alias("i_id"), F.col("approval_status").alias("stored_approval"), F.col("status").alias("stored_status"))
    app = approvals.where(F.col("accepted") & (F.col("entity_type") == "INVOICE")).join(
        inv, F.col("entity_id") == F.col("i_id"), "left"
    )
    from pyspark.sql import Window

    before = F.coalesce(F.lag("status_after").over(Window.partitionBy("entity_id").orderBy("seq")), F.col("stored_approval"))
    app = app.withColumn("old", before).where(~F.col("status_after").eqNullSafe(F.col("old")))
    status_change = app.select(
        "seq", F.lit("STATUS_CHANGE").alias("action"), F.lit("invoice").alias("entity_type"), F.col("entity_id"),
        F.to_json(F.struct(F.col("old").alias("approval_status"))).alias("old_value"),
        F.to_json(F.struct(F.col("status_after").alias("approval_status"))).alias("new_value"),
    )
    st = status_updates_raw.join(inv, F.col("invoice_id") == F.col("i_id"), "left")
    old = F.coalesce(F.lag("status").over(Window.partitionBy("invoice_id").orderBy("seq")), F.col("stored_status"))
    st = st.withColumn("old", old).where(~F.col("status").eqNullSafe(F.col("old")))
    pay_change = st.select(
        "seq", F.lit("PAYMENT_STATUS_CHANGE").alias("action"), F.lit("invoice").alias("entity_type"),
        F.col("invoice_id").alias("entity_id"),
        F.to_json(F.struct(F.col("old").alias("status"))).alias("old_value"),
        F.to_json(F.struct(F.col("status").alias("status"))).alias("new_value"),
    )
    override = intake.where(F.col("accepted") & (F.col("approval_status") == "pending")).select(
        "seq", F.lit("CREDIT_OVERRIDE").alias("action"), F.lit("invoice").alias("entity_type"),
        F.lit(None).cast("bigint").alias("entity_id"),
        F.lit(None).cast("string").alias("old_value"),
        F.to_json(F.struct("invoice_number", "client_user_id", "total_amount", "approval_status")).alias("new_value"),
    )
    return status_change.unionByName(pay_change).unionByName(override)


# What erasing a party does to each referencing column: delete the row, or set the reference to NULL.
PURGE_POLICY = (
    ("invoices", "client_id", "users", "nullify"),
    ("projects", "client_id", "users", "nullify"),
    ("quotations", "client_id", "users", "nullify"),
    ("boqs", "client_id", "users", "nullify"),
    ("leads", "assigned_to", "users", "nullify"),
    ("leads", "created_by", "users", "nullify"),
    ("client_accounts", "user_id", "users", "nullify"),
    ("proposals", "client_id", "clients", "nullify"),
    ("erp_users", "client_id", "clients", "nullify"),
)


def purge_parties(tables: dict[str, DataFrame], user_ids: DataFrame, client_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Erase users and client accounts: delete them (licences and agreements go with the
    account rows), and null every reference to them.  Returns the new tables and a
    summary of (table_name, column_name, action, rows)."""
    ids = {"users": user_ids.select(F.col("id").alias("_gone")).distinct(),
           "clients": client_ids.select(F.col("id").alias("_gone")).distinct()}
    out = dict(tables)
    summary = []
    for table, column, party, _ in PURGE_POLICY:
        df = out[table]
        joined = df.join(ids[party], F.col(column) == F.col("_gone"), "left")
        hit = F.col("_gone").isNotNull()
        summary.append(joined.agg(F.count(F.when(hit, 1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("nullify").alias("action"), "rows"))
        out[table] = joined.select(*[F.when(hit, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                                     if c == column else F.col(c) for c in df.columns])
    for table, party in (("erp_users", "users"), ("client_accounts", "clients")):
        df = out[table]
        summary.append(df.join(ids[party], F.col("id") == F.col("_gone"), "left_semi").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit("id").alias("column_name"), F.lit("delete").alias("action"), "rows"))
        out[table] = df.join(ids[party], F.col("id") == F.col("_gone"), "left_anti")
    result = summary[0]
    for s in summary[1:]:
        result = result.unionByName(s)
    return out, result


def soft_deleted(df: DataFrame) -> DataFrame:
    """Rows flagged deleted: the parties a purge erases by default."""
    return df.where(~is_false("is_deleted") & F.col("is_deleted").isNotNull())
