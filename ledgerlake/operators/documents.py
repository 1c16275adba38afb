"""Document numbering and export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import DEFAULT_AS_OF, as_date, blank_to_null
from ledgerlake.functions.numbering import issue_numbers
from ledgerlake.functions.ranking import add_position, order_buckets

# Invoice header columns shown in the export result, in table order.
EXPORT_COLUMNS = (
    "id", "invoice_number", "client_id", "client_name", "division", "total_amount", "balance_amount", "status", "notes", "created_at",
)
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def number_proposals(arrivals: DataFrame) -> DataFrame:
    """PRO-{year}-NNNN for proposals arriving in order of created_at (NULLs last) then id.

    ``arrivals`` has (id, proposal_date, created_at); the year is that of the
    proposal date, else of created_at's date, and NNNN counts that year's
    earlier arrivals plus one.  Rows without any date get no number.
    """
    dated = arrivals.select(
        "id", "created_at", F.year(F.coalesce(F.col("proposal_date"), F.to_date("created_at"))).alias("year")
    )
    order = [F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    ranked = add_position(dated.where(F.col("year").isNotNull()), order,
                          order_buckets("created_at", False, False, "id", False), "n", partition=["year"])
    numbered = ranked.select("id", "year", F.format_string("PRO-%d-%04d", F.col("year"), F.col("n")).alias("issued_number"))
    undated = dated.where(F.col("year").isNull()).select("id", "year", F.lit(None).cast("string").alias("issued_number"))
    return numbered.unionByName(undated).select("id", F.col("year").cast("int").alias("year"), "issued_number")


def issue_boq_numbers(boqs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(id, boq_number) for every BOQ without a number: BOQ-{year}-NNNN, continuing the highest stored one of that year.

    The year is that of created_at, else of ``as_of``; numbers follow
    created_at (NULLs last), then id.
    """
    stored = boqs.select(
        F.regexp_extract("boq_number", r"^(BOQ-[0-9]+)-([0-9]+)$", 1).alias("prefix"),
        F.regexp_extract("boq_number", r"^(BOQ-[0-9]+)-([0-9]+)$", 2).try_cast("bigint").alias("n"),
    )
    last = stored.where("n IS NOT NULL").groupBy("prefix").agg(F.max("n").alias("last_number"))
    year = F.coalesce(F.year("created_at"), F.lit(as_date(as_of).year))
    missing = boqs.where(blank_to_null("boq_number").isNull()).select("id", "created_at", F.concat(F.lit("BOQ-"), year).alias("series"))
    order = [F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    return issue_numbers(
        missing, "series", order, order_buckets("created_at", False, False, "id", False), last, "boq_number", width=4
    ).select("id", "boq_number")


def with_boq_numbers(boqs: DataFrame, issued: DataFrame) -> DataFrame:
    """``boqs`` with the issued numbers (id, boq_number) filled in; all other values stay."""
    new = issued.select(F.col("id").alias("_id"), F.col("boq_number").alias("_issued"))
    return boqs.join(new, F.col("id") == F.col("_id"), "left").withColumn("boq_number", F.coalesce("_issued", "boq_number")).drop("_id", "_issued")


def invoice_export_rows(invoices: DataFrame) -> DataFrame:
    """Every invoice header, deleted ones included, as the export lists it."""
    return invoices.select(*EXPORT_COLUMNS)


def export_invoices_csv(invoices: DataFrame, path: str) -> None:
    """Write every invoice header column (not the lines) as a quoted CSV folder with a header."""
    headers = invoices.drop("items")
    headers.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_invoice_csv(spark, path: str, schema) -> DataFrame:
    """Read an exported invoice CSV folder back with the header columns' declared types."""
    # A bare empty field is read as this text and then as NULL, so that a quoted one stays an empty text.
    options = CSV_OPTIONS | {"nullValue": "\x00", "emptyValue": "", "multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(path)
