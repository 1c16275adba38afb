"""Texts that carry special characters: CSV fields, search terms and JSON that is no array."""

from __future__ import annotations
from ledgerlake.operators.documents import export_invoices_csv, read_invoice_csv
from ledgerlake.operators.workforce import promote_identity_documents


def test_csv_export_reads_back_unchanged(spark, odd, tmp_path):
    stored = spark.read.parquet(f"{odd}/invoices.parquet")
    base = stored.limit(1).drop("notes", "items")
    notes = ["", None, " padded ", "a,b", 'say "hi"', "two\nlines", "r\r\nn", '"', '""', "back\\slash", '\\"', " "]
    texts = spark.createDataFrame([(n,) for n in notes], "notes string")
    headers = stored.drop("items")
    rows = headers.unionByName(base.join(texts))
    export_invoices_csv(rows, f"{tmp_path}/csv")
    back = read_invoice_csv(spark, f"{tmp_path}/csv", headers.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))


def test_a_json_object_is_no_document_list(spark):
    entry = '{"type": "QID", "number": "9", "expiryDate": "2030-01-01"}'
    cols = "id bigint, documents string, qid_number string, qid_expiry date, passport_number string, passport_expiry date"
    staff = spark.createDataFrame([(1, entry, "1", None, None, None), (2, f" [{entry}]", "1", None, None, None)], cols)
    assert [(r.employee_id, r.qid_number) for r in promote_identity_documents(staff).collect()] == [(1, "1"), (2, "9")]
