"""Changes of business records: their history, the rows they end as, and the tables they lead to.

A change says which request created, updated or deleted which row, and
``patch`` holds the new values of the columns it set, as text.  A name with a
plus, such as ``follow_ups+``, adds one entry (JSON) to a nested list, or
replaces the entry with the same id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerlake.functions.columns import MONEY

# The columns that show a record's status, approval and amount.
SHOWN = {
    "invoices": ("status", "approval_status", "balance_amount"),
    "payments": (None, None, "amount"),
    "internal_expenses": (None, "approval_status", "total_amount"),
    "quotations": ("status", None, "total_amount"),
    "boqs": ("status", None, "total_amount"),
    "projects": ("status", None, "contract_value"),
    "leads": ("status", None, None),
    "client_accounts": ("status", None, "credit_limit"),
}
_SLOTS = ("status", "approval_status", "amount")
CHANGE_COLUMNS = ["seq", "table_name", "id", "change", "patch"]


def no_patch() -> Column:
    return F.create_map().cast("map<string,string>")


def change(rows: DataFrame, table: str, row_id: str, kind: str, patch: dict[str, Column] | None = None, only_if: dict[str, Column] | None = None) -> DataFrame:
    """One change for each of ``rows``; a column listed in ``only_if`` is set only where its condition holds."""
    only_if = only_if or {}
    entries = [F.when(only_if.get(name, F.lit(True)), F.struct(F.lit(name).alias("k"), value.cast("string").alias("v"))) for name, value in (patch or {}).items()]
    packed = F.map_from_entries(F.array_compact(F.array(*entries))) if entries else no_patch()
    return rows.select("seq", F.lit(table).alias("table_name"), F.col(row_id).alias("id"), F.lit(kind).alias("change"), packed.cast("map<string,string>").alias("patch"))


def shown_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, stored) with the shown values of every stored row."""
    def one(name: str) -> DataFrame:
        values = [(F.col(c) if c else F.lit(None)).cast(MONEY if slot == "amount" else "string").alias(slot) for slot, c in zip(_SLOTS, SHOWN[name])]
        return tables[name].select(F.lit(name).alias("table_name"), "id", F.struct(*values).alias("stored"))

    return reduce(DataFrame.unionByName, map(one, tables))


def record_history(changes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``changes`` with the shown values before (``old``) and after (``new``) each of them.

    Old values of created rows and new values of deleted rows are NULL.
    """
    before = Window.partitionBy("table_name", "id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("table_name", "id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    set_here = {}
    for n, slot in enumerate(_SLOTS):
        names = F.create_map(*(F.lit(x) for table, columns in SHOWN.items() if columns[n] for x in (table, columns[n])))
        name = F.coalesce(names[F.col("table_name")], F.lit(""))
        value = F.try_element_at("patch", name).cast(MONEY if slot == "amount" else "string")
        set_here[slot] = F.when(F.map_contains_key("patch", name), F.struct(value.alias("v")))

    def values(window: Window) -> Column:
        last = {slot: F.last(f"set_{slot}", ignorenulls=True).over(window) for slot in _SLOTS}
        return F.struct(*(F.when(last[slot].isNotNull(), last[slot]["v"]).otherwise(F.col(f"stored.{slot}")).alias(slot) for slot in _SLOTS))

    rows = changes.join(shown_values(tables), ["table_name", "id"], "left").withColumns({f"set_{slot}": c for slot, c in set_here.items()})
    rows = rows.withColumns({"old": values(before), "new": values(upto)})
    return rows.select(
        *changes.columns, F.when(F.col("change") != "created", F.col("old")).alias("old"), F.when(F.col("change") != "deleted", F.col("new")).alias("new")
    )


def final_records(history: DataFrame) -> DataFrame:
    """The rows that differ from the stored tables after all changes, as they end."""
    last = history.groupBy("table_name", "id").agg(
        F.min_by("change", "seq").alias("first"), F.max_by(F.struct("change", "new"), "seq").alias("last"), F.max("seq").alias("last_seq")
    )
    created, deleted = F.col("first") == "created", F.col("last.change") == "deleted"
    kind = F.when(deleted, F.lit("deleted")).when(created, F.lit("created")).otherwise(F.lit("updated"))
    return last.where(~(created & deleted)).select("table_name", "id", kind.alias("change"), *(F.col(f"last.new.{slot}").alias(slot) for slot in _SLOTS), "last_seq")


def next_table(name: str, stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` after the changes of that table, nested lists included.  Needs ``received_at`` beside the change."""
    mine = changes.where(F.col("table_name") == name)
    fields = [field for field in stored.schema.fields if field.name not in ("id", "updated_at")]
    lists = [field.name for field in fields if isinstance(field.dataType, ArrayType)]

    def last_set(column: str) -> Column:
        sets_it = F.map_contains_key("patch", F.lit(column))
        return F.max_by(F.struct(F.try_element_at("patch", F.lit(column)).alias("v")), F.when(sets_it, F.col("seq"))).alias(f"_new_{column}")

    news = mine.groupBy(F.col("id").alias("_id")).agg(
        F.max_by("change", "seq").alias("_last"), F.max("received_at").alias("_at"), *(last_set(field.name) for field in fields)
    )
    if lists:
        parts = mine.select("id", "seq", F.explode(F.map_filter("patch", lambda k, _: k.endswith("+"))).alias("k", "v"))
        entry = F.get_json_object("v", "$.id").cast("bigint")
        added = parts.groupBy("id", "k", entry.alias("entry")).agg(F.max_by("v", "seq").alias("v"))
        entries = {column: F.array_sort(F.collect_list(F.when(F.col("k") == f"{column}+", F.struct("entry", "v")))) for column in lists}
        news = news.join(added.groupBy(F.col("id").alias("_id")).agg(*(value.alias(f"_added_{column}") for column, value in entries.items())), "_id", "left")
    both = stored.join(news, F.col("id") == F.col("_id"), "full").where(F.coalesce(F.col("_last") != "deleted", F.lit(True)))

    def value(field) -> Column:
        if field.name == "id":
            return F.coalesce("id", "_id")
        if field.name == "updated_at":
            return F.coalesce("_at", "updated_at")
        text, kind = F.col(f"_new_{field.name}.v"), field.dataType.simpleString()
        new = F.from_json(text, kind) if field.name in lists else text.try_cast(field.dataType)
        now = F.when(F.col(f"_new_{field.name}").isNotNull(), new).otherwise(F.col(field.name))
        if field.name in lists:
            entries = F.col(f"_added_{field.name}")
            ids = F.transform(entries, lambda e: e["entry"])
            others = F.filter(F.coalesce(now, F.array().cast(kind)), lambda e: ~F.coalesce(F.array_contains(ids, e["id"]), F.lit(False)))
            fresh = F.transform(entries, lambda e: F.from_json(e["v"], field.dataType.elementType.simpleString()))
            now = F.when(F.size(entries) > 0, F.concat(others, fresh)).otherwise(now)
        return now

    return both.select(*(value(field).alias(field.name) for field in stored.schema.fields))
