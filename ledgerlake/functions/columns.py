"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Spark allows it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
MONEY_SUM = "decimal(25,2)"
PERCENT = "decimal(5,2)"

# Default point in time the reports are computed for: the first instant after
# the snapshot was taken.
DEFAULT_AS_OF = dt.datetime(2026, 10, 1, 0, 0, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, upper-cased text: how codes such as division and status compare."""
    return F.upper(F.trim(col(c)))


def money_sum(c: str | Column) -> Column:
    """Σ of a money column where NULLs add nothing and an empty sum is 0."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_SUM)


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def is_false(c: str | Column) -> Column:
    """True only for a stored false; NULL is not false."""
    return F.coalesce(col(c) == F.lit(False), F.lit(False))


def not_true(c: str | Column) -> Column:
    """True for false and NULL."""
    return ~F.coalesce(col(c), F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or the empty string, else the value (JS falsy text)."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def first_present(*cols: str | Column) -> Column:
    """The first argument that is neither NULL nor the empty string."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    """The calendar date of a point in time, as a date literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.date() if isinstance(value, dt.datetime) else value


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return value


def wildcard_contains(c: str | Column, term: str) -> Column:
    """Case-blind ``contains`` where ``%`` and ``_`` in the term stay wildcards, and nothing else is special."""
    literal = term.replace("\\", "\\\\")
    return col(c).cast("string").ilike(f"%{literal}%")


def expiry_status(days_left: Column) -> Column:
    """Expired below 0 days (or unknown), Expiring Soon up to 30, else Active."""
    return (
        F.when(days_left.isNull() | (days_left < 0), F.lit("Expired"))
        .when(days_left <= 30, F.lit("Expiring Soon"))
        .otherwise(F.lit("Active"))
    )


def json_text(body: str | Column, key: str) -> Column:
    """A body field as text: JSON strings unquoted, numbers as written."""
    return F.get_json_object(col(body), f"$.{key}")


def json_money(body: str | Column, key: str) -> Column:
    """A body field read as an exact decimal(15,2), quoted or not; NULL if unreadable."""
    return F.trim(json_text(body, key)).try_cast(MONEY)


def try_money(text: Column) -> Column:
    return F.trim(text).try_cast(MONEY)


def try_long(text: Column) -> Column:
    """Text read as an integer id; NULL unless it is a plain integer."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def has_key(body: str | Column, key: str) -> Column:
    """True when the JSON object body has the key at all, even with null."""
    keys = F.json_object_keys(col(body))
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def money(value) -> Column:
    return F.lit(Decimal(str(value))).cast(MONEY)


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding (Spark's ``round`` is half-up for decimals and doubles)."""
    return F.round(c, places)
