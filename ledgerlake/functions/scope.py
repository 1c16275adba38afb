"""Who is asking: the caller's identity and the row predicates it implies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_ROWS_ROLES = ("ADMIN", "SUPER_ADMIN", "ACCOUNTS")


@dataclass(frozen=True)
class Principal:
    """The caller: user id, role, and the division and sector they belong to."""

    id: int | None = None
    role: str = "ADMIN"
    division: str | None = None
    sector: str | None = None
    client_id: int | None = None


ADMIN = Principal(role="ADMIN")
SUPER_ADMIN = Principal(role="SUPER_ADMIN")


def row_scope(p: Principal, manager_col: str = "manager_id", client_col: str = "client_id") -> Column:
    """Rows a caller may see: privileged roles all, managers their own, clients theirs."""
    if p.role in ALL_ROWS_ROLES:
        return F.lit(True)
    if p.role == "PROJECT_MANAGER":
        return F.col(manager_col) == F.lit(p.id).cast("bigint")
    if p.role == "CLIENT":
        return F.col(client_col) == F.lit(p.id).cast("bigint")
    return F.lit(False)


def division_given(division: str | None) -> bool:
    """A division argument filters unless it is absent or ``all``."""
    return division is not None and division.strip().upper() != "ALL"


def division_exact(column: str | Column, division: str | None) -> Column:
    """Exact, case-sensitive division match (no filter when absent)."""
    if not division_given(division):
        return F.lit(True)
    c = F.col(column) if isinstance(column, str) else column
    return c == F.lit(division)


def division_caseless(column: str | Column, division: str | None) -> Column:
    """Upper-cased division match (no filter when absent)."""
    if not division_given(division):
        return F.lit(True)
    c = F.col(column) if isinstance(column, str) else column
    return F.upper(c) == F.lit(division.upper())


def capitalised(text: str) -> str:
    """First letter upper, the rest lower: ``TRADING`` becomes ``Trading``."""
    return text[:1].upper() + text[1:].lower()
