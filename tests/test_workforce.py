"""The staff roster agrees with a plain greedy pass over users in id order."""

from __future__ import annotations

import os

import pytest

from ledgerlake.plans import workforce
from tests import replay


def greedy_roster(root: str) -> set[str]:
    employees = replay.load(root, "employees")
    users = sorted(replay.load(root, "erp_users"), key=lambda u: u["id"])

    def key(v):
        return v.lower() if v else None

    emails = {key(e["email"]) for e in employees} - {None}
    names = {key(e["name"]) for e in employees} - {None}
    out = {f"EMP-{e['id']}" for e in employees}
    for u in users:
        if u["is_deleted"] is not False or u["role"] is None or u["role"] == "SUPER_ADMIN":
            continue
        ek, nk = key(u["email"]), key(u["name"])
        if (ek is not None and ek in emails) or (nk is not None and nk in names):
            continue
        out.add(f"USR-{u['id']}")
        if ek is not None:
            emails.add(ek)
        if nk is not None:
            names.add(nk)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_roster_matches_greedy_pass(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = [r["roster_id"] for r in workforce.employee_roster(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == greedy_roster(root)


def test_roster_example(spark):
    """Users 1 (a@x, P), 2 (A@x, Q), 3 (b@x, Q) and no employees: 1 and 3 join."""
    from ledgerlake.operators.workforce import employee_roster
    from ledgerlake.sources.schemas import table_schema

    us = table_schema("erp_users")
    es = table_schema("employees")

    def user(i, email, name):
        # Made-up users for the test.
        return {f.name: None for f in us.fields} | dict(id=i, email=email, name=name, role="ADMIN", is_deleted=False)

    users = spark.createDataFrame([user(1, "a@x", "P"), user(2, "A@x", "Q"), user(3, "b@x", "Q")], us)
    got = {r["roster_id"] for r in employee_roster(spark.createDataFrame([], es), users).collect()}
    assert got == {"USR-1", "USR-3"}
