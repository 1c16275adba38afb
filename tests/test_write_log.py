"""The next tables and the history of all records, against a plain replay of the whole write log."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerlake.operators.write_log import CHANGED_TABLES
from ledgerlake.plans import snapshots
from ledgerlake.sources.snapshots import latest_snapshot
from ledgerlake.sources.tables import Tables
from tests import write_log_replay


def advance(spark, root: str, store: str, upto: int | None = None):
    erp = Tables(spark, root)
    log = erp.api_requests.unionByName(erp.payment_corrections, allowMissingColumns=True)
    log = log if upto is None else log.where(f"seq <= {upto}")
    return snapshots.advance_tables(log, {name: getattr(erp, name) for name in CHANGED_TABLES}, erp.erp_users, store)


def records(df) -> dict:
    return {(r["table_name"], r["id"]): tuple(r)[2:] for r in df.collect()}


def published(spark, store: str) -> dict:
    """What the published tables show of every row."""
    last = latest_snapshot(spark, store)
    shown = {}
    for name, columns in write_log_replay.SHOWN.items():
        for r in last.table(name).collect():
            shown[name, r["id"]] = tuple(r[c] if c else None for c in columns)
    return shown


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_log_matches_replay(spark, data_root, tmp_path, scale):
    root, store = os.path.join(data_root, scale), str(tmp_path / "store")
    finals, history = write_log_replay.replay(root)
    done = advance(spark, root, store)
    got = records(done.records)
    differing = {k: (got.get(k), finals.get(k)) for k in got.keys() | finals.keys() if got.get(k) != finals.get(k)}
    assert not differing, (Counter(k[0] for k in differing), list(differing.items())[:6])

    rows = done.history.collect()
    values = lambda r, when: tuple(r[f"{when}_{slot}"] for slot in ("status", "approval_status", "amount"))
    assert {(r["seq"], r["table_name"], r["id"], r["change"], values(r, "old"), values(r, "new")) for r in rows} == history
    assert len(rows) == len(history)

    tables = published(spark, store)
    for key, (change, *shown, _) in finals.items():
        assert tables.get(key) == (None if change == "deleted" else tuple(shown)), key
    last = latest_snapshot(spark, store)
    refused = {r["seq"] for r in last.table("refused_requests").select("seq").collect()}
    assert refused and not refused & {r["seq"] for r in rows}
    assert last.table("ledger").groupBy("seq").agg({"debit": "sum", "credit": "sum"}).where("`sum(debit)` <> `sum(credit)`").isEmpty()


def test_second_run_continues_from_the_published_tables(spark, data_root, tmp_path):
    root, store = os.path.join(data_root, "odd"), str(tmp_path / "store")
    middle = int(Tables(spark, root).api_requests.approxQuantile("seq", [0.5], 0.1)[0])
    advance(spark, root, store, middle)
    advance(spark, root, store)
    finals, _ = write_log_replay.replay(root)
    tables = published(spark, store)
    for key, (change, *shown, _) in finals.items():
        assert tables.get(key) == (None if change == "deleted" else tuple(shown)), key
