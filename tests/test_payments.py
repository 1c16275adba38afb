"""Payment jobs agree with a one-request-at-a-time replay in plain Python."""

from __future__ import annotations

import os

import pytest
from ledgerlake.plans import requests as plans
from tests import replay

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quotation_statuses_match_replay(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = {r["seq"]: (r["accepted"], r["status_after"]) for r in plans.quotation_intake(spark, root).collect()}
    assert got == replay.quotation_statuses(root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_credit_limit_decisions_match_replay(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = {r["client_id"]: (r["new_limit"], r["decided_seq"]) for r in plans.credit_limit_decisions(spark, root).collect()}
    assert got == replay.credit_limit_decisions(root) != {}
