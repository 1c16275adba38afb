"""Parties and copied client details, against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from ledgerlake.functions.groups import connected_groups
from ledgerlake.operators.parties import PARTY_SOURCES
from tests.replay import load


def parties(root: str) -> dict:
    """Record -> (first record of its party, size), by merging sets."""
    rows = {(n, r["id"]): r for n, name in enumerate(PARTY_SOURCES) for r in load(root, name)}
    leader = {node: node for node in rows}

    def find(node):
        while leader[node] != node:
            node = leader[node]
        return node

    seen: dict = {}
    for node, r in rows.items():
        keys = [("mail", (r["email"] or "").strip(" ").lower()), ("phone", re.sub("[^0-9]", "", r["phone"] or ""))]
        others = [seen.setdefault(k, node) for k in keys if k[1]]
        if node[0] == 0 and (1, r["user_id"]) in rows:
            others.append((1, r["user_id"]))
        for other in others:
            low, high = sorted((find(node), find(other)))
            leader[high] = low
    sizes = defaultdict(int)
    for node in rows:
        sizes[find(node)] += 1
    return {node: (find(node), sizes[find(node)]) for node in rows}


def test_long_chains_are_one_group(spark):
    chain = spark.range(300).selectExpr("(id * 37) % 301 AS a", "((id + 1) * 37) % 301 AS b")
    assert {tuple(r) for r in connected_groups(chain).collect()} == {(i, 0) for i in range(301)}
    assert connected_groups(chain.limit(0)).isEmpty()
