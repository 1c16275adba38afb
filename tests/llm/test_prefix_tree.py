"""The tree of shared beginnings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from ledgerlake.llm.prefix_tree import prefix_tree_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"


def brute_force(talks):
    members = defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    below = lambda k: [n for n in members if n[: len(k)] == k]
    rows = set()
    for k, ids in members.items():
        children = [n for n in below(k) if len(n) == len(k) + 1]
        leaves = [n for n in below(k) if not any(m[: len(n)] == n and len(m) > len(n) for m in below(n))]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(k) if n)
        ends = hashlib.sha256(",".join(map(str, sorted(c for c in ids if len(talks[c]) == len(k)))).encode()).hexdigest()
        rows.add((min(ids), len(k), min(members[k[:-1]]) if k else None, len(ids), len(children), len(leaves), saved, ends))
    return rows


def test_tree_matches_brute_force(spark):
    # Made-up turns from a small vocabulary, so that many beginnings are shared.
    rng = random.Random(6)
    talks = {c: [(rng.choice("ab"), rng.choice(["", "hi", "ünï", "x" * 50])) for _ in range(rng.randrange(1, 6))] for c in range(-3, 120)}
    talks |= {c: talks[0] for c in range(200, 260)}
    rows = [(c, t, *turn, 9) for c, said in talks.items() for t, turn in enumerate(said)]
    talks |= {500: [], 501: []}
    rng.shuffle(rows)
    ids = spark.createDataFrame([(500,), (501,), (0,)], "conv_id bigint")
    got = list(map(tuple, prefix_tree_report(spark.createDataFrame(rows, SCHEMA), ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()))
    assert len(got) == len(set(got)) and set(got) == brute_force(talks)


def test_odd_turns(spark):
    rows = [(1, None, "a", "first"), (1, 0, None, None), (1, 0, None, None), (None, 1, "a", "nobody"), (2, 5, "a", "first")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    talks = {1: [("a", "first"), ("", ""), ("", "")], 2: [("a", "first")]}
    got = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in prefix_tree_report(turns).collect()}
    assert got == brute_force(talks)
    assert prefix_tree_report(turns.limit(0)).count() == 0
