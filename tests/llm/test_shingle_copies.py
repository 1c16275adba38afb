"""Groups by shared word pairs, against a comparison of all pairs."""

import random

from ledgerlake.llm import shingle_copies
from ledgerlake.llm.shingle_copies import shingle_copy_groups


def pairs_of(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words)} if len(words) == 1 else {b" ".join(p) for p in zip(words, words[1:])}


def brute_force(rows):
    sets = [(i, pairs_of(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 30, 120]))]
        for _ in range(40 if family == 0 else 6):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", " \t\n", None, None, "One", "ONE", "é É", "é É", "a b", "b a", "x " * 3000, texts[0].upper(), texts[0].replace(" ", "\n")]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id bigint, text string, node string, root int")
    got = {r.doc_id: tuple(r)[1:] for r in shingle_copy_groups(docs).collect()}
    assert got == brute_force(rows)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "alone here"), (None, None)], "doc_id bigint, text string")
    got = sorted(map(tuple, shingle_copy_groups(docs).collect()), key=str)
    assert got == sorted([(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (None, 1, None, False), (None, 0, None, False)], key=str)
    assert shingle_copy_groups(docs.limit(0)).count() == 0


def test_a_crowd_just_below_the_limit_needs_few_whole_sets(spark, monkeypatch):
    """Most pairs of these copies share table keys but less than 80 % of their word pairs."""
    rng = random.Random(5)
    base = [f"w{n}" for n in range(150)]
    texts = []
    for n in range(300):
        copy = list(base)
        for place in rng.sample(range(150), rng.choice([3, 11, 13])):
            copy[place] = f"x{n}-{place}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    compared = []
    confirmed = shingle_copies._confirmed

    def counted(pairs, sets):
        compared.append(pairs.count())
        return confirmed(pairs, sets)

    monkeypatch.setattr(shingle_copies, "_confirmed", counted)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: tuple(r)[1:] for r in shingle_copy_groups(docs).collect()} == brute_force(rows)
    assert sum(compared) < 20 * len(rows)


def test_a_pair_is_found_once_however_many_keys_it_shares(spark, monkeypatch):
    """Copies that lie just below the limit are compared, but not again for every table key they have in common."""
    rng = random.Random(7)
    base = [f"w{n}" for n in range(150)]
    texts = []
    for n in range(120):
        copy = list(base)
        for place in rng.sample(range(150), rng.choice([5, 8, 9])):
            copy[place] = f"x{n}-{place}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    found = []
    close_pairs = shingle_copies._close_pairs

    def kept(members):
        pairs = close_pairs(members)
        found.append([tuple(sorted(p)) for p in pairs.collect()])
        return pairs

    monkeypatch.setattr(shingle_copies, "_close_pairs", kept)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: tuple(r)[1:] for r in shingle_copy_groups(docs).collect()} == brute_force(rows)
    assert sum(map(len, found)) > 0
    assert all(len(pairs) == len(set(pairs)) for pairs in found)
