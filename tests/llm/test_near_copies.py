import random

from xxhash import xxh64_intdigest

from ledgerlake.llm.near_copies import close_links, connected_groups, keep_one_per_group, near_copy_groups


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\x0b\f\r", " " * 5)).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> dict[int, int]:
    """The smallest fingerprint that each one reaches over steps of two bits at most, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {p: find(p) for p in prints}


def test_links_connect_what_comparing_all_pairs_connects(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(63) for _ in range(200)}
    crowd = [rng.getrandbits(63)]
    while len(crowd) < 300:
        # Few bits vary, so most of these share blocks with more fingerprints than are paired off.
        crowd.append(rng.choice(crowd) ^ sum(1 << b for b in rng.sample(range(14), rng.choice([1, 2, 3]))))
    prints = sorted(prints | set(crowd))
    df = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    got = dict(connected_groups(close_links(df)).collect())
    assert {p: got.get(p, p) for p in prints} == groups(prints)


def test_groups_of_documents(spark):
    long = " ".join(f"word{i}" for i in range(400))
    texts = ["The SAME text here\tagain", "the same  text here again", long, long + " more", "two words", None, "", " \n", "É é É é", "x"]
    docs = spark.createDataFrame([(i, t, "noise") for i, t in enumerate(texts)] + [(0, texts[0], "noise"), (None, "without an id at all", "noise")], "doc_id bigint, text string, fingerprint string")
    rows = near_copy_groups(docs).collect()
    assert len(rows) == 12
    known = {r.doc_id: r for r in rows if r.doc_id is not None}
    root = groups([plain_fingerprint(t) for t in texts])
    for i, text in enumerate(texts):
        own = plain_fingerprint(text)
        assert known[i].fingerprint == f"{own:016x}"
        assert known[i].component_id == min(j for j, t in enumerate(texts) if root[plain_fingerprint(t)] == root[own])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted({(False, r.component_id) for r in known.values()} | {(True, 0)})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_copy_groups(docs).count() == keep_one_per_group(docs).count() == 0
