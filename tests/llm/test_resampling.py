"""Importance resampling against a count of every word run in plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from ledgerlake.llm.resampling import resample


def runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_scores_and_ranks_match_plain_counts(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["Ärger", "the", "THE", "x1", "日本", "it's", "a" * 60, "b-c"]) for _ in range(n))
    texts = [say(rng.randrange(0, 60)) for _ in range(300)] + [None, "", " ,. ", "word", "y" * 5000, "z " * 4000]
    target = [say(12) for _ in range(5)] + [None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, weight int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=10).collect()}

    found = [runs(t) for t in texts]
    s, t = Counter(b for _, f in found for b in f), Counter(b for x in target for b in runs(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = {}
    for i, (_, f) in enumerate(found):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-want[i][2], i) for i, (n, _) in enumerate(found) if n >= 20)
    rank = {i: place for place, (_, i) in enumerate(able[: len(able) // 10], 1)}
    assert got == {i: (*w, rank.get(i)) for i, w in want.items()}


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (None, None)], "doc_id bigint, text string")
    rows = resample(docs, docs.select("text").limit(0), percent=100, least_words=2).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert {r.weight for r in rows if not r.n_features} == {0}
    assert resample(docs.limit(0), docs).count() == 0
