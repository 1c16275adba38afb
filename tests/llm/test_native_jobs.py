"""Speaker views, source mixing, shards, URL rules, line removal and quality rules on small tables."""

import collections
import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm import boilerplate_lines, chat, mixing, quality, sharding, url_rules

SPACE = " \t\n\x0b\f\r"


def test_every_speaker_gets_a_view(spark):
    # The turns are made up for the test.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello"), (1, 3, "ann", None), (1, 2, "bob", "hello"), (2, 0, "system", "alone"), (3, None, None, "?"), (None, 700, "cy", "late"), (None, 1, "cy", "early")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, speaker string")
    views = {(r.conv_id, r.speaker, r.part): r for r in chat.speaker_views(df).collect()}
    assert set(views) == {(1, "ann", 0), (1, "bob", 0), (3, "unknown", 0), (None, "cy", 0), (None, "cy", 1)}
    ann = views[1, "ann", 0]
    assert [(m.role, m.content) for m in ann.messages] == [("system", "be kind"), ("assistant", "hi"), ("user", "hello"), ("assistant", "")]
    assert ann.rendered == "<|system|>\nbe kind<|end|>\n<|assistant|>\nhi<|end|>\n<|user name=bob|>\nhello<|end|>\n<|assistant|>\n<|end|>\n"
    for view in views.values():
        trained = [view.rendered[s.start : s.start + s.length] for s in view.trained]
        assert trained == [m.content for m in view.messages if m.role == "assistant"]
    assert chat.speaker_views(df.limit(0)).count() == 0


def test_mixing_reaches_the_target_shares(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else "small", i) for i in range(20_000)] + [(None, "y", None, 0), (-1, None, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _count int").repartition(4)
    mixed = mixing.mix(docs.drop("_count"), {"big": 0.5, "small": 0.5}).collect()
    share = collections.Counter(r.source for r in mixed)
    assert abs(share["big"] - 10_000) < 500 and abs(share["small"] - 10_000) < 1_000 and share[None] == 0
    repeats = collections.Counter(r.doc_id for r in mixed if r.source == "small")
    counts = [repeats[i] for i in range(0, 20_000, 10)]
    mean = sum(counts) / len(counts)
    assert 0.85 < sum((c - mean) ** 2 for c in counts) / len(counts) / mean < 1.15, "a Poisson variance equals its mean"
    again = mixing.mix(docs.drop("_count").repartition(3), {"big": 0.5, "small": 0.5}).groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in again.collect()} == dict(collections.Counter(r.doc_id for r in mixed))
    many = mixing.mix(docs.select("doc_id", "text", "source"), {"small": 1.0, "big": 0.0})
    assert abs(many.count() - 20_000) < 1_500
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_take_equal_turns(spark):
    table = sharding.lookup_table(7, 1009)
    held = collections.Counter(table)
    assert set(held) == set(range(7)) and max(held.values()) - min(held.values()) <= 1
    moved = sum(a != b for a, b in zip(table, sharding.lookup_table(8, 1009)))
    assert moved < 1009 * 0.3
    docs = spark.createDataFrame([(i % 500, f"t{i}", 5) for i in range(1000)] + [(None, None, 5), (None, "a", 5)], "doc_id bigint, text string, Shard int")
    rows = sharding.with_shard(docs, 7, 1009).collect()
    assert len(rows) == 1002 and {r.shard for r in rows} == set(range(7))
    assert len({(r.doc_id, r.shard) for r in rows if r.doc_id is not None}) == 500


def test_urls_are_split_and_judged(spark):
    urls = {
        "http://A.Example.ORG/en/7": ("a.example.org", "/en/7", "org/", "allow"), "x://example.org/en/17?q#f": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"), "http://b.com/de/x": ("b.com", "/de/x", "com/de/", "block"),
        "http://b.com?u=http://c.org/": ("b.com", "", None, "allow"), "no scheme.org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    bad = {f"http://h{i}.net/pills/{i}": (f"h{i}.net", f"/pills/{i}", None, "block") for i in range(60)}
    good = {f"http://h{i}.net/news/{i}": (f"h{i}.net", f"/news/{i}", None, "allow") for i in range(200)}
    want = list((urls | bad | good).items())
    pages = spark.createDataFrame([(i, u, "z") for i, (u, _) in enumerate(want)], "page_id bigint, url string, host string")
    labels = spark.createDataFrame([(i, int("pills" not in (u or "")), 0) for i, (u, _) in enumerate(want) if i % 3], "doc_id bigint, quality int, toxic int")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels).collect()}
    assert rows == {i: w for i, (_, w) in enumerate(want)}
    assert url_rules.judge_urls(pages, labels.limit(0)).count() == len(want)


def test_widespread_lines_go(spark):
    rows = [(i, f"own {i}\n common \n\ncommon\nlocal", f"s{i % 9}") for i in range(60)] + [(100 + i, "local 2\nseldom", f"s{i % 5}") for i in range(50)] + [(None, None, None), (7, "common", None), (8, "", "s1")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id bigint, text string, source string, lines_removed int")
    sites = collections.defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            if source and line.strip(SPACE):
                sites[line.strip(SPACE)].add(source)
    wide = {line for line, s in sites.items() if len(s) > 5}
    assert wide == {"common", "local"}
    want = [(i, t if t is None else "\n".join(x for x in t.split("\n") if x.strip(SPACE) not in wide)) for i, t, _ in rows]
    got = [(r.doc_id, r.text) for r in boilerplate_lines.without_widespread_lines(docs).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, hit, seen, repeated = collections.Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            hit.update(range(i, i + 8))
    for line in text.split("\n"):
        if line.strip(SPACE):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def test_quality_counts_and_learned_rules(spark):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n))
    texts = [say(rng.randrange(15, 90)) + rng.choice(["", "\nsame\nsame\n same\n\n"]) for _ in range(300)] + [None, "", " \t\n", "a\x0bb\fc\rd", "ü€𝄞 " * 3, "one two three four five six seven eight " * 9, "x " * 400]
    texts = [t.replace(" ", "# ") if t and n < 90 else t for n, t in enumerate(texts)]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    labels = spark.createDataFrame([(n, int(n >= 90)) for n in range(300)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for n, text in enumerate(texts):
        r = rows[n]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and n >= 90)
    assert quality.judge_quality(docs, labels.limit(0)).filter(F.col("kept") != ~F.col("base_failed")).count() == 0


def test_rare_bad_documents_are_learned(spark):
    # Made-up statistics: one document in a hundred is bad, and only its share of symbols tells.
    rng = random.Random(8)
    rows = [(n, rng.randrange(50, 500), int(n % 100 > 0)) for n in range(6000)]
    examples = spark.createDataFrame(
        [(n, w, 5 * w, int(w * rng.uniform(0.01, 0.1) if good else w * rng.uniform(0.2, 0.4)), 0, 0, w // 5, 6 * w, good) for n, w, good in rows],
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_upper bigint, n_chars bigint, quality int",
    )
    marked = quality.marks_bad(quality.learn_rules(examples)).isNotNull()
    assert examples.filter(marked != (F.col("quality") == 0)).count() == 0
