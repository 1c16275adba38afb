import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm.benchmark_overlap import overlap_report, with_overlap, without_contaminated, words_hit

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text: str | None, items: dict[int, str | None]) -> tuple[int, int, list[int]]:
    own, hit, found = words(text), set(), []
    for item, passage in items.items():
        w = words(passage)
        for phrase in [w[i : i + 13] for i in range(max(1, len(w) - 12))] if w else []:
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.append(item)
    return len(own), len(hit), sorted(set(found))


def test_report_agrees_with_a_search_by_hand(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["a", "b", "Ça", "d1", "über"]) + rng.choice(["", ".", "!"]) for _ in range(n))
    items = {1: say(30), 2: "short ITEM", 3: None, 4: "", 5: say(13), 12: say(200), 6: "short item"}
    docs = [say(rng.randrange(60)) + " " + (rng.choice(list(items.values())) or "") + " " + say(5) for n in range(60)]
    docs += [None, "", "!!", items[12] * 3, "short-item short item " * 50, " ".join(items[1].split()[:12])]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    report = {r.doc_id: r for r in overlap_report(rows, table).collect()}
    overlap = F.col("overlap")
    blocks = {r.doc_id: r for r in with_overlap(rows, table, phrases_per_block=17).select("doc_id", "overlap.items", words_hit(overlap["hits"]).alias("n_hit")).collect()}
    for i, text in enumerate(docs):
        n, hit, found = by_hand(text, items)
        assert (report[i].n_words, report[i].n_hit, report[i].n_items) == (n, hit, len(found))
        assert report[i].contaminated == (hit > 0 and 20 * hit >= n)
        assert (sorted(blocks[i]["items"]), blocks[i].n_hit) == (found, hit)
    kept = without_contaminated(rows, table)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in report.items() if not r.contaminated}


def test_loose_matches_take_any_order(spark):
    passage = "seven lonely astronomers measured twelve distant comets before breakfast"
    docs = spark.createDataFrame(
        [(1, "before breakfast twelve comets so distant were measured by seven lonely astronomers"), (2, "astronomers measured nothing"), (3, passage)], "doc_id bigint, text string"
    )
    report = {r.doc_id: (r.n_items, r.n_near_items) for r in overlap_report(docs, spark.createDataFrame([(1, passage)], "item_id bigint, text string")).collect()}
    assert report == {1: (0, 1), 2: (0, 0), 3: (1, 1)}


def test_loose_matches_start_at_any_word(spark):
    passage = [f"word{chr(97 + n)}" for n in range(20)]
    docs = spark.createDataFrame([(1, " ".join(passage[7:])), (2, " ".join(reversed(passage[7:]))), (3, " ".join(passage[3:16][::-1])), (4, " ".join(passage[8:]))], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id bigint, text string")
    report = {r.doc_id: (r.n_items, r.n_near_items) for r in overlap_report(docs, items).collect()}
    assert report == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (0, 0)}


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert overlap_report(docs, none).first().n_hit == 0
    assert overlap_report(docs.limit(0), none).count() == 0
