"""The toxicity grammar and the page reader, on texts made up for the test."""

import random

import pytest

from ledgerlake.llm.main_text import page_blocks, train, with_main_text
from ledgerlake.llm.toxicity import PATTERNS, Grammar, Stems, learn_stems, toxicity_scores, without_toxic


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("What an idiot!", ["insult"]), ("You are an idiot. Fine weather.", ["insult_aimed"]), ("He is not an idiot", ["denied_insult_aimed"]),
        ("She said they are scum", ["reported_insult_aimed"]), ("I will destroy you", ["threat_aimed"]), ("Nothing here", []), ("", []), (None, []),
        ("IDIOT\nidiot", ["insult", "insult"]), ("such a zorkly day", ["insult"]), ("a flimble", ["suspect"]),
    ],
)
def test_clause_patterns(text, found):
    counts = Grammar(Stems(["zork"], ["flim"])).matched_clauses(None if text is None else text.encode())
    assert [p for p, n in zip(PATTERNS, counts) for _ in range(n)] == found


def test_unknown_insults_are_learned_and_held_out_rows_predicted(spark):
    rng = random.Random(2)
    say = lambda n: [rng.choice("bcdfghjklmnp") + rng.choice("aeiou") + rng.choice("bdgknprst") * 2 for _ in range(n)]
    rows = []
    for i in range(600):
        words = say(60)
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), "vark" + rng.choice(["o", "as", "ine", "ulu", "ety"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (9000, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400], "doc_id bigint, toxic int")
    assert learn_stems(docs, labels).insults == ["vark"]
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows) and scores[9000] < 0.5 and scores[None] < 0.5
    assert without_toxic(docs, labels).count() == 452
    assert without_toxic(docs, labels.limit(0)).count() == 602


def test_blocks_of_untidy_markup():
    html = '<nav><a href="/">Home</a></nav><p>One &amp; <i>two</i>\n three<p><b>Four<br>five<ul><li>Six<li>Seven</ul><script>var a="<p>no</p>";</script><!-- no --><style>p{}</style><div>Eight'
    assert [b.text for b in page_blocks(html)] == ["Home", "One & two three", "Four five", "Six", "Seven", "Eight"]
    assert page_blocks(None) == page_blocks("") == []


@pytest.mark.parametrize(
    "html",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>One<p>Two</body></html>", "<head><title>T</title><p>One</p><p>Two", "<head><style>p{}</style>One<p>Two",
        "<head><link rel=icon><span>One</span><p>Two", "<body><a><svg/></a><p>One<p>Two", "<body><svg/><p>One<p>Two", "<body><a><svg><path></a><p>One<p>Two",
        "<body><span><iframe></span><p>One<p>Two", "<body><b><object></b><p>One<p>Two",
    ],
)
def test_text_after_elements_left_open(html):
    assert [b.text for b in page_blocks(html)] == ["One", "Two"]


def test_main_text_of_unseen_pages(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice("stone river cloud maple tower".split()) for _ in range(n)) + "."

    def page(i: int) -> tuple[str, str]:
        body = [say(rng.randint(5, 50)) for _ in range(rng.randint(1, 6))]
        outer = rng.choice(["article", "main"])
        return f'<nav><a>{say(2)}</a></nav><div class="ad">{say(20)}</div><{outer}><h1>{i}</h1>{"".join(f"<p>{b}</p>" for b in body)}</{outer}><footer>{say(20)}</footer>', "\n".join([str(i), *body])

    field = train(spark.createDataFrame([page(i) for i in range(80)], "html string, text string"))
    unseen = [page(i) for i in range(100, 130)]
    rows = spark.createDataFrame([(h, t, "old") for h, t in unseen] + [(None, "", "old"), ("", "", "old")], "html string, want string, text string")
    assert with_main_text(rows, field).filter("text <> want OR text IS NULL").count() == 0
