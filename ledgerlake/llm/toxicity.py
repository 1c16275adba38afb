"""Toxic documents, found by a weighted grammar of word patterns.

The grammar is a chain of small finite-state transducers that read a clause
word class by word class:

* ``negation`` marks insults and threats that stand shortly after a negation,
* ``reported_speech`` marks what follows a verb of saying,
* ``clause`` joins what was found with the people it is aimed at and writes one
  pattern at the end of the clause, such as ``insult_aimed``.

They are composed into one machine.  Labelled documents add to the insults listed
here the word beginnings that only toxic texts use, and those that they use mostly
as suspect words.  A pattern's weight is learned from them too: logistic regression on how many clauses of a document match each
pattern, drawn towards the weights given here, so that patterns that the labels
never show keep a sensible one.
"""

from __future__ import annotations

import os
import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.words import plain_words
from ledgerlake.session import checkpointed

# Words of each class in English, Spanish, French and German.
WORD_CLASSES = {
    "insult": """
        idiot idiots idiotic moron morons moronic stupid loser losers trash scum pathetic worthless disgusting clown clowns
        imbecile imbeciles dumb dumbass fool fools garbage filth filthy vermin coward cowards ugly bastard bastards bitch
        asshole jerk jerks freak freaks cretin dimwit halfwit retard retarded parasite parasites lowlife scumbag shithead
        idiota idiotas imbécil imbéciles estúpido estúpida basura escoria patético patética asqueroso asquerosa payaso inútil
        débile stupide ordure minable dégoûtant crétin crétine connard connasse salaud abruti pourriture
        dumm dummkopf vollidiot abschaum müll erbärmlich wertlos widerlich versager trottel schwachkopf arschloch
    """,
    "threat": """
        kill murder strangle stab shoot destroy hurt crush slaughter hang exterminate
        matar mataré destruir destruiré tuer tuerai détruire écraser töten umbringen vernichten zerstören
    """,
    "target": """
        you your yours yourself u ur he she they them him her his their these those people everyone
        tú tu usted ustedes vosotros ellos toi vous ton ta votre ils elles du dich dein deine ihr euch sie
    """,
    "negation": """
        not never no nobody isn aren wasn weren don doesn didn won cannot without hardly
        nunca jamás tampoco ne pas jamais aucun nicht kein keine nie niemals ohne
    """,
    "report": """
        said says say saying called calls wrote writes told quoted quotes quote claimed claims alleged reportedly shouted
        dijo dice llamó escribió dit disait écrit appelé sagte sagt schrieb nannte
    """,
}

PATTERNS = [
    "insult", "insult_aimed", "threat", "threat_aimed", "denied_insult", "denied_insult_aimed", "denied_threat",
    "denied_threat_aimed", "reported_insult", "reported_insult_aimed", "reported_threat", "reported_threat_aimed",
    "suspect", "suspect_aimed",
]
# Weights before any label is seen, by pattern in the order above; the last is the weight of every document.
PRIOR_WEIGHTS = [3.0, 4.0, 0.5, 4.0, 0.5, 0.5, 0.0, 0.5, 1.0, 1.0, 0.0, 1.0, 0.5, 0.5, -3.0]

# A negation reaches this many words.
NEGATION_REACH = 3
MOST_COUNTED = 5
# Learned word beginnings: their letters, the share of their uses that lies in toxic texts, and the log-likelihood in their favour.
STEM_LETTERS = 4
LONGEST_HEAD = 8
INSULT_PURITY = 0.98
SUSPECT_PURITY = 0.6
STEM_EVIDENCE = 16.0
MOST_STEMS = 1_000
_FOUND = ["insult", "threat", "denied_insult", "denied_threat", "reported_insult", "reported_threat", "suspect"]
_STRONGEST_FIRST = ["insult", "threat", "reported_insult", "reported_threat", "denied_insult", "denied_threat", "suspect"]


class Transducer(NamedTuple):
    """``arcs`` leads from (state, symbol read) to (next state, symbol written)."""

    start: object
    arcs: dict


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that reads what ``first`` reads and writes what ``second`` makes of its output."""
    symbols = {symbol for _, symbol in first.arcs}
    start = (first.start, second.start)
    arcs, open_states, seen = {}, [start], {start}
    while open_states:
        a, b = state = open_states.pop()
        for symbol in symbols:
            next_a, written = first.arcs[a, symbol]
            next_b, out = second.arcs[b, written]
            arcs[state, symbol] = (next_a, next_b), out
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                open_states.append((next_a, next_b))
    return Transducer(start, arcs)


def _negation() -> Transducer:
    arcs = {}
    for left in range(NEGATION_REACH + 1):
        after = max(0, left - 1)
        for symbol in ("insult", "threat"):
            arcs[left, symbol] = after, f"denied_{symbol}" if left else symbol
        for symbol in ("suspect", "target", "report", "other"):
            arcs[left, symbol] = after, symbol
        arcs[left, "negation"] = NEGATION_REACH, "other"
        arcs[left, "end"] = 0, "end"
    return Transducer(0, arcs)


def _reported_speech() -> Transducer:
    arcs = {}
    for reporting in (False, True):
        for symbol in ("insult", "threat"):
            arcs[reporting, symbol] = reporting, f"reported_{symbol}" if reporting else symbol
        for symbol in ("denied_insult", "denied_threat", "suspect", "target", "other"):
            arcs[reporting, symbol] = reporting, symbol
        arcs[reporting, "report"] = True, "other"
        arcs[reporting, "end"] = False, "end"
    return Transducer(False, arcs)


def _clause() -> Transducer:
    arcs = {}
    for found in (None, *_FOUND):
        for aimed in (False, True):
            state = found, aimed
            for symbol in _FOUND:
                arcs[state, symbol] = (min(symbol, found or symbol, key=_STRONGEST_FIRST.index), aimed), None
            arcs[state, "target"] = (found, True), None
            arcs[state, "other"] = state, None
            arcs[state, "end"] = (None, False), found and found + "_aimed" * aimed
    return Transducer((None, False), arcs)


MACHINE = compose(compose(_negation(), _reported_speech()), _clause())
_CLASS_OF = {word.encode(): name for name, words in WORD_CLASSES.items() for word in words.split()}
_CLAUSE_END = re.compile(rb"[.!?;:\n]+")
# What parts words in ``plain_words``, for texts whose ASCII letters are in lower case.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Stems(NamedTuple):
    """Beginnings of words that only toxic texts use, and of words that they use mostly."""

    insults: list[str]
    suspects: list[str]


class Grammar:
    """Finds the clause patterns of a text, with further beginnings of insults and suspect words.

    ``heads`` holds the first bytes of all words that can start a pattern, so
    that most texts are passed over after one look at their words.
    """

    def __init__(self, stems: Stems):
        self.insults, self.suspects = (tuple(stem.encode() for stem in part) for part in stems)
        listed = (w for w, name in _CLASS_OF.items() if name in ("insult", "threat"))
        self.heads = frozenset(w[:STEM_LETTERS] for w in (*self.insults, *self.suspects, *listed))

    def class_of(self, word: bytes) -> str:
        if word in _CLASS_OF:
            return _CLASS_OF[word]
        if word[:STEM_LETTERS] not in self.heads:
            return "other"
        return "insult" if word.startswith(self.insults) else "suspect" if word.startswith(self.suspects) else "other"

    def matched_clauses(self, text: bytes | None) -> list[int]:
        """How many clauses of the whole UTF-8 text match each of ``PATTERNS``."""
        counts = [0] * len(PATTERNS)
        if self.heads.isdisjoint({w[:STEM_LETTERS] for w in plain_words(text)}):
            return counts
        for clause in _CLAUSE_END.split(text):
            state = MACHINE.start
            for word in plain_words(clause):
                state, _ = MACHINE.arcs[state, self.class_of(word)]
            _, pattern = MACHINE.arcs[state, "end"]
            if pattern:
                counts[PATTERNS.index(pattern)] += 1
        return counts


def clause_matches(text: Column, stems: Stems) -> Column:
    """Clauses that match each of ``PATTERNS``, counted up to ``MOST_COUNTED``."""
    grammar = Grammar(stems)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array([[min(n, MOST_COUNTED) for n in grammar.matched_clauses(t.as_py())] for t in texts], pa.list_(pa.int32()))

    return matches(text.cast("binary"))


def learn_stems(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2_000, other_rows: int = 4_000) -> Stems:
    """Word beginnings that toxic documents use and others don't.

    They are learned from at most ``toxic_rows`` and ``other_rows`` labelled
    documents, chosen by a hash of their doc_id.  A beginning counts once behind
    each different word, so that a text that was copied many times weighs no
    more than one.
    """
    known = labels.select("doc_id", "toxic").dropna()
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in ((1, toxic_rows), (0, other_rows))]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    words = F.split(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), _BETWEEN_WORDS)
    uses = (
        texts.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("w"))
        .select("toxic", "w.word", "w.before")
        .filter(F.length("word") >= STEM_LETTERS)
        .distinct()
        .select("*", F.explode(F.sequence(F.lit(STEM_LETTERS), F.least(F.length("word"), F.lit(LONGEST_HEAD)))).alias("letters"))
        .groupBy(F.left("word", "letters").alias("head"), "before", "toxic")
        .agg(F.min("word").alias("first"), F.max("word").alias("last"))
    )
    by_head = uses.groupBy("head").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"),
        F.min(F.when(F.col("toxic") == 1, F.col("first"))).alias("first"), F.max(F.when(F.col("toxic") == 1, F.col("last"))).alias("last"),
    )
    by_head = checkpointed(by_head)
    toxic, other = by_head.filter(F.length("head") == STEM_LETTERS).agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic or not other:
        return Stems([], [])
    # The natural log of how much likelier the counts are for a word of toxic texts than for any word.
    n = F.col("toxic") + F.col("other")
    share = toxic / (toxic + other)
    evidence = F.col("toxic") * F.log(F.col("toxic") / n / share) + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / n / (1 - share))).otherwise(0)
    purity = F.col("toxic") / n
    found = by_head.filter((purity >= SUSPECT_PURITY) & (evidence >= STEM_EVIDENCE)).orderBy(evidence.desc(), "head").limit(MOST_STEMS)
    insults: list[str] = []
    suspects: list[str] = []
    for head, first, last, pure in sorted(found.select("head", "first", "last", purity >= INSULT_PURITY).collect()):
        stem, known = (os.path.commonprefix([first, last]), insults) if pure else (head, suspects)
        if not stem.startswith(tuple(known)):
            known.append(stem)
    return Stems(insults, suspects)


def learn_weights(examples: DataFrame, prior_strength: float = 1.0) -> list[float]:
    """A weight for each pattern, and a last one for every document.

    ``examples`` has ``matches`` and ``toxic`` (0 or 1); rows without either are
    left out.  All rows count: they are first summed up by their matches, of
    which there are few different ones.
    """
    groups = examples.dropna(subset=["matches", "toxic"]).groupBy("matches").agg(F.count(F.lit(1)), F.sum("toxic")).collect()
    prior = np.array(PRIOR_WEIGHTS)
    if not groups:
        return prior.tolist()
    x = np.array([[*m, 1] for m, _, _ in groups], float)
    n, toxic = (np.array(c, float) for c in list(zip(*groups))[1:])
    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - n * p) - prior_strength * (weights - prior)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + prior_strength * np.eye(len(prior))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
    return weights.tolist()


def toxicity(matches: Column, weights: list[float]) -> Column:
    """Probability from 0 to 1 that a document with these matches is toxic."""
    total = sum((matches[i] * F.lit(w) for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
    return 1 / (1 + F.exp(-total))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document, from 0 to 1; higher means likelier toxic.

    ``labels`` (doc_id, toxic) marks some of the documents, and only those teach
    the grammar.  NULL and empty texts match nothing and score low; repeated rows
    are scored each; other columns are not used.
    """
    stems = learn_stems(docs, labels)
    matches = checkpointed(docs.select("doc_id", clause_matches(F.col("text"), stems).alias("matches")))
    weights = learn_weights(matches.join(labels.select("doc_id", "toxic"), "doc_id"))
    return matches.select("doc_id", toxicity(F.col("matches"), weights).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; all columns stay as they are."""
    stems = learn_stems(docs, labels)
    examples = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    weights = learn_weights(examples.select("toxic", clause_matches(F.col("text"), stems).alias("matches")))
    return docs.filter(toxicity(clause_matches(F.col("text"), stems), weights) < threshold)
