"""Document quality by counted statistics and a learned decision list.

Each text is reduced to a few counts.  From documents labelled good or bad, a
list of rules is learned by sequential covering: a rule starts without
conditions and gains the threshold that best singles out bad documents, one
after the other, each from all values that its documents have; it is then pruned on labelled documents kept apart, the
documents it covers are set aside, and the next rule is grown from the rest.
The rules read like ``symbols_per_word > 0.21 and n_words > 20`` and become one
conditional expression.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed

FEWEST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"
_SPACE = " \t\n\x0b\f\r"

# Labelled documents that rules are learned from, chosen by a hash of doc_id.
MOST_EXAMPLES = 20_000
MOST_CONDITIONS = 3
LEAST_PRECISION = 0.75
LEAST_COVERED = 8


def text_counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper and n_chars of a text; all 0 for NULL.

    Words end at ASCII white space.  n_dup_lines counts lines with a word that
    equal an earlier line; n_repeat_words counts the words inside any stretch of
    ``WINDOW_WORDS`` words that the text has twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(_SPACE))
    words = F.when(F.length(bare) > 0, F.split(bare, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACE))) > 0)
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return F.struct(
        once(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))).alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[ \t-\r]"))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_upper"),
        F.length(text).alias("n_chars"),
    )


def _repeated_words(words: Column) -> Column:
    """Words inside repeated stretches, from the hashes of all words."""
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)

    def pairs(keys: Column, apart: int) -> Column:
        """Each key joined with the one ``apart`` places on; NULL where there is none."""
        return F.transform(keys, lambda k, i: F.shiftleft(k, apart).bitwiseXOR(F.get(keys, i + apart)))

    # Keys of two, four and at last eight words in a row.
    stretches = once(once(once(words, lambda k: pairs(k, 1)), lambda k: pairs(k, 2)), lambda k: pairs(k, 4))
    keys = once(stretches, lambda k: F.slice(k, 1, F.greatest(F.lit(0), F.size(k) - WINDOW_WORDS + 1)))

    def places(keys: Column) -> Column:
        """Where stretches start that occur elsewhere too, in order."""
        return once(
            F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i")))),
            lambda s: F.sort_array(
                F.transform(
                    F.filter(s, lambda x, j: (F.get(s, j - 1)["k"] == x["k"]).eqNullSafe(True) | (F.get(s, j + 1)["k"] == x["k"]).eqNullSafe(True)),
                    lambda x: x["i"],
                )
            ),
        )

    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda done, i: F.struct((i + WINDOW_WORDS).alias("upto"), (done["n"] + i + WINDOW_WORDS - F.greatest(i, done["upto"])).alias("n")),
        lambda done: done["n"],
    )
    return once(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(places(k))))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with the counts of its text and ``base_failed``: too short, or mostly repeated."""
    # Generated columns are computed once, however often they are used below.
    counted = docs.select("doc_id", F.explode(F.array(text_counts(F.col("text")))).alias("c"))
    n, repeated = F.col("c.words.n"), F.col("c.words.repeated")
    return counted.select(
        "doc_id", n.cast("bigint").alias("n_words"), *(F.col(f"c.{c}").cast("bigint").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")),
        repeated.cast("bigint").alias("n_repeat_words"), F.col("c.n_upper").cast("bigint").alias("n_upper"), F.col("c.n_chars").cast("bigint").alias("n_chars"),
        ((n < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)).alias("base_failed"),
    )


def features() -> dict[str, Column]:
    """What rules compare with thresholds, from the columns of ``with_statistics``."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeated_share": per_word("n_repeat_words"),
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "capitals_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict) -> Column | np.ndarray:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all(rule: Rule, values: dict) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(values) for condition in rule))


def _score(bad, good):
    """Precision, drawn towards one half where few documents are covered."""
    return (bad + 1) / (bad + good + 2)


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The condition that tells most about which documents are bad: the gain in log precision times the bad documents kept.

    Every value that occurs is tried as a cut, so a few bad documents at the end
    of a range are told apart as well as many.
    """
    found = []
    before = np.log2(_score(bad.sum(), (~bad).sum()))
    for name, value in values.items():
        order = np.argsort(value)
        value = value[order]
        last = np.flatnonzero(value[1:] > value[:-1])
        n_below, bad_below = last + 1, np.cumsum(bad[order])[last]
        for above, n, n_bad in ((True, len(value) - n_below, bad.sum() - bad_below), (False, n_below, bad_below)):
            gains = np.where(n_bad >= LEAST_COVERED, n_bad * (np.log2(_score(n_bad, n - n_bad)) - before), 0)
            if (gains > 0).any():
                at = gains.argmax()
                low, high = float(value[last[at]]), float(value[last[at] + 1])
                middle = (low + high) / 2
                found.append((float(gains[at]), Condition(name, above, middle if middle < high else low)))
    return max(found)[1] if found else None


def _cover(values: dict[str, np.ndarray], bad: np.ndarray, prune: np.ndarray) -> list[Rule]:
    """Rules for the ``bad`` documents, grown without those in ``prune`` and pruned on them."""
    precision = lambda covered: _score(bad[covered].sum(), (~bad[covered]).sum())
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while True:
        rule: Rule = ()
        inside = left & ~prune
        while len(rule) < MOST_CONDITIONS:
            # Cuts are taken anew from the documents that the rule so far covers.
            condition = _best_condition({n: v[inside] for n, v in values.items()}, bad[inside])
            if condition is None or precision(inside & condition.holds(values)) <= precision(inside) + 0.005:
                break
            rule = (*rule, condition)
            inside = inside & condition.holds(values)
        if not rule:
            return rules
        # Drop the last conditions that do not help on the documents kept apart.
        heads = [rule[: i + 1] for i in range(len(rule))]
        pruned = [precision(left & prune & _all(h, values)) for h in heads]
        if max(pruned) < LEAST_PRECISION:
            return rules
        rules.append(heads[pruned.index(max(pruned))])
        left = left & ~_all(rules[-1], values)


def learn_rules(examples: DataFrame) -> list[Rule]:
    """An ordered list of rules that mark bad documents.

    ``examples`` has the columns of ``with_statistics`` and ``quality`` (1 good,
    0 bad).  Two thirds of them grow the rules, the rest prune them.  Their
    statistics are brought to the driver, so their number must be bounded.
    """
    measured = features()
    prune = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    rows = examples.filter("quality IS NOT NULL").select(*measured.values(), (F.col("quality") == 0).cast("double"), prune.cast("double")).collect()
    *columns, bad, kept_apart = np.array(rows, float).reshape(-1, len(measured) + 2).T
    return _cover(dict(zip(measured, columns)), bad > 0, kept_apart > 0)


def marks_bad(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; NULL if none does."""
    values = features()
    first = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(_all(rule, values), F.lit(i)).otherwise(first)
    return first


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` (doc_id, quality) marks some of the documents.  Returns doc_id, the
    counts, ``base_failed``, ``kept`` (neither failed nor marked bad by a learned
    rule) and the number of that ``rule``.  NULL and empty texts have no words
    and fail; repeated rows are judged each.
    """
    counted = checkpointed(with_statistics(docs))
    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    rules = learn_rules(counted.filter(~F.col("base_failed")).join(F.broadcast(chosen), "doc_id"))
    return counted.withColumn("rule", marks_bad(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )
