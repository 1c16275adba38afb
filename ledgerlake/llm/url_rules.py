"""URL filtering by host rules and by mined combinations of URL parts.

Given rules come first.  URLs that none of them covers are judged by
association rules: FP-growth finds combinations of URL parts (host endings,
path words, query names) that labelled pages share, and those that mostly belong
to unwanted pages block further URLs.  Mined rules are matched through an
inverted index from part to rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed

UNWANTED = "label=unwanted"
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.6
# Fewer pages than this prove no rule, however small the share in ``MIN_SUPPORT``.
MIN_PAGES = 30


class HostRule(NamedTuple):
    """Holds for a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


HOST_RULES = [
    HostRule("allow", "org"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_parts(host: Column, path: Column, url: Column) -> Column:
    """Distinct parts of a URL that can recur: host endings, path words without digits and query names."""
    labels = F.reverse(F.split(host, r"\."))
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(4))), lambda n: F.concat(F.lit("host="), F.array_join(F.reverse(F.slice(labels, 1, n)), ".")))
    words = F.transform(F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"^\p{L}+$")), lambda w: F.concat(F.lit("path="), w))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    names = F.transform(F.filter(F.split(query, "&"), lambda q: F.length(q) > 0), lambda q: F.concat(F.lit("query="), F.substring_index(q, "=", 1)))
    return F.array_distinct(F.concat(F.when(F.length(host) > 0, endings).otherwise(F.array()), F.coalesce(words, F.array()), F.coalesce(names, F.array())))


def _fitting(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """(key, rule, confidence) wherever all parts of a rule (rule, parts, confidence) occur in ``parts`` (key, parts)."""
    index = rules.select("rule", "confidence", F.size("parts").alias("_needed"), F.explode("parts").alias("_part"))
    return (
        parts.select("key", F.explode("parts").alias("_part"))
        .join(index, "_part")
        .groupBy("key", "rule")
        .agg(F.first("confidence").alias("confidence"), F.first("_needed").alias("_needed"), F.count(F.lit(1)).alias("_found"))
        .filter("_found = _needed")
        .select("key", "rule", "confidence")
    )


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (rule, parts, confidence) for combinations of parts that mostly unwanted pages have.

    ``labelled`` has ``parts`` and ``unwanted``.  All parts of a URL teach rules.
    Parts that stand in the same URLs throughout, such as the query names of one
    form, say the same and are mined as one, as combinations double with each
    further part.  A rule is left out if some of its parts alone make a rule that
    is at least as sure.
    """
    known = checkpointed(labelled.filter("unwanted IS NOT NULL").select("parts", "unwanted"))
    support = min(1.0, max(min_support, MIN_PAGES / max(1, known.count())))
    urls = F.sum(F.xxhash64("parts").cast("decimal(20,0)"))
    uses = known.select("parts", F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"), urls.alias("urls"))
    # A part below the support is in no rule, so at most (parts in a URL) / support remain.
    telling = uses.filter(F.col("n") >= support * known.count()).groupBy("n", "urls").agg(F.min("part").alias("part")).agg(F.collect_list("part").alias("telling"))
    items = F.concat(F.array_intersect("parts", "telling"), F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array()))
    baskets = checkpointed(known.crossJoin(F.broadcast(telling)).select(items.alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = checkpointed(
        model.associationRules.filter(F.col("consequent") == F.array(F.lit(UNWANTED)))
        .select(F.array_join(F.array_sort("antecedent"), " ").alias("rule"), F.col("antecedent").alias("parts"), "confidence")
    )
    smaller = _fitting(found.select(F.col("rule").alias("key"), "parts"), found).filter("key <> rule").groupBy("key").agg(F.max("confidence").alias("_surest"))
    return found.join(smaller, found["rule"] == smaller["key"], "left").filter("_surest IS NULL OR _surest < confidence").select("rule", "parts", "confidence")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[HostRule] = HOST_RULES) -> DataFrame:
    """The verdict on every page's URL.

    ``pages`` has page_id and url, ``labels`` (doc_id, quality, toxic) marks some
    of the pages: low quality or toxic ones are unwanted.  Returns page_id, host,
    path, the longest given rule that fits (host with path; else NULL), the
    verdict (allow or block), and the surest mined rule where that one decided.
    A URL without ``://``, or NULL, has an empty host and path and is allowed.
    Repeated rows are judged each.
    """
    fits = lambda r: (F.concat(F.lit("."), "host").endswith("." + r.host)) & F.col("path").startswith(r.path)
    given, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        given = F.when(fits(r), F.lit(r.host + r.path)).otherwise(given)
        verdict = F.when(fits(r), F.lit(r.verdict)).otherwise(verdict)

    split = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    split = split.withColumn("parts", url_parts(F.col("host"), F.col("path"), F.col("url")))
    unwanted = labels.groupBy(F.col("doc_id").alias("page_id")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    mined = mine_rules(split.join(unwanted, "page_id").select("parts", "unwanted"))

    # Many URLs have the same parts; each set of parts is matched once.
    open_urls = split.select(given.alias("rule"), "parts").filter("rule IS NULL").select("parts").distinct()
    surest = _fitting(open_urls.select(F.col("parts").alias("key"), "parts"), mined).groupBy("key").agg(F.max_by("rule", F.struct("confidence", "rule")).alias("mined_rule"))
    return (
        split.select("page_id", "host", "path", "parts", given.alias("rule"), verdict.alias("verdict"))
        .join(surest, F.col("parts") == F.col("key"), "left")
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce("verdict", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("mined_rule")).alias("mined_rule"),
        )
    )
