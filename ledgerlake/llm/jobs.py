"""The corpus jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import benchmark_overlap, boilerplate_lines, chat, mixing, near_copies, quality, resampling, sharding, shingle_copies, toxicity, url_rules


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def teaching_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that models may learn from."""
    return _table(spark, root, "labels").filter(~held_out(F.col("doc_id")))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies.near_copy_groups(_table(spark, root, "documents"))


def speaker_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its speakers."""
    return chat.speaker_views(_table(spark, root, "conversations"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction for every document."""
    scores = toxicity.toxicity_scores(_table(spark, root, "documents"), teaching_labels(spark, root))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    return mixing.mix(_table(spark, root, "documents"))


def benchmark_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    return benchmark_overlap.overlap_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.with_shard(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, root, "pages"), teaching_labels(spark, root))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across sources."""
    return boilerplate_lines.without_widespread_lines(_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, root, "documents"), teaching_labels(spark, root))


def shingle_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return shingle_copies.shingle_copy_groups(_table(spark, root, "documents"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn so that it resembles the benchmark."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
