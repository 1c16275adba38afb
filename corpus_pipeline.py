"""From raw documents to a sharded training mixture.

Each stage takes (spark, docs, root) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.benchmark_overlap import without_contaminated
from ledgerlake.llm.jobs import teaching_labels
from ledgerlake.llm.mixing import mix
from ledgerlake.llm.near_copies import keep_one_per_group
from ledgerlake.llm.sharding import with_shard
from ledgerlake.llm.toxicity import without_toxic
from ledgerlake.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_toxic(docs, teaching_labels(spark, root))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mix(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return with_shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; results between them lie in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
