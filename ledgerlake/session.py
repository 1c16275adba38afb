"""Spark session settings the jobs are written for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock dates, adaptive execution for
# skewed keys and small partitions, and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerlake") -> SparkSession:
    """A session with the job settings; used by tests and local runs."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder shared by all executors that ``spark.checkpoint.dir`` names.

    A session without the setting gets a folder below its warehouse, which
    every executor can reach as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on shared storage, so that a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` computed once and kept as a table in the shared checkpoint folder.

    Unlike those of :func:`checkpointed`, its readers load only the columns they
    use, and only the parts they ask for if it is split ``by`` a column.  Spark
    also knows how large it is, so small ones are not shuffled in joins.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
