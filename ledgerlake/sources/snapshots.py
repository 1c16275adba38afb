"""Versions of changed tables, each visible only once it is complete.

A store is a folder with one sub-folder per written version and a small
``published`` table.  A version counts from the moment its row is in that
table, and the row is written after all tables.  A run that stops before
leaves files that no reader looks at.  The row also says up to which request
of the log the version goes, so the next run applies no request twice.

Everything is read and written through Spark, so a store may be on any storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_SCHEMA = "upto BIGINT, folder STRING, tables ARRAY<STRING>, published_at TIMESTAMP"


@dataclass(frozen=True)
class Snapshot:
    """One published version: its folder, its tables and the last request it contains."""

    spark: SparkSession
    folder: str
    tables: tuple[str, ...]
    upto: int

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"the snapshot in {self.folder} has no table {name!r}")
        return self.spark.read.parquet(f"{self.folder}/{name}")


def latest_snapshot(spark: SparkSession, store: str) -> Snapshot | None:
    """The published version that goes furthest, or None if the store has none yet."""
    try:
        published = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{store}/published")
        newest = published.orderBy(F.desc("upto"), F.desc("published_at")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return Snapshot(spark, newest["folder"], tuple(newest["tables"]), newest["upto"]) if newest else None


def publish_snapshot(spark: SparkSession, store: str, tables: dict[str, DataFrame], upto: int) -> Snapshot:
    """Write all tables to a new folder of the store, and publish them together once every write has succeeded."""
    folder = f"{store}/version-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    row = spark.createDataFrame([(upto, folder, list(tables))], "upto BIGINT, folder STRING, tables ARRAY<STRING>")
    row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store}/published")
    return Snapshot(spark, folder, tuple(tables), upto)
