"""Typed scans of the ERP snapshot and a lazily loaded table bundle."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.schemas import TABLE_DDL, table_schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``{root}/{name}.parquet`` with its declared schema.

    The declared schema is applied to the parquet scan itself, so column
    pruning and filter pushdown still reach the files.
    """
    if name not in TABLE_DDL:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(table_schema(name)).parquet(os.path.join(root, f"{name}.parquet"))


class Tables:
    """The snapshot tables under one folder, each read on first use.

    Attribute access (``erp.invoices``) returns the DataFrame; the scan is
    cached per bundle so a job that uses a table twice builds one plan node
    for it and Catalyst can reuse the exchange.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
