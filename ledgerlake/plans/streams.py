"""Streaming jobs run to completion over a snapshot's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.tables import Tables
from ledgerlake.streaming import jobs


def stream_activity_log(spark: SparkSession, root: str, delay: str = "7 days") -> DataFrame:
    base = jobs.scratch(spark, "activity")
    return jobs.run_activity_stream(spark, request_log_glob(root), f"{base}/sink", f"{base}/checkpoint", delay)


def stream_invoice_balances(spark: SparkSession, root: str) -> DataFrame:
    base = jobs.scratch(spark, "balances")
    return jobs.run_invoice_balance_stream(spark, request_log_glob(root), Tables(spark, root).invoices, base, f"{base}/checkpoint")


def request_log_glob(root: str) -> str:
    """A file-stream path for the request log, whether it is one parquet file or a folder of them.

    A file source watches folders; a glob pattern lets it watch the single
    file (and any later file beside it) of a snapshot laid out as one file.
    """
    return f"{root}/api_requests*.parquet"
