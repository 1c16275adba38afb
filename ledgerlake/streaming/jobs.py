"""Structured Streaming forms of the activity log and of invoice balances.

Both read the request log as a stream of parquet files with its declared
schema and write to checkpointed sinks, so a stopped query restarts from its
checkpoint without losing or repeating rows.  The activity log forgets
request_ids after a delay; payments are money, so their ids are kept for good
and no payment comes too late.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import payments as pay
from ledgerlake.operators.workflow import activity_rows
from ledgerlake.sources.schemas import table_schema
from ledgerlake.session import checkpoint_dir


def request_stream(spark: SparkSession, path: str, method: str, route: str) -> DataFrame:
    """One route's requests of the log as a stream, redelivered copies included.

    All files that wait when a batch begins belong to it.  Catching up with a
    long log so costs one batch, and the order of its files does not matter.
    """
    stream = spark.readStream.schema(table_schema("api_requests")).parquet(path)
    return stream.where((F.col("method") == method) & (F.col("route") == route))


def run_activity_stream(spark: SparkSession, requests_path: str, sink: str, checkpoint: str, delay: str = "7 days") -> DataFrame:
    """Append activity-log rows to a parquet table as requests arrive, each request_id once within ``delay``; returns the table."""
    arrived = request_stream(spark, requests_path, "POST", "/api/activities").withColumn("arrived", F.col("received_at").cast("timestamp"))
    rows = activity_rows(arrived.withWatermark("arrived", delay).dropDuplicatesWithinWatermark(["request_id"]))
    query = (
        rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(sink)


STATE_SCHEMA = (
    "invoice_id BIGINT, amount_paid DECIMAL(15,2), balance_amount DECIMAL(15,2), status STRING, accepted BIGINT, rejected BIGINT"
)


def run_invoice_balance_stream(spark: SparkSession, requests_path: str, invoices: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep per-invoice paid state current from payment requests; returns the final state.

    Each micro-batch is folded in seq order onto the state the previous batch
    published, starting from the snapshot.  Below ``root`` lie three tables
    partitioned by batch: ``payments`` and ``ledger`` with what each batch
    accepted, and ``state``, which is written last; :func:`published` reads
    them.  Nothing is overwritten: a batch replayed after a restart is written
    beside its earlier attempt and takes its place, so no payment counts twice.
    Folders are only read and written through Spark, so ``root`` may be on any
    storage.
    """
    run = time.time_ns()

    def part(table: str, batch_id: int) -> str:
        return f"{root}/{table}/batch={batch_id}/run={run}"

    # The state before the first batch; it also lets a log without payments be read back.
    spark.createDataFrame([], STATE_SCHEMA).write.parquet(part("state", -1))

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = published(spark, root, "state", batch_id - 1).drop("batch")
        states = pay.invoice_states(invoices).join(
            prior.select(F.col("invoice_id").alias("s_id"), F.col("amount_paid").alias("s_paid"), F.col("balance_amount").alias("s_balance")),
            F.col("inv_id") == F.col("s_id"), "left",
        )
        known = F.col("s_id").isNotNull()
        states = states.select(
            "inv_id", "total_amount", F.when(known, F.col("s_paid")).otherwise(F.col("amount_paid")).alias("amount_paid"),
            F.when(known, F.col("s_balance")).otherwise(F.col("balance_amount")).alias("balance_amount"), "inv_division",
        )
        # Several joins read the requests; the stream's own steps before them should run once.
        arrived = pay.payment_requests(batch).persist()
        outcomes = pay.apply_payment_requests(arrived, states, invoices).where(F.col("invoice_id").isNotNull()).persist()
        outcomes.where("accepted").select(F.col("seq").alias("id"), "invoice_id", "amount", "division").write.parquet(part("payments", batch_id))
        pay.ledger_rows(outcomes, "PAYMENT", invoices).write.parquet(part("ledger", batch_id))
        _next_state(prior, outcomes, invoices).write.parquet(part("state", batch_id))
        outcomes.unpersist()
        arrived.unpersist()

    payments = request_stream(spark, requests_path, "POST", "/api/payments").dropDuplicates(["request_id"])
    query = payments.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    # Invoices never leave the state, so the newest batch with rows is the current one.
    versions = published(spark, root, "state")
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(newest)).drop("batch")


def published(spark: SparkSession, root: str, table: str, batch: int | str = "*") -> DataFrame:
    """What the balance stream has written to ``payments``, ``ledger`` or ``state``: each batch's latest attempt, or one batch's."""
    read = lambda name: spark.read.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/batch={batch}")
    latest = read("state").groupBy("batch").agg(F.max("run").alias("run"))
    return read(table).join(latest, ["batch", "run"]).drop("run")


def _next_state(prior: DataFrame, outcomes: DataFrame, invoices: DataFrame) -> DataFrame:
    """``prior`` with the invoices that ``outcomes`` touch brought up to date."""
    touched = outcomes.groupBy("invoice_id").agg(
        F.max_by(F.struct("paid_after", "balance_after", "status_after"), F.when(F.col("accepted"), F.col("seq"))).alias("last"),
        F.count_if("accepted").alias("now_accepted"),
        F.count_if(~F.col("accepted")).alias("now_rejected"),
    )
    stored = invoices.select(
        F.col("id").alias("invoice_id"), F.col("amount_paid").alias("i_paid"), F.col("balance_amount").alias("i_balance"), F.col("status").alias("i_status")
    )
    # A full join keeps the invoices of earlier batches that this one leaves alone.
    both = prior.join(touched, "invoice_id", "full").join(stored, "invoice_id", "left")
    value = lambda now, before, snapshot: (
        F.when(F.col("last").isNotNull(), F.col("last")[now]).when(F.col("accepted").isNotNull(), F.col(before)).otherwise(F.col(snapshot)).alias(before)
    )
    added = lambda before, now: (F.coalesce(before, F.lit(0)) + F.coalesce(now, F.lit(0))).alias(before)
    return both.select(
        "invoice_id", value("paid_after", "amount_paid", "i_paid"), value("balance_after", "balance_amount", "i_balance"),
        value("status_after", "status", "i_status"), added("accepted", "now_accepted"), added("rejected", "now_rejected"),
    )


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's sink and checkpoint, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
