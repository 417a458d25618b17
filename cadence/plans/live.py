"""Live views and the ingest fan-out, each run as a stream over the message log to its end.

The functions here start the streaming query with an ``availableNow`` trigger, wait for it to
drain the log, and return the resulting view. Deployed against a topic, the same ``start_*``
functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import scratch_path
from cadence.sources.messages import stream_message_log
from cadence.sources.tables import stream_path
from cadence.streaming import hourly as H
from cadence.streaming import ingest as I
from cadence.streaming import live as L

DRAIN = {"availableNow": True}


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    # A folder of tables keeps each table in one file, so every micro-batch would be one split.
    return stream_message_log(spark, stream_path(folder, "messages"),
                              spread_to=spark.sparkContext.defaultParallelism)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_last_n(spark: SparkSession, folder: str, n: int = 60, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream_last_n")
    _drain(L.start_last_n(_messages(spark, folder), f"{work}/checkpoint", n, DRAIN))
    return L.current_last_n(spark, f"{work}/checkpoint")


def stream_forward_fill(spark: SparkSession, folder: str, n: int = 60, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream_forward_fill")
    _drain(L.start_forward_fill(_messages(spark, folder), f"{work}/checkpoint", n, DRAIN))
    return L.current_forward_fill(spark, f"{work}/checkpoint")


def stream_message_count(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream_message_count")
    _drain(L.start_message_count(_messages(spark, folder), f"{work}/checkpoint", DRAIN))
    return L.current_message_count(spark, f"{work}/checkpoint")


def stream_breach_summary(spark: SparkSession, folder: str, n: int = 500, threshold: float = 1000,
                          work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream_breach_summary")
    _drain(L.start_breach_summary(_messages(spark, folder), f"{work}/checkpoint", n, threshold, DRAIN))
    return L.current_breach_summary(spark, f"{work}/checkpoint")


def stream_hourly_traffic(spark: SparkSession, folder: str, threshold: float = 50, work_dir: str | None = None) -> DataFrame:
    """Per device and hour: readings of each sensor and their means, after the whole topic."""
    checkpoint = f"{work_dir or scratch_path(spark, 'stream_hourly_traffic')}/checkpoint"
    _drain(H.start_hourly_traffic(_messages(spark, folder), checkpoint, threshold, trigger=DRAIN))
    return H.current_hourly_traffic(spark, checkpoint)


def stream_fanout(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """One topic feeds the durable readings store and the live count, each with its own checkpoint.

    Returns, per device, the rows that reached the store and the live view's accepted count, so
    the two independent consumers can be compared.
    """
    work = work_dir or scratch_path(spark, "stream_fanout")
    store = I.start_traffic_ingest(_messages(spark, folder), f"{work}/store", f"{work}/store_checkpoint",
                                   trigger=DRAIN)
    live = L.start_message_count(_messages(spark, folder), f"{work}/live_checkpoint", DRAIN)
    _drain(store)
    _drain(live)
    stored = (spark.read.parquet(f"{work}/store").groupBy("device_id")
              .agg(F.count(F.lit(1)).alias("stored_rows")))
    counted = L.current_message_count(spark, f"{work}/live_checkpoint").withColumn(
        "device_id", F.coalesce("device_id", F.lit("unknown")))
    counted = counted.groupBy("device_id").agg(F.sum("n").alias("live_messages"))
    return (stored.join(counted, "device_id", "full")
            .select("device_id", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
                    F.coalesce("live_messages", F.lit(0)).cast("long").alias("live_messages")))
