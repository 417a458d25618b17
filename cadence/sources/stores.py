"""Sensor stores: the long-format readings store and the single-channel level store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import SCHEMAS

READINGS_COLUMNS = ["sensor_type", "value", "event_ts", "device_id", "topic", "partition", "kafka_offset",
                    "received_at"]
IDENTITY = ["topic", "partition", "kafka_offset"]


def merge_first_arrival(readings: DataFrame) -> DataFrame:
    """One row per source message (topic, partition, kafka_offset): the earliest received_at wins.

    A grouped ``min`` over a struct led by received_at is combined map-side, so a message
    replayed many times never ships all its copies to one task. Applying it twice changes nothing.
    """
    others = [c for c in READINGS_COLUMNS if c not in IDENTITY and c != "received_at"]
    first = F.min(F.struct("received_at", *others)).alias("__first")
    return (readings.groupBy(*IDENTITY).agg(first)
            .select(*IDENTITY, *[F.col(f"__first.{c}").alias(c) for c in others],
                    F.col("__first.received_at").alias("received_at")))


def with_event_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_date", F.to_date("event_ts"))


def write_by_event_date(readings: DataFrame, path: str) -> None:
    """Write the store split by event_date, replacing only the dates present in ``readings``.

    Rows are clustered by date before writing so each date folder gets few, large files; the
    rebalance hint lets adaptive execution split a date that is too large for one task (a week
    of data has only a handful of dates) instead of sending each date to a single writer.
    """
    dated = with_event_date(readings)
    (dated.hint("rebalance", "event_date").write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("event_date").parquet(path))


def read_by_event_date(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-split store; filters on event_date prune whole folders."""
    schema = SCHEMAS["readings"] + ", event_date date"
    return spark.read.schema(schema).parquet(path)
