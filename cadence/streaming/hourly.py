"""Live hourly traffic table: sums per device and hour that any later message still corrects.

The table is the state of a streaming aggregation, kept in its checkpoint. Readers take the newest
committed state, so the size of what they read depends on devices and hours, not on the number of
batches, and a restarted stream goes on from the same sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.operators import decode as D
from cadence.streaming.ingest import traffic_rows
from cadence.streaming.state import AGGREGATION, state_rows

SUMS = "sound_count: bigint, loud_count: bigint, loud_sum: double, distance_count: bigint, distance_sum: double"


def hourly_sums(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Per device_id and hour_start the sums that the table is made of; sound under ``threshold`` is no traffic."""
    sound, distance = (F.when(F.col("sensor_type") == t, F.col("value")) for t in D.KNOWN_SENSORS)
    loud = F.when(sound >= threshold, sound)
    return (readings.filter(F.col("sensor_type").isin(*D.KNOWN_SENSORS))
            .withColumn("hour_start", F.date_trunc("hour", "event_ts").cast("timestamp_ntz"))
            .groupBy("device_id", "hour_start")
            .agg(F.count(sound).alias("sound_count"), F.count(loud).alias("loud_count"), F.sum(loud).alias("loud_sum"),
                 F.count(distance).alias("distance_count"), F.sum(distance).alias("distance_sum")))


def hourly_table(sums: DataFrame) -> DataFrame:
    """Counts and means from ``hourly_sums``; a mean without readings is null."""
    return sums.select("device_id", "hour_start", "sound_count", F.try_divide("loud_sum", "loud_count").alias("avg_sound"),
                       "distance_count", F.try_divide("distance_sum", "distance_count").alias("avg_distance"))


def start_hourly_traffic(messages: DataFrame, checkpoint: str, threshold: float = 50, tz: str = D.LOCAL_TZ,
                         trigger: dict | None = None, redelivery_delay: str | None = None,
                         changed: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the table up to date from the traffic topic.

    A message counts in the hour of its event time however late it comes, so all hours stay in the
    state. ``changed`` may take the rows of the hours that a batch has changed, with its number.
    """
    sums = hourly_sums(traffic_rows(messages, tz, redelivery_delay), threshold)
    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName("hourly_traffic")
    writer = writer.foreachBatch(lambda rows, batch: changed(hourly_table(rows), batch)) if changed else writer.format("noop")
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def current_hourly_traffic(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The table after the last finished batch of the stream with that checkpoint."""
    state = state_rows(spark, checkpoint, AGGREGATION)
    named = state.select(F.col("key").cast("struct<device_id: string, hour_start: timestamp_ntz>").alias("key"),
                         F.col("value").cast(f"struct<{SUMS}>").alias("value"))
    return hourly_table(named.select("key.*", "value.*"))
