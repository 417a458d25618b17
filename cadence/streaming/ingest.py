"""Ingest streams from the sensor topics into the stores, their fan-out, and the report refresh.

Every query is checkpointed: on restart it resumes from its recorded progress, and the file
sink commits each micro-batch exactly once, so a stop and restart neither loses nor repeats rows.
Copies of one message (same topic, partition and offset) are removed by streaming
de-duplication on that identity.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.operators import decode as D
from cadence.operators import series as S


def volume_rows(messages: DataFrame, redelivery_delay: str | None = None) -> DataFrame:
    """Distinct level messages decoded leniently: (topic, partition, offset, arrival_ts, volume)."""
    level = D.distinct_messages(D.topic_messages(messages, D.LEVEL_TOPIC), redelivery_delay=redelivery_delay)
    return D.decode_volume_lenient(level)


def traffic_rows(messages: DataFrame, tz: str = D.LOCAL_TZ, redelivery_delay: str | None = None) -> DataFrame:
    """Distinct traffic messages as rows of the readings store."""
    traffic = D.distinct_messages(D.topic_messages(messages, D.TRAFFIC_TOPIC), redelivery_delay=redelivery_delay)
    return D.traffic_store_rows(traffic, tz)


def _append(df: DataFrame, store_path: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(**trigger).start(store_path))


def start_volume_ingest(messages: DataFrame, store_path: str, checkpoint: str,
                        trigger: dict | None = None, redelivery_delay: str | None = None) -> StreamingQuery:
    return _append(volume_rows(messages, redelivery_delay), store_path, checkpoint, trigger or {"processingTime": "1 second"},
                   "volume_ingest")


def start_traffic_ingest(messages: DataFrame, store_path: str, checkpoint: str, tz: str = D.LOCAL_TZ,
                         trigger: dict | None = None, redelivery_delay: str | None = None) -> StreamingQuery:
    return _append(traffic_rows(messages, tz, redelivery_delay), store_path, checkpoint, trigger or {"processingTime": "1 second"},
                   "traffic_ingest")


def start_report_refresh(spark: SparkSession, store_reader: Callable[[], DataFrame], report_path: str,
                         checkpoint: str, hours: tuple[int, ...] = (1, 6, 12, 24, 48), threshold: float = 50,
                         every: str = "10 seconds", clock: Callable[[], datetime] | None = None,
                         tz: str = D.LOCAL_TZ) -> StreamingQuery:
    """Recompute the per-device report of every look-back window each ``every``, new readings or not.

    ``store_reader()`` returns the whole store; ``clock()`` the local time that windows end at, taken
    anew for each refresh (by default the time in ``tz``). A refresh adds a version of the report
    beside the one before, which stays readable until then; ``current_report`` reads the newest.
    Versions of this run that no reader should still be on are removed.
    """
    clock = clock or (lambda: datetime.now(ZoneInfo(tz)).replace(tzinfo=None))
    made: list[str] = []

    def refresh(_tick: DataFrame, _batch_id: int) -> None:
        now = clock()
        version = f"{report_path}/version={time.time_ns()}"
        report = S.window_reports(store_reader(), now.strftime("%Y-%m-%d %H:%M:%S"), hours, threshold)
        report.withColumn("refreshed_at", F.lit(now)).write.parquet(version)
        made.append(version)
        if len(made) > 3:
            path = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()  # so that every trigger fires
    return (ticks.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .queryName("traffic_report_refresh").trigger(processingTime=every).start())


def current_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The newest complete version of the report."""
    versions = spark.read.parquet(report_path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == newest).drop("version")
