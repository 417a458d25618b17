"""Transport jobs: decoding device lines and topic messages, publishing, ingest and the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import audit as A
from cadence.operators import decode as D
from cadence.session import scratch_path
from cadence.sources import stores as ST
from cadence.sources.messages import as_messages, stream_message_log, write_message_log
from cadence.sources.tables import SCHEMAS, load_table, spread, stream_path
from cadence.streaming import batched_store as BS
from cadence.streaming import ingest as I
from cadence.streaming import publish as PB


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "messages"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "serial_lines"))


# ---------------------------------------------------------------- decoders

def parse_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return D.parse_sensor_lines(_lines(spark, folder)).select(
        "device_id", "line_no", "sensor_type", "value")


def decode_volume_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_volume_lenient(_messages(spark, folder)).select("partition", "offset", "volume")


def decode_volume_strict(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_volume_strict(_messages(spark, folder)).select("partition", "offset", "arrival_ts", "volume")


def decode_json_aliased(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_json_aliased(_messages(spark, folder)).select(
        "partition", "offset", "arrival_ts", "device_id", "sensor_type", "value", "ts")


def decode_json_wide(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_json_wide(_messages(spark, folder)).select(
        "partition", "offset", "arrival_ts", "device_id", "sensor_type", "sound_level", "distance")


def event_time_wallclock(spark: SparkSession, folder: str, tz: str = D.LOCAL_TZ) -> DataFrame:
    return D.event_time_wallclock(_messages(spark, folder), tz).select("partition", "offset", "event_ts")


def event_time_zoned(spark: SparkSession, folder: str, tz: str = D.LOCAL_TZ) -> DataFrame:
    return D.event_time_zoned(_messages(spark, folder), tz).select("partition", "offset", "event_ts")


def echo_to_distance(spark: SparkSession, folder: str, max_cm: int = 4000) -> DataFrame:
    return D.echo_to_distance(load_table(spark, folder, "echoes"), max_cm)


def subscribe_messages(spark: SparkSession, folder: str, topic: str = D.TRAFFIC_TOPIC) -> DataFrame:
    """One row per distinct (topic, partition, offset) of ``topic``, payload left undecoded."""
    m = D.distinct_messages(D.topic_messages(_messages(spark, folder), topic))
    return m.select("key", "value", "topic", "partition", "offset", "timestamp")


# ---------------------------------------------------------------- publishing device lines

def publish_level_lines(lines: DataFrame, log_path: str) -> DataFrame:
    """Publish cleaned raw lines as UTF-8 text messages to the level topic, in line order per device."""
    rows = D.publishable_lines(lines)
    msgs = as_messages(rows, D.LEVEL_TOPIC, "device_id", "payload", keep=("line_no",))
    write_message_log(msgs, log_path, order_cols=("line_no",))
    return rows


def volume_line_publish(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    lines = _lines(spark, folder)
    publish_level_lines(lines, log_path or scratch_path(spark, "level_topic"))
    return D.publishable_lines(lines)


def publish_traffic_lines(lines: DataFrame, log_path: str) -> DataFrame:
    """Publish parsed two-channel lines as JSON messages keyed by device, in line order."""
    rows = D.json_readings(lines)
    msgs = as_messages(rows, D.TRAFFIC_TOPIC, "device_id", "payload", keep=("line_no",))
    write_message_log(msgs, log_path, order_cols=("line_no",))
    return rows


def traffic_line_publish(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    lines = _lines(spark, folder)
    publish_traffic_lines(lines, log_path or scratch_path(spark, "traffic_topic"))
    return D.json_readings(lines)


# ---------------------------------------------------------------- ingest into the stores

def _run_now(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def volume_ingest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the level topic from its earliest offset into the level store, then read the store."""
    work = work_dir or scratch_path(spark, "volume_ingest")
    messages = stream_message_log(spark, stream_path(folder, "messages"), spread_to=spark.sparkContext.defaultParallelism)
    _run_now(I.start_volume_ingest(messages, f"{work}/store", f"{work}/checkpoint", trigger={"availableNow": True}))
    return spark.read.schema("topic string, partition int, offset long, arrival_ts timestamp, volume int") \
        .parquet(f"{work}/store")


def traffic_ingest(spark: SparkSession, folder: str, work_dir: str | None = None, tz: str = D.LOCAL_TZ) -> DataFrame:
    """Stream the traffic topic into the readings store, then read the store."""
    work = work_dir or scratch_path(spark, "traffic_ingest")
    messages = stream_message_log(spark, stream_path(folder, "messages"), spread_to=spark.sparkContext.defaultParallelism)
    _run_now(I.start_traffic_ingest(messages, f"{work}/store", f"{work}/checkpoint", tz,
                                    trigger={"availableNow": True}))
    return spark.read.schema(", ".join([
        "sensor_type string", "value double", "event_ts timestamp_ntz", "device_id string", "topic string",
        "partition int", "kafka_offset long", "received_at timestamp_ntz"])).parquet(f"{work}/store")


def traffic_lines_to_store(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Publish the device lines as JSON messages, then store what the topic delivers, and read the store.

    Started again with the same ``work_dir``, both sides go on where they were.
    """
    work, now = work_dir or scratch_path(spark, "traffic_chain"), {"availableNow": True}
    lines = spark.readStream.schema(SCHEMAS["serial_lines"]).parquet(stream_path(folder, "serial_lines"))
    _run_now(PB.start_line_publish(lines.repartition(spark.sparkContext.defaultParallelism), f"{work}/topic",
                                   f"{work}/publisher", trigger=now))
    messages = stream_message_log(spark, PB.published(f"{work}/topic"))
    _run_now(I.start_traffic_ingest(messages, f"{work}/store", f"{work}/consumer", trigger=now))
    return spark.read.schema(SCHEMAS["readings"]).parquet(f"{work}/store")


def readings_compaction(spark: SparkSession, folder: str, batches: int = 4, work_dir: str | None = None,
                        target: int = BS.TARGET_BYTES) -> DataFrame:
    """Store the traffic topic in at least ``batches`` batches, merging small files meanwhile, and read the store.

    A log in fewer files than that is first split, as a stream takes whole files.
    """
    work, log = work_dir or scratch_path(spark, "readings_compaction"), stream_path(folder, "messages")
    files = len(load_table(spark, folder, "messages").inputFiles())
    if files < batches:
        log, files = f"{work}/log", batches
        load_table(spark, folder, "messages").repartition(batches).write.mode("ignore").parquet(log)
    messages = stream_message_log(spark, log, max_files_per_trigger=max(1, files // batches),
                                  spread_to=spark.sparkContext.defaultParallelism)
    query = BS.start_batches(I.traffic_rows(messages), f"{work}/store", f"{work}/checkpoint", {"availableNow": True})
    BS.keep_compacted(spark, query, f"{work}/store", SCHEMAS["readings"], target, every=2)
    return BS.read_store(spark, f"{work}/store", SCHEMAS["readings"])


def readings_recovery(spark: SparkSession, folder: str, work_dir: str | None = None, tz: str = D.LOCAL_TZ) -> DataFrame:
    """Read the traffic messages that the ingest rejects by their other spellings, and store their readings.

    The store is ``work_dir``/store, the one that ``readings_compaction`` keeps. Readings that it has already are
    not added again. Returns all that the messages gave.
    """
    work = work_dir or scratch_path(spark, "readings_recovery")
    traffic = D.distinct_messages(D.topic_messages(_messages(spark, folder), D.TRAFFIC_TOPIC))
    found = scratch_path(spark, "recovered")
    D.recovered_rows(traffic, tz).write.parquet(found)
    recovered = spark.read.schema(SCHEMAS["readings"]).parquet(found)
    BS.add_missing(recovered, f"{work}/store", SCHEMAS["readings"], [*ST.IDENTITY, "sensor_type"])
    return recovered


def ingest_audit(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Per topic and partition, what was redelivered, is missing, stored and rejected.

    Rejected messages are written to ``quarantine_path`` as they were sent, each once, in place of those
    of an earlier audit there.
    """
    path = quarantine_path or scratch_path(spark, "quarantine")
    D.rejected_messages(_messages(spark, folder)).write.mode("overwrite").parquet(path)
    return A.partition_audit(load_table(spark, folder, "messages"), spark.read.parquet(path))


def readings_upsert(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge the readings so each source message keeps its first arrival; write and read back."""
    merged = ST.merge_first_arrival(load_table(spark, folder, "readings"))
    path = store_path or scratch_path(spark, "readings_merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ST.IDENTITY, "sensor_type", "value", "event_ts", "device_id",
                                           "received_at")


def readings_store_by_date(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Rewrite the readings split by event date and read the written store back."""
    path = store_path or scratch_path(spark, "readings_by_date")
    ST.write_by_event_date(load_table(spark, folder, "readings"), path)
    return ST.read_by_event_date(spark, path).select(*ST.READINGS_COLUMNS, "event_date")


# ---------------------------------------------------------------- DuckDB statements of the same results

ECHO_TO_DISTANCE_SQL = """
SELECT device_id, seq,
       CASE WHEN duration_us IS NULL OR duration_us = 0 OR floor(duration_us * 17 / 1000) <= 0
                 OR floor(duration_us * 17 / 1000) > 4000 THEN NULL
            ELSE CAST(floor(duration_us * 17 / 1000) AS INTEGER) END AS distance_cm,
       (duration_us IS NULL OR duration_us = 0 OR floor(duration_us * 17 / 1000) <= 0
        OR floor(duration_us * 17 / 1000) > 4000) AS is_error
FROM echoes
"""

SUBSCRIBE_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp" FROM messages WHERE topic = 'traffic-sensors'
"""

READINGS_UPSERT_SQL = """
SELECT topic, partition, kafka_offset, sensor_type, value, event_ts, device_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, kafka_offset
                               ORDER BY received_at, sensor_type, value, event_ts, device_id) AS k
  FROM readings) WHERE k = 1
"""

READINGS_STORE_BY_DATE_SQL = """
SELECT sensor_type, value, event_ts, device_id, topic, partition, kafka_offset, received_at,
       CAST(event_ts AS DATE) AS event_date FROM readings
"""

_LEVEL_TEXT = """
WITH t AS (SELECT partition, "offset", "timestamp" AS arrival_ts,
                  regexp_replace(try(decode(value)), '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}]+$', '', 'g') AS s
           FROM messages WHERE topic = 'sound-level')
"""

DECODE_VOLUME_STRICT_SQL = _LEVEL_TEXT + """
SELECT partition, "offset", arrival_ts, CAST(s AS INTEGER) AS volume FROM t
WHERE regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS BIGINT) BETWEEN -2147483648 AND 2147483647
"""

DECODE_VOLUME_LENIENT_SQL = _LEVEL_TEXT + """,
d AS (SELECT partition, "offset", trunc(try_cast(s AS DOUBLE)) AS v FROM t
      WHERE regexp_full_match(s, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT partition, "offset", CAST(v AS INTEGER) AS volume FROM d WHERE v BETWEEN -2147483648 AND 2147483647
"""
