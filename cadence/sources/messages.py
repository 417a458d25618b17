"""Message logs: the batch and streaming readers of a topic dump, and message-log sinks.

A message log has the columns a Kafka source exposes (key, value, topic, partition, offset,
timestamp, timestampType). Offline it is a folder of Parquet files; on a cluster with the Kafka
connector the same jobs read a live topic through ``kafka_reader_options``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["messages"]


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_message_log(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, spread_to: int | None = None) -> DataFrame:
    """The log folder as a stream, oldest files first (a file source replays from the earliest data).

    ``file_glob`` selects the log's files when the folder holds other data too. ``spread_to``
    round-robins each micro-batch over that many partitions, for logs kept in a few large files
    whose micro-batches would otherwise decode in a few tasks.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.repartition(spread_to) if spread_to else stream


def kafka_reader_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> dict:
    """Options for ``spark.readStream.format("kafka")`` giving the same columns as the log."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "true"}


def as_messages(df: DataFrame, topic: str, key_col: str | None, payload_col: str, time_col: str | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows to publish as (key, value, topic, timestamp): UTF-8 bytes of the payload, keyed by ``key_col``.

    ``time_col`` is when the row came about; without one it is the time of publishing.
    """
    key = F.encode(F.col(key_col), "UTF-8") if key_col else F.lit(None).cast("binary")
    time = F.col(time_col).cast("timestamp") if time_col else F.current_timestamp()
    return df.select(key.alias("key"), F.encode(F.col(payload_col), "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"), time.alias("timestamp"), *keep)


def next_offset(spark: SparkSession, path: str) -> int:
    """An offset that no message of the log at ``path`` has reached; 0 when there is no log yet."""
    try:
        last = read_message_log(spark, path).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def write_message_log(messages: DataFrame, path: str, order_cols: tuple[str, ...] = (), partitions: int = 16) -> None:
    """Append messages to a Parquet log with the columns that a consumer of a topic sees.

    A message's partition follows from its key. Offsets are unique in the log, leave gaps, rise with
    ``order_cols`` within a key, and go on where an earlier publication ended. Rows are
    range-partitioned on (key, order), so a busy key is split over several part files in order.
    """
    first = next_offset(messages.sparkSession, path)
    order = ["key", *order_cols]
    placed = (messages.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("offset", F.monotonically_increasing_id() + first)
              .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
              .withColumn("timestampType", F.lit(0)))
    placed.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType") \
        .write.mode("append").parquet(path)
