"""Declared schemas of the raw input tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas: reading with them keeps column types stable whatever the files hold.
SCHEMAS = {
    "movies": "movieId long, title string, genres string",
    "ratings": "userId long, movieId long, rating double, timestamp long",
    "tags": "userId long, movieId long, tag string, timestamp long",
    "links": "movieId long, imdbId string, tmdbId long",
    "passages": "doc_id long, text string",
    "messages": ("key binary, value binary, topic string, partition int, offset long, "
                 "timestamp timestamp, timestampType int"),
    "serial_lines": "device_id string, line_no long, read_at timestamp_ntz, raw binary",
    "echoes": "device_id string, seq long, measured_at timestamp_ntz, duration_us long",
    "readings": ("sensor_type string, value double, event_ts timestamp_ntz, device_id string, "
                 "topic string, partition int, kafka_offset long, received_at timestamp_ntz"),
    "volume_readings": "id long, timestamp timestamp_ntz, volume int",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet file or directory per table)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """The path of a table for Spark's file stream, which takes a single file only by a pattern."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks share ``df`` so that each gets about ``rows`` rows, and every core has one.

    A task that sorts its rows needs memory for all of them, which a fixed number of partitions does not bound.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def spread(df: DataFrame, few: int = 8) -> DataFrame:
    """Round-robin the rows of an input of fewer than ``few`` splits over the default parallelism.

    A table kept in one small file arrives as one split, and per-row work that is heavy on CPU (JSON
    and regex decoding, text splitting) would use one core. Any larger table is returned unchanged,
    however many cores there are.
    """
    if df.rdd.getNumPartitions() >= few:
        return df
    return df.repartition(max(few, df.sparkSession.sparkContext.defaultParallelism))
