"""Publishing device lines to a message log in batches that a stop can neither lose nor repeat.

Each batch is written to a hidden folder first and then renamed, so consumers see it as a whole or not
at all. A batch that is tried again after a stop finds its own name in the log and is left as it is.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.operators import decode as D
from cadence.operators.ordered import forward_fill
from cadence.sources.messages import as_messages

NEXT = "_next"  # a hidden table in each batch: the offset that follows in every partition


def batches(spark: SparkSession, log_path: str) -> list[str]:
    """Names of the published batches in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(log_path)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(path) if s.getPath().getName()[0] not in "._")


def publish_batch(messages: DataFrame, log_path: str, name: str, order: str, partitions: int = 16) -> None:
    """Add ``messages`` (see ``as_messages``, with the column ``order``) to the log, unless a batch ``name`` is there.

    Messages with the same key share a partition, where offsets go on without gaps and rise with
    ``order`` within a key. Only one publisher may write to a log at a time.
    """
    spark = messages.sparkSession
    earlier = batches(spark, log_path)
    if any(b.endswith(f"-{name}") for b in earlier):
        return
    placed = forward_fill(messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")),
                          ["partition"], ["key", order], {})
    if earlier:
        ends = spark.read.parquet(f"{log_path}/{earlier[-1]}/{NEXT}")
    else:
        ends = spark.createDataFrame([], "partition int, next long")
    first = F.coalesce("next", F.lit(0))
    hidden = f"{log_path}/_{uuid.uuid4().hex}"
    (placed.join(F.broadcast(ends), "partition", "left")  # one row per partition
     .select("key", "value", "topic", "partition", (first + F.col("arrival_no") - 1).alias("offset"), "timestamp",
             F.lit(0).alias("timestampType")).write.parquet(hidden))
    new = spark.read.parquet(hidden).groupBy("partition").agg((F.max("offset") + 1).alias("next"))
    ends.union(new).groupBy("partition").agg(F.max("next").alias("next")).coalesce(1).write.parquet(f"{hidden}/{NEXT}")
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (hidden, f"{log_path}/{len(earlier):09d}-{name}"))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not publish {target}")


def start_line_publish(lines: DataFrame, log_path: str, checkpoint: str, partitions: int = 16,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of two-channel device lines as JSON messages keyed by device, in line order."""
    publisher = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def publish(batch: DataFrame, number: int) -> None:
        messages = as_messages(D.json_readings(batch), D.TRAFFIC_TOPIC, "device_id", "payload", keep=("line_no",))
        publish_batch(messages, log_path, f"{publisher}-{number}", "line_no", partitions)

    return (lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).queryName("line_publish")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def published(log_path: str) -> str:
    """The path by which batch and streaming readers find all published batches."""
    return f"{log_path}/[0-9]*"
