"""How many tokens a corpus holds under any context limit, from one histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import bounded
from cadence.llm.byte_ids import piece_ids
from cadence.session import scratch_path, ship_package

BLOCK = 1024


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Number of documents of each encoded length: n_tokens long, n_documents long.

    A null or empty text has length 0; every row counts, repeated ones too. Each task adds up its
    own documents first, so what is shuffled is bounded by the number of lengths, not of documents.
    The histogram goes through a table in the scratch folder: texts are encoded once, however often it
    is read.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "token-lengths")
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(shared.value)
        for batch in bounded(batches):
            lengths = [len(ids) // encoder.width for ids in encoder.encode(batch.column(0))]
            values, counts = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts.astype(np.int64))],
                                             ["n_tokens", "n"])

    lengths = documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "n_tokens long, n long")
    lengths.groupBy("n_tokens").agg(F.sum("n").alias("n_documents")).write.parquet(path)
    return spark.read.parquet(path)


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each length in the histogram means as a context limit.

    Adds documents_at_least (documents of this length or longer), tokens_at_least (their tokens),
    tokens_within (tokens left when every document is cut to this length) and share_within (the
    part of documents that fit whole, so that quantiles of the length can be read off). All follow
    from sums over the lengths from here on: within blocks of lengths and over whole blocks, so no
    task sorts the histogram alone. An empty histogram gives no rows.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = rows.groupBy("block").agg(F.sum("n_documents").alias("d"),
                                       F.sum(F.col("n_tokens") * F.col("n_documents")).alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = Window.partitionBy()
    blocks = blocks.select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"),
                           F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"),
                           F.sum("d").over(all_blocks).alias("all_d"), F.sum("t").over(all_blocks).alias("all_t"))
    from_here = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    n, d = F.col("n_tokens"), F.col("n_documents")
    sums = (rows.join(blocks, "block")
            .withColumn("documents_at_least", F.sum(d).over(from_here) + F.col("later_d"))
            .withColumn("tokens_at_least", F.sum(n * d).over(from_here) + F.col("later_t")))
    return sums.select(
        "n_tokens", "n_documents", "documents_at_least", "tokens_at_least",
        (F.col("all_t") - F.col("tokens_at_least") + n * F.col("documents_at_least")).alias("tokens_within"),
        (1 - (F.col("documents_at_least") - d) / F.col("all_d")).alias("share_within"))
