"""Prepares a corpus for training: documents in, token ids of the cleaned corpus out.

Each stage is a function of (spark, documents, folder of tables) that returns a DataFrame; all but
the last return documents with the same columns. ``run`` applies them in order and writes each
stage's result to the shared scratch folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cadence.llm import bpe_trie, decontaminate, jaccard_join, substring_dedup, toxicity
from cadence.llm.plans import documents_of, vocabulary_path
from cadence.session import scratch_path
from cadence.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_ROWS = 1000  # documents that a Python worker is handed at a time; Spark's default is meant for short rows


def of_long_texts(stage: Stage) -> Stage:
    """The stage with Arrow batches of ``BATCH_ROWS`` rows at most, which holds for the session from then on."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, folder)
    return run_stage


@of_long_texts
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a detector learnt from the table of labels does not call toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.without_toxic(docs, toxicity.fit(toxicity.training_texts(docs, labels)))


@of_long_texts
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


@of_long_texts
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that an earlier document has."""
    return substring_dedup.remove_passages(docs)


@of_long_texts
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return decontaminate.without_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))


@of_long_texts
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their number and digests to check copies by."""
    return bpe_trie.encode_documents(docs, vocabulary_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents_of(spark, folder)
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
