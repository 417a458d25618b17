"""Whole corpus jobs over a folder of tables: one function per query, taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadence.llm import (bpe_trie, decontaminate, jaccard_join, licence_scan, lsh_forest, phrases, quality_rules, substring_dedup,
                         suffix_dedup, token_files, token_lengths, toxicity)
from cadence.session import scratch_path
from cadence.sources.tables import table_path


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Ids and decoded text of every document under the lower-casing word vocabulary, as digests."""
    return bpe_trie.encode_documents(documents_of(spark, folder), vocabulary_path("word_bpe_49k.json", tokenizers))


def token_length_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many documents and tokens any context limit keeps, from the histogram of encoded lengths."""
    lengths = token_lengths.length_histogram(documents_of(spark, folder),
                                             vocabulary_path("byte_bpe_50k.json", tokenizers))
    return token_lengths.context_totals(lengths)


def token_file_digests(spark: SparkSession, folder: str, tokenizers: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Write every document's ids to compressed files and read them back: place, number and checksum.

    The files go to the new folder ``output``, by default one in the shared scratch folder.
    """
    output = output or scratch_path(spark, "token-files")
    token_files.write_token_files(documents_of(spark, folder), output,
                                  vocabulary_path("byte_bpe_50k.json", tokenizers))
    return token_files.read_token_digests(spark.read.parquet(output))


def earlier_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without runs of 50 words that an earlier document has."""
    return substring_dedup.removal_report(documents_of(spark, folder))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without strings of 200 bytes that occur anywhere else."""
    return suffix_dedup.removal_report(documents_of(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether they suit its language and source."""
    return quality_rules.judge(documents_of(spark, folder))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state, as a whole or in a line or sentence."""
    return licence_scan.find_licences(documents_of(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the smallest doc_id of those that share three quarters of their 5-word runs."""
    return jaccard_join.near_duplicates(documents_of(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels outside a held-out quarter."""
    documents = documents_of(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.scored(documents, toxicity.fit(toxicity.training_texts(documents, labels)))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents contain passages of the benchmark, exactly or with a few characters changed."""
    return decontaminate.find_passages(documents_of(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The set phrases of each language, those of two and three words whose words belong together most."""
    return phrases.set_phrases(documents_of(spark, folder))


def kept_of_alike(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the smallest doc_id of those that share 85 % of their 3-word runs, which is the one to keep."""
    return lsh_forest.near_duplicates(documents_of(spark, folder))
