"""Connected components of links between numbered nodes, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.busy_keys import join_counted
from cadence.session import scratch_path


def _stars(links: DataFrame, larger: bool, total: int) -> DataFrame:
    """Ties neighbours of each node to the smallest of them: the larger ones, or the others.

    ``total`` is about the number of links.
    """
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("held"))
    least = least.select("a", F.least("a", "low").alias("low"), "held")
    joined = join_counted(links, least, "a", total)
    out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else (
        joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low")))
    return out.filter("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) but the smallest of its component: node and root, that smallest.

    Links are turned into stars around ever smaller nodes until nothing changes, which takes a few
    rounds more for components ten times as large. Each round is written to the scratch folder.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state = None
    while True:
        path = scratch_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = _stars(_stars(links, True, state[0]), False, state[0])
