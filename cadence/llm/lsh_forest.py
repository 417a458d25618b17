"""Near duplicates among neighbours in several sorted orders of min-hash signatures.

A signature has one byte for each of many hash functions, and two sets agree in as many bytes as
they have in common. Each tree of the forest sorts all signatures from another byte on, so sets that
are alike stand side by side in some of them. Neighbours that share a first few bytes are
candidates. Where many signatures share these, a signature's nearest neighbours are those that share
more, so the depth follows how crowded a region is. Candidates whose whole signatures agree are put
into groups, and within a group full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import hashes
from cadence.llm.components import connected
from cadence.llm.jaccard_join import classes, confirmed_links, distinct_sets, named_sets
from cadence.session import scratch_path

TREES, STEP = 12, 8  # each tree starts that many bytes after the one before
SIZE = TREES * STEP
DEPTH = 3  # bytes that candidates share at least
NEIGHBOURS = 100  # looked at on each side; a less crowded region is looked at as a whole
FACTORS = hashes.mix(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> pa.Array:
    """The signature of each set as ``SIZE`` bytes; null for empty sets."""
    filled = [s for s in sets if len(s)]
    out = np.zeros((len(filled), SIZE), np.uint8)
    first = 0
    while first < len(filled):  # a few hundred thousand tokens at a time stay in the processor's cache
        last, tokens = first, 0
        while last < len(filled) and (last == first or tokens + len(filled[last]) <= 1 << 16):
            tokens += len(filled[last])
            last += 1
        values = np.concatenate(filled[first:last])
        starts = np.r_[0, np.cumsum([len(s) for s in filled[first:last]])][:-1]
        for k, factor in enumerate(FACTORS):
            out[first:last, k] = np.minimum.reduceat(values * factor, starts) & np.uint64(255)
        first = last
    rows = iter(out)
    return pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of ``a`` and ``b``, pair by pair; ``group`` has the first row of each row's group."""
    while len(a):
        first, second = group[a], group[b]
        np.minimum.at(group, np.maximum(first, second), np.minimum(first, second))
        while (group != group[group]).any():
            group[:] = group[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]


def neighbour_pairs(orders: np.ndarray, known: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows to tie together among sorted ``orders`` (tree, then signature from the tree's byte on).

    Both rows share the tree and ``DEPTH`` bytes, at least ``least`` of their signatures, and the second one is
    not among the first ``known`` rows, or next to the other. Rows already tied through nearer ones are left out.
    """
    shared = (orders[1:, :DEPTH + 1] == orders[:-1, :DEPTH + 1]).all(axis=1)
    first = np.flatnonzero(shared)
    group = np.arange(len(orders))
    found = [(first[:0], first[:0])]
    for step in range(1, NEIGHBOURS + 1):
        second = first + step
        new = ((second >= known) | (step == 1)) & (group[first] != group[second])
        a, b = first[new], second[new]
        alike = (orders[a, 1:] == orders[b, 1:]).mean(axis=1) >= least
        found.append((a[alike], b[alike]))
        merge(group, a[alike], b[alike])
        first = first[second < len(shared)]
        first = first[shared[first + step]]
        if not len(first):
            break
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def candidate_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """Groups (node, root) of sets whose signatures agree, from ``nodes`` (node and signature)."""
    share = percent / 100
    least = share - 4.5 * (share * (1 - share) / SIZE) ** 0.5  # one in 100,000 pairs at the limit agrees in less

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, names = np.empty((0, SIZE + 1), np.uint8), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            known = len(names)
            new = np.frombuffer(b"".join(batch.column("place").to_pylist()), np.uint8).reshape(-1, SIZE + 1)
            orders, names = np.concatenate([orders, new]), np.concatenate([names, batch.column("node").to_numpy()])
            a, b = neighbour_pairs(orders, known, least)
            yield pa.RecordBatch.from_arrays([pa.array(names[a]), pa.array(names[b])], ["a", "b"])
            orders, names = orders[-NEIGHBOURS:], names[-NEIGHBOURS:]

    tree = "concat(unhex(lpad(hex(tree), 2, '0')), substr(signature, 1 + {0} * tree), substr(signature, 1, {0} * tree))"
    placed = (nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
              .select("node", F.expr(tree.format(STEP)).alias("place")))
    # The node's number parts equal signatures too, so no part of an order outgrows a task.
    ordered = placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
    return connected(ordered.mapInArrow(scan, "a long, b long"))


def near_duplicates(documents: DataFrame, n: int = 3, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set), component_id and kept.

    Documents link when the intersection of their sets of word ``n``-grams has at least ``percent`` of
    their union; component_id is the smallest doc_id that a document reaches by links, and the document
    with that doc_id is the one kept. Letters A-Z count as a-z, and a shorter text is one n-gram. Null and
    blank texts have an empty set and no links; repeated rows give repeated results. Links are always
    real ones; a pair at the limit is overlooked about once in 50,000 times, less where others link to both.
    """
    spark = documents.sparkSession
    named = named_sets(documents, n, signatures)
    nodes = distinct_sets(named)
    path = scratch_path(spark, "signatures")
    # Smaller sets are not alike to any but their equals, which are one node already.
    (named.filter(f"100 * n_shingles >= {percent} * (n_shingles + 1)").groupBy("node")
     .agg(F.first("extra").alias("signature")).write.parquet(path))
    groups = candidate_groups(spark.read.parquet(path), percent)
    total = named.count()
    found = classes(named, nodes, confirmed_links(documents, nodes, groups, n, percent, total), total)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
