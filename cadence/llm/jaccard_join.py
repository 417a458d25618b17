"""Documents whose sets of word n-grams are alike, by an exact Jaccard join on token combinations.

Sets that are alike share tokens among the few that come first in any common order (their
prefixes), and more of them the longer the prefixes are. First the tokens with the smallest hashes
are taken from each set and counted: a set that shares too few of them with any others has no
partner. What is left is put in order of frequency and prefixed again. Rare tokens are then looked
up singly; frequent ones, which would put many unlike documents together, in pairs, from prefixes
that are one longer. Documents that share an entry are candidates; their full sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import hashes
from cadence.llm.batches import bounded, whole_groups
from cadence.llm.busy_keys import join_counted
from cadence.llm.components import connected
from cadence.session import scratch_path, ship_package

FREQUENT = 100  # documents with a token from which on it is looked up in pairs
PAIRED_ONLY = range(48, 70)  # sizes of sets whose frequent tokens are looked up in pairs and never singly
BLOCK_TOKENS = 2_000_000


def token_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text as sorted hashes; a shorter text is one n-gram."""
    raw, offsets = hashes.text_bytes(column)
    _, _, words, firsts = hashes.words(raw, offsets, hashes.FOLDED_CODES)
    grams = hashes.runs(words, n)
    return [np.unique(grams[a:b - n + 1]) if b - a >= n else hashes.runs(words[a:b], b - a) + np.uint64(b - a)
            if b > a else np.empty(0, np.uint64) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]


def set_name(tokens: np.ndarray) -> int:
    """One number for a set, so that equal sets are one node of the join."""
    return int(hashes.mix(tokens ^ np.uint64(hashes.BASE)).sum(dtype=np.uint64).view(np.int64))


def texts_of(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def reserve(size: int) -> int:
    """How many tokens more than needed for a single common one a first prefix has."""
    return max(1, size // 10)


def first_prefix(size: int, percent: int) -> int:
    """Two sets that are alike share ``reserve`` tokens (of the smaller one) among these first ones."""
    return min(size, size - -(-percent * size // 100) + reserve(size))


def lookups(size: int, percent: int) -> tuple[bool, bool]:
    """Whether a set's frequent tokens are looked up singly, and in pairs.

    Two sets that are alike always have one way in common: those that may be like one of ``PAIRED_ONLY`` use
    pairs too. A pair takes two shared tokens, which sets are sure to have if the smaller one has a reserve of two.
    """
    least = max(PAIRED_ONLY.start, -(-2000 // percent))
    share = percent * percent
    paired = range(PAIRED_ONLY.start * share // 10_000, -(-(PAIRED_ONLY.stop - 1) * 10_000 // share) + 1)
    return size not in range(least, PAIRED_ONLY.stop), size in paired


def entries(tokens: np.ndarray, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
    """What a set is looked up by: ``tokens`` are those of its first prefix that others have too.

    The set's partner may be smaller by ``percent``, and has that much less of a reserve.
    """
    common = reserve(-(-percent * size // 100))
    length = len(tokens) - common + 1  # the tokens that no other set has come first and are left out
    ordered = np.lexsort((tokens, counts))
    rare = int((counts <= FREQUENT).sum())
    found = []
    singly, in_pairs = lookups(size, percent)
    if singly:
        found.append(tokens[ordered[:max(0, length)]])
    if in_pairs and length >= 0:
        names = tokens[ordered[:length + 1]]
        first, second = np.triu_indices(max(0, len(names) - rare), 1)
        found += [names[:rare], hashes.mix(names[rare:][first] * np.uint64(hashes.BASE) + names[rare:][second])]
    return np.unique(np.concatenate(found)) if found else tokens[:0]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one that it reaches by links.

    Goes from set to set. Each is compared with those not reached yet that share one of its rarest
    tokens, counted within these sets, all at once.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    names, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((names, counts[names], owner))  # keeps each set's tokens in place
    place = np.arange(len(names)) - starts[owner]
    needed = -(-percent * sizes // 100)
    key = order[(place <= (sizes - needed)[owner]) & (counts[names[order]] > 1)]
    key_name, key_owner = names[key], owner[key]
    own_keys = np.searchsorted(key_owner, np.arange(len(sets) + 1))

    root = np.full(len(sets), -1)
    marked = np.zeros(len(counts), np.int32)
    listed, lists, heads = 2 * len(sets) + 1, key_owner[:0], np.zeros(len(counts) + 1, np.int64)
    left = len(sets)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        left -= 1
        waiting = [seed]
        while waiting and left:
            if 2 * left < listed:  # half of the listed sets are reached: list the others anew
                rest = np.flatnonzero(root[key_owner] < 0)
                rest = rest[np.argsort(key_name[rest], kind="stable")]
                lists, heads = key_owner[rest], np.searchsorted(key_name[rest], np.arange(len(counts) + 1))
                others = np.flatnonzero(root < 0)
                tokens_of_others = names[np.repeat(root < 0, sizes)]
                listed = left
            at = waiting.pop()
            tokens = key_name[own_keys[at]:own_keys[at + 1]]
            near = np.unique(np.concatenate([lists[:0], *(lists[heads[t]:heads[t + 1]] for t in tokens)]))
            near = near[root[near] < 0]
            if not len(near):
                continue
            marked[names[starts[at]:starts[at + 1]]] = 1
            if 8 * len(near) > len(others):  # most of them: one pass over all is faster than picking
                common = np.add.reduceat(marked[tokens_of_others], np.r_[0, np.cumsum(sizes[others])][:-1])
                common = common[np.searchsorted(others, near)]
            else:
                held = np.concatenate([marked[names[starts[i]:starts[i + 1]]] for i in near])
                common = np.add.reduceat(held, np.r_[0, np.cumsum(sizes[near])][:-1])
            marked[names[starts[at]:starts[at + 1]]] = 0
            near = near[100 * common >= percent * (sizes[at] + sizes[near] - common)]
            root[near] = seed
            left -= len(near)
            waiting += near.tolist()
    return root


def candidate_groups(documents: DataFrame, sizes: DataFrame, n: int, percent: int) -> DataFrame:
    """Nodes that may be linked, by group: node and root. No link leaves a group.

    ``sizes`` has node and size of all sets.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = [s for s in token_sets(batch.column("text"), n) if len(s)]
            if sets:
                lengths = [first_prefix(len(s), percent) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([s[:k] for s, k in zip(sets, lengths)]).view(np.int64)),
                     pa.array(np.repeat([set_name(s) for s in sets], lengths))], ["token", "node"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, found = [], []
            for node, size, shared in zip(*(batch.column(c).to_pylist() for c in ("node", "size", "shared"))):
                counts, tokens = np.array([(x["n"], x["token"]) for x in shared], np.int64).T
                found.append(entries(tokens.view(np.uint64), counts, size, percent))
                nodes.append(node)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                                  pa.array(np.repeat(nodes, [len(f) for f in found]))], ["entry", "node"])

    rows = texts_of(documents).select("text").mapInArrow(prefixes, "token long, node long")
    of_token = "over (partition by token)"
    shared = (rows.selectExpr("*", f"min(node) {of_token} low", f"max(node) {of_token} high", f"count(*) {of_token} n")
              .filter("low < high").groupBy("node").agg(F.collect_set(F.struct("n", "token")).alias("shared")))
    looked_up = shared.join(sizes, "node").mapInArrow(look_up, "entry long, node long")
    least = looked_up.withColumn("b", F.expr("min(node) over (partition by entry)"))
    return connected(least.filter("node > b").select(F.col("node").alias("a"), "b"))


def named_sets(documents: DataFrame, n: int, more: Callable[[list[np.ndarray]], pa.Array] | None = None) -> DataFrame:
    """doc_id, n_shingles (size of the set) and node (the same for equal sets, null for empty ones), as a table
    in the scratch folder. ``more`` may add a binary column ``extra`` from the sets.
    """
    spark = documents.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "shingle-sets")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = token_sets(batch.column("text"), n)
            columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                       "node": pa.array([set_name(s) if len(s) else None for s in sets], pa.int64())}
            if more:
                columns["extra"] = more(sets)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_shingles long, node long" + (", extra binary" if more else "")
    texts_of(documents).mapInArrow(name, schema).write.parquet(path)
    return spark.read.parquet(path)


def confirmed_links(documents: DataFrame, nodes: DataFrame, groups: DataFrame, n: int, percent: int, total: int) -> DataFrame:
    """Links (a, b) that tie together the alike nodes of each group, found by comparing full sets.

    ``nodes`` has node, doc_id (one document with that set) and size; ``groups`` has node and root; ``total`` is
    the number of documents. A group too large for one task is compared in blocks, each pair of blocks by
    another task.
    """
    members = groups.union(groups.select("root", "root").distinct()).join(nodes.filter("doc_id is not null"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).alias("blocks"), F.count("*").alias("held"))
    dealt = (join_counted(members, blocks, "root", total).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "node", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    wanted = dealt.groupBy("doc_id").agg(F.first("node").alias("node"), F.collect_set("task").alias("tasks"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = token_sets(batch.column("text"), n)
            rows = [(task, node, s.tobytes()) for node, tasks, s in zip(
                batch.column("node").to_pylist(), batch.column("tasks").to_pylist(), sets) for task in tasks]
            task, node, tokens = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(node), pa.array(tokens)],
                                             ["task", "node", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", rows=2000):
            task, node = (table.column(c).to_numpy() for c in ("task", "node"))
            sets = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
            heads = np.flatnonzero(np.r_[True, task[1:] != task[:-1]]).tolist()
            root = np.concatenate([a + linked(sets[a:b], percent) for a, b in zip(heads, [*heads[1:], len(task)])])
            away = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[away]), pa.array(node[root[away]])], ["a", "b"])

    return (texts_of(documents).join(wanted, "doc_id").mapInArrow(fetch, "task long, node long, tokens binary")
            .repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long"))


def distinct_sets(named: DataFrame) -> DataFrame:
    """One row per node of ``named_sets``: node, its smallest doc_id and size."""
    return (named.filter("node is not null").groupBy("node")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")))


def classes(named: DataFrame, nodes: DataFrame, links: DataFrame, total: int) -> DataFrame:
    """Per document of ``named_sets``: doc_id, n_shingles and component_id, the smallest doc_id reached by ``links``."""
    reached = nodes.join(connected(links), "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = reached.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("held"))
    return (named.join(join_counted(reached.select("node", "root"), least, "root", total), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set) and component_id.

    Documents link when their sets' intersection has at least ``percent`` of their union, and
    component_id is the smallest doc_id that a document reaches by links, itself included. Letters
    A-Z count as a-z. Null and blank texts have an empty set and no links; so repeated rows give
    repeated results.
    """
    named = named_sets(documents, n)
    nodes = distinct_sets(named)
    total = named.count()
    groups = candidate_groups(documents, nodes.select("node", "size"), n, percent)
    return classes(named, nodes, confirmed_links(documents, nodes, groups, n, percent, total), total)


def one_of_each(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``documents`` with all columns, but of near duplicates only the one with the smallest doc_id."""
    others = near_duplicates(documents, n, percent).filter("doc_id > component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
