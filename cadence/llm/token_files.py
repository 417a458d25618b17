"""Token-id files compressed by a grammar: frequent pairs of ids become new symbols, again and again.

A file is a Parquet table of shards. A shard holds documents in ascending order, the grammar of
its own ids and the ids rewritten by it:

* ``shard``, ``n_ids``      - its place in the order of all shards, and its number of ids;
* ``doc_ids``, ``n_tokens`` - its documents and how many ids each has;
* ``starts``                - where each document starts in ``symbols``, so one can be read alone;
* ``rules``                 - pairs of symbols; the first rule defines symbol ``vocabulary``, and so on;
* ``lengths``               - how many ids each rule stands for;
* ``symbols``               - the rewritten ids.

All but ``doc_ids`` are little-endian arrays of unsigned 32-bit integers, ``symbols`` of 16-bit
ones where they fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import bounded
from cadence.llm.byte_ids import piece_ids
from cadence.session import ship_package

SHARD_IDS = 1 << 20
ROUNDS, RULES = 3, 5000  # of pairs replaced together; as many rules a round
LEAST = 6  # uses that a rule must have
SHARD_SCHEMA = ("shard long, n_ids long, vocabulary int, wide boolean, doc_ids array<long>, n_tokens binary, "
                "starts binary, rules binary, lengths binary, symbols binary")
SLOT_BITS = 17


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rewrites ids by a grammar: symbols, rules as rows of two symbols, ends of the documents.

    ``ends`` are the positions after each document's last id; no rule crosses them. Each round
    counts all pairs and replaces the most frequent ones together; where two of them overlap the
    more frequent one wins.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    rules = [np.empty((0, 2), np.uint32)]
    made = 0
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        slots = _slots(pairs)
        inside = ~last[:-1]
        pair_of = np.zeros(1 << SLOT_BITS, np.uint64)
        pair_of[slots[inside]] = pairs[inside]  # pairs that share a slot leave it to one of them
        chosen_place = inside & (pair_of[slots] == pairs)
        counts = np.bincount(slots[chosen_place], minlength=1 << SLOT_BITS)
        top = np.argpartition(-counts, RULES)[:RULES]
        top = top[counts[top] >= LEAST]
        if not len(top):
            break
        top = top[np.argsort(-counts[top], kind="stable")]
        chosen = pair_of[top]
        rank_of = np.full(1 << SLOT_BITS, len(chosen), np.int32)
        rank_of[top] = np.arange(len(chosen))
        rank = np.where(chosen_place, rank_of[slots], np.int32(len(chosen)))
        left, right = np.r_[len(chosen), rank[:-1]], np.r_[rank[1:], len(chosen)]
        at = np.flatnonzero((rank < len(chosen)) & (rank < left) & (rank <= right))
        symbols[at] = (vocabulary + made + rank[at]).astype(np.uint32)
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        made += len(chosen)
    return symbols, np.concatenate(rules), np.flatnonzero(last) + 1


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that symbols stand for."""
    symbols = symbols.astype(np.uint32)
    while (pair := symbols >= vocabulary).any():
        at = np.cumsum(1 + pair) - 1  # of each symbol's last id
        out = np.empty(at[-1] + 1, np.uint32)
        both = rules[symbols[pair] - vocabulary]
        out[at[~pair]] = symbols[~pair]
        out[at[pair] - 1], out[at[pair]] = both[:, 0], both[:, 1]
        symbols = out
    return symbols


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.full(len(rules), 0, np.uint32)
    while (open_ := lengths == 0).any():
        sides = [np.where(side < vocabulary, 1, lengths[np.maximum(side.astype(np.int64) - vocabulary, 0)])
                 for side in rules.T]
        ready = open_ & (sides[0] > 0) & (sides[1] > 0)
        lengths[ready] = (sides[0] + sides[1])[ready]
    return lengths


def _shard(number: int, doc_ids: list, encoded: list[bytes], kind: str, vocabulary: int) -> dict:
    ids = np.frombuffer(b"".join(encoded), kind)
    sizes = np.array([len(e) for e in encoded]) // ids.itemsize
    symbols, rules, ends = compress(ids, np.cumsum(sizes), vocabulary)
    wide = vocabulary + len(rules) > 1 << 16
    return {"shard": number, "n_ids": len(ids), "vocabulary": vocabulary, "wide": wide, "doc_ids": doc_ids,
            "n_tokens": sizes.astype("<u4").tobytes(), "starts": np.r_[0, ends[:-1]].astype("<u4").tobytes(),
            "rules": rules.astype("<u4").tobytes(),
            "lengths": expansion_lengths(rules, vocabulary).astype("<u4").tobytes(),
            "symbols": symbols.astype("<u4" if wide else "<u2").tobytes()}


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every document, add ``end_id`` to each and write shards in ascending doc_id order.

    A null or empty text is just the end id. Documents without a doc_id come first; documents that
    share a doc_id stand side by side. ``path`` must be new and within reach of all executors.
    """
    ship_package(documents.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(shared.value)
        end = np.array([end_id], encoder.code).tobytes()
        doc_ids: list = []
        encoded: list[bytes] = []
        held = 0
        numbers = count(TaskContext.get().partitionId() << 32)  # partitions are in the order of doc_id

        def shard() -> pa.RecordBatch:
            row = _shard(next(numbers), doc_ids, encoded, encoder.code, encoder.size)
            return pa.RecordBatch.from_pylist([row], wanted)

        for batch in bounded(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                held += len(ids)
                if held >= SHARD_IDS * encoder.width:
                    yield shard()
                    doc_ids, encoded, held = [], [], 0
        if doc_ids:
            yield shard()

    wanted = pa.schema([("shard", pa.int64()), ("n_ids", pa.int64()), ("vocabulary", pa.int32()),
                        ("wide", pa.bool_()), ("doc_ids", pa.list_(pa.int64())),
                        *((c, pa.binary()) for c in ("n_tokens", "starts", "rules", "lengths", "symbols"))])
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SHARD_SCHEMA).write.parquet(path))


def read_document(shard: dict, index: int) -> np.ndarray:
    """The ids of one document of a shard (a row as a dict), without expanding the others."""
    starts = np.frombuffer(shard["starts"], "<u4")
    symbols = np.frombuffer(shard["symbols"], "<u4" if shard["wide"] else "<u2")
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    stop = starts[index + 1] if index + 1 < len(starts) else len(symbols)
    return expand(symbols[starts[index]:stop], rules, shard["vocabulary"])


def read_token_digests(shards: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. Only the shards' totals are summed in one
    place, a row for about a million ids; documents add their place within their shard.
    """
    ship_package(shards.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                symbols = np.frombuffer(shard["symbols"], "<u4" if shard["wide"] else "<u2")
                ids = expand(symbols, np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["vocabulary"])
                sizes = np.frombuffer(shard["n_tokens"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), shard["shard"])), pa.array(shard["doc_ids"], pa.int64()),
                     pa.array(ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())],
                    ["shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return (shards.select("shard", "vocabulary", "wide", "doc_ids", "n_tokens", "rules", "symbols")
            .mapInArrow(run, "shard long, doc_id long, within long, n_tokens long, ids_crc32 long")
            .join(totals, "shard")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
