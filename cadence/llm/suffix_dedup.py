"""Byte strings that occur again anywhere in a corpus, by refining buckets of suffixes.

The suffixes that start at anchors (see ``repeats``) begin in buckets of equal anchors. A bucket is
refined by the identifiers of the 8-byte strings at later and later offsets; only suffixes that
still share a bucket go on, and each round starts from the buckets of the one before. The text
before the anchors is treated alike, read backwards. Two windows around an anchor are equal exactly
if their texts fall into the same bucket on both sides.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.repeats import (Windows, by_anchor, cut_documents, merged, shared_anchors, surroundings,
                                 window_hashes, with_places)

SPANS = "doc_id long, start int, stop int"


def refine(buckets: np.ndarray, texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorts texts within their buckets: the order, and how many bytes each shares with the one before.

    The second array is -1 where a bucket of the beginning starts. Texts are read as if filled up
    with zero bytes to ``width``.
    """
    columns = -(-width // 8)
    raw = np.frombuffer(b"".join(t[:width].ljust(8 * columns, b"\0") for t in texts), ">u8").reshape(-1, columns)
    order = np.argsort(buckets, kind="stable")
    heads = np.r_[True, buckets[order][1:] != buckets[order][:-1]]
    common = np.where(heads, -1, 8 * columns)
    for column in range(columns):
        alone = heads & np.r_[heads[1:], True]
        active = np.flatnonzero(~alone)
        if not len(active):
            break
        bucket = np.cumsum(heads)[active]
        names = raw[order[active], column].astype(np.uint64)
        inner = np.lexsort((names, bucket))
        order[active] = order[active][inner]
        names = names[inner]
        differ = np.zeros(len(names), np.uint64)
        differ[1:] = names[1:] ^ names[:-1]
        parted = np.flatnonzero((differ > 0) & ~heads[active])
        same = (differ[parted].astype(">u8").view(np.uint8).reshape(-1, 8) > 0).argmax(axis=1)
        common[active[parted]] = 8 * column + same
        heads[active[parted]] = True
    return order, common


def compare_buckets(table: pa.Table, windows: Windows) -> pa.Table:
    """For each context that occurs once: the span of its windows that another context has too.

    All windows of a context hold its anchor, so their union has no gap.
    """
    gram, n, at = (table.column(c).to_numpy() for c in ("gram", "n", "at"))
    before, behind = table.column("before").to_pylist(), table.column("behind").to_pylist()
    left, right = np.array([len(x) for x in before]), np.array([len(x) for x in behind])
    sides = [refine(gram, behind, windows.size), refine(gram, [x[::-1] for x in before], windows.reach)]
    low, high = np.full(len(gram), windows.size), np.full(len(gram), -1)
    for shift in range(min(windows.reach, int(left.max(initial=0))) + 1):  # bytes of the window before the anchor
        valid = np.flatnonzero((left >= shift) & (right >= windows.size - shift))
        names = []
        for (order, common), length in zip(sides, (windows.size - shift, shift)):
            name = np.empty(len(gram), np.uint64)
            name[order] = np.cumsum(common < length)
            names.append(name[valid])
        key = names[0] << np.uint64(32) | names[1]
        order = np.argsort(key)
        equal = key[order][1:] == key[order][:-1]
        again = valid[order[np.r_[equal, False] | np.r_[False, equal]]]
        low[again] = np.minimum(low[again], shift)
        high[again] = shift
    found = np.flatnonzero((high >= 0) & (n == 1))
    return pa.table({"doc_id": table.column("doc_id").take(pa.array(found)),
                     "start": pa.array((at[found] - high[found]).astype(np.int32)),
                     "stop": pa.array((at[found] - low[found] + windows.size).astype(np.int32))})


def repeated_strings(documents: DataFrame, size: int = 200, anchor: int = 32, bucket: int = 100_000) -> DataFrame:
    """Spans of bytes (doc_id, start, stop) covered by ``size`` bytes that also start elsewhere.

    Texts are UTF-8; strings do not reach over documents, and repeats within one document count. A
    null, empty or short text has no spans. Documents without a doc_id neither have nor cause any;
    rows that share a doc_id count as further documents, and each gets the spans of all of them. An anchor
    with more than ``bucket`` different surroundings is not compared in one task: its strings are
    counted by content instead, over many tasks.
    """
    windows = Windows(size, anchor, of_words=False)
    shared = shared_anchors(documents, windows)
    contexts = shared.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
    whole = (shared.join(contexts.filter("n > 1").select("gram", "around"), ["gram", "around"])
             .select("doc_id", (F.col("at") - windows.reach).alias("start"), (F.col("at") + size).alias("stop")))
    buckets = contexts.groupBy("gram").agg(F.count("*").alias("size")).filter("size > 1")
    texts = with_places(documents, contexts.join(buckets, "gram").select("first.*", "gram", "n", "size"))
    few = texts.withColumn("places", F.filter("places", lambda place: place["size"] <= bucket))
    many = texts.withColumn("places", F.filter("places", lambda place: place["size"] > bucket))
    small = by_anchor(surroundings(few, windows), (), lambda table: compare_buckets(table, windows), SPANS)
    hashed = window_hashes(many, windows)
    again = hashed.groupBy("gram", "window").agg(F.sum("n").alias("all")).filter("all > 1")
    large = hashed.join(again, ["gram", "window"]).select("doc_id", "start", (F.col("start") + size).alias("stop"))
    return whole.union(small).union(large)


def kept_bytes_digest(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, str]:
    spans = merged(spans, len(text))
    digest = hashlib.sha256()
    last = 0
    for start, stop in spans:
        digest.update(text[last:start])
        last = stop
    digest.update(text[last:])
    return len(text), sum(b - a for a, b in spans), len(spans), digest.hexdigest()


def removal_report(documents: DataFrame, size: int = 200) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 (the bytes left)."""
    return cut_documents(documents, repeated_strings(documents, size), kept_bytes_digest,
                         "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
