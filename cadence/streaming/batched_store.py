"""A store that a stream adds to in small batches while another job merges them into larger pieces.

Each batch, and each merged piece, is a folder that appears whole by being renamed. Its name tells which
batches it holds, so readers take the largest piece for each batch and see every row once, whatever
the stream or a merge is doing. Nothing that a reader may be on is removed: ``superseded`` names the
pieces that new readers pass over, for the deployment to drop after its longest query.

Rows that don't come from the stream, such as those of messages that were repaired later, stand beside its
batches in folders of their own.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

TARGET_BYTES = 256 * 1024 * 1024


class Piece(NamedTuple):
    """Batches ``first`` to ``last``, in a folder of the store."""

    first: int
    last: int
    folder: str


def _files(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _folders(spark: SparkSession, store: str) -> list[str]:
    path, files = _files(spark, store)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def _all_pieces(spark: SparkSession, store: str) -> list[Piece]:
    found = [re.fullmatch(r"batches-(\d+)-(\d+)", name) for name in _folders(spark, store)]
    return [Piece(int(m[1]), int(m[2]), f"{store}/{m[0]}") for m in found if m]


def pieces(spark: SparkSession, store: str) -> list[Piece]:
    """The pieces that make up the store now, in order: each batch lies in exactly one."""
    current = []
    for piece in sorted(_all_pieces(spark, store), key=lambda p: (p.first, -p.last)):
        if not current or piece.first > current[-1].last:
            current.append(piece)
    return current


def superseded(spark: SparkSession, store: str) -> list[str]:
    """Folders whose rows lie in a larger piece too. Readers that began before the merge may still be on them."""
    current = set(pieces(spark, store))
    return sorted(p.folder for p in _all_pieces(spark, store) if p not in current)


def _add(rows: DataFrame, store: str, name: str) -> None:
    """Write ``rows`` aside and let them appear all at once, in the folder ``name``."""
    spark = rows.sparkSession
    hidden = f"{store}/_{uuid.uuid4().hex}"
    rows.write.parquet(hidden)
    source, files = _files(spark, hidden)
    target, _ = _files(spark, f"{store}/{name}")
    if not files.rename(source, target):
        raise OSError(f"could not add {target}")


def _name(first: int, last: int) -> str:
    return f"batches-{first:09d}-{last:09d}"


def add_missing(rows: DataFrame, store: str, schema: str, key: list[str]) -> None:
    """Add the rows whose ``key`` the store doesn't have yet. The stream may go on; only one such job may run at a time."""
    stored = read_store(rows.sparkSession, store, schema).select(*key)
    missing = rows.join(stored, key, "left_anti").select(*rows.columns)
    if not missing.isEmpty():
        _add(missing, store, f"added-{uuid.uuid4().hex}")


def start_batches(rows: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch of a stream to the store. A batch that is tried again after a stop is added once.

    A store takes one stream, which keeps its checkpoint for as long as the store lives.
    """
    def add(batch: DataFrame, number: int) -> None:
        if any(p.first <= number <= p.last for p in pieces(batch.sparkSession, store)):
            batch.write.format("noop").mode("overwrite").save()  # the stream's state still has to take the batch in
        else:
            _add(batch, store, _name(number, number))

    return (rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("batched_store")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_store(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """All rows stored by now. The DataFrame keeps to the pieces of this moment, also while they are merged."""
    folders = [p.folder for p in pieces(spark, store)]
    folders += [f"{store}/{name}" for name in _folders(spark, store) if name.startswith("added-")]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_groups(sizes: list[int], target: int) -> list[tuple[int, int]]:
    """Which neighbouring pieces to merge, as (first, after last) in ``sizes``.

    Pieces of ``target`` bytes or more stay as they are, so no row is written again once its piece is
    large. Those between are gathered up to ``target``, and what is left joins the group before it. Of two
    neighbours left, one is large: the number of pieces follows from the amount of data.
    """
    groups, start, total = [], 0, 0
    for i, size in enumerate([*sizes, target]):
        if size >= target:
            if start < i:
                before = groups.pop()[0] if groups and groups[-1][1] == start else start
                groups.append((before, i))
            start, total = i + 1, 0
        elif total + size >= target:
            groups.append((start, i + 1))
            start, total = i + 1, 0
        else:
            total += size
    return [(a, b) for a, b in groups if b - a > 1]


def compact(spark: SparkSession, store: str, schema: str, target: int = TARGET_BYTES) -> int:
    """Merge neighbouring small pieces into pieces of about ``target`` bytes; the number of pieces merged.

    The stream and all readers carry on meanwhile. Stopped at any point, a merge leaves the store as it
    was or complete. Only one job may compact a store at a time.
    """
    current = pieces(spark, store)
    sizes = []
    for piece in current:
        path, files = _files(spark, piece.folder)
        sizes.append(files.getContentSummary(path).getLength())
    merged = 0
    for a, b in merge_groups(sizes, target):
        rows = spark.read.schema(schema).parquet(*[p.folder for p in current[a:b]])
        _add(rows.coalesce(max(1, round(sum(sizes[a:b]) / target))), store,
             _name(current[a].first, current[b - 1].last))
        merged += b - a
    return merged


def keep_compacted(spark: SparkSession, query: StreamingQuery, store: str, schema: str, target: int = TARGET_BYTES,
                   every: float = 60) -> None:
    """Compact the store every ``every`` seconds for as long as its stream runs, and once after."""
    while not query.awaitTermination(every):
        compact(spark, store, schema, target)
    compact(spark, store, schema, target)
