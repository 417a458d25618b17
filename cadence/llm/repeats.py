"""Where windows of a fixed length occur more than once in a corpus, found through anchors.

Every window holds an anchor that only depends on the window's own content (see ``hashes``), so two
equal windows meet under the same anchor. The corpus is reduced to its anchors; those that occur
once are out, and an anchor whose surroundings equal those of another is settled by counting. Only
the rest, where texts begin or cease to agree, is compared symbol by symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import hashes
from cadence.llm.batches import bounded, whole_groups
from cadence.session import scratch_path, ship_package


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` words or bytes, with anchors of ``anchor`` of them."""

    size: int
    anchor: int
    of_words: bool

    @property
    def reach(self) -> int:
        return self.size - self.anchor

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = hashes.text_bytes(column)
        if not self.of_words:
            return raw, offsets
        _, _, codes, firsts = hashes.words(raw, offsets)
        return codes, firsts

    def cut(self, text: bytes) -> list[bytes] | bytes:
        return text.split() if self.of_words else text


def plain(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def anchor_table(documents: DataFrame, windows: Windows) -> DataFrame:
    """One row per anchor: doc_id, at (its place in the text), gram and around (its two hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=4 << 20):
            symbols, firsts = windows.symbols(batch.column("text"))
            at, grams, around = hashes.anchors(symbols, firsts, windows.size, windows.anchor)
            row = np.searchsorted(firsts, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array((at - firsts[row]).astype(np.int32)),
                 pa.array(grams.view(np.int64)), pa.array(around.view(np.int64))], ["doc_id", "at", "gram", "around"])

    return (plain(documents).filter("doc_id is not null")
            .mapInArrow(run, "doc_id long, at int, gram long, around long"))


def shared_anchors(documents: DataFrame, windows: Windows) -> DataFrame:
    """The rows of ``anchor_table`` whose anchor occurs again, as a table in the scratch folder."""
    spark = documents.sparkSession
    ship_package(spark)
    everything, shared = scratch_path(spark, "anchors"), scratch_path(spark, "shared-anchors")
    anchor_table(documents, windows).write.parquet(everything)
    rows = spark.read.parquet(everything)
    again = rows.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    rows.join(again, "gram").write.parquet(shared)
    return spark.read.parquet(shared)


def with_places(documents: DataFrame, places: DataFrame) -> DataFrame:
    """All documents as doc_id and text, with their ``places`` (at and further columns) as an array, or null.

    Documents are the side that is kept whole in the join, so that a later join of all documents
    by doc_id can use the same exchange.
    """
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct(*(c for c in places.columns if c != "doc_id"))).alias("places"))
    return plain(documents).join(wanted, "doc_id", "left")


def _cut_out(texts: DataFrame, windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes batches of ``texts`` into batches of ``surroundings``."""
    kinds = {f.name: pa.int32() if f.dataType.simpleString() == "int" else pa.int64()
             for f in texts.schema["places"].dataType.elementType}
    glue = b" " if windows.of_words else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            doc_ids, columns, before, behind = [], {c: [] for c in kinds}, [], []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                if not found:
                    continue
                symbols = windows.cut(text)
                for place in found:
                    at = place["at"]
                    doc_ids.append(doc_id)
                    for c in kinds:
                        columns[c].append(place[c])
                    left, right = symbols[max(0, at - windows.reach):at], symbols[at:at + windows.size]
                    before.append(glue.join(left) if windows.of_words else left)
                    behind.append(glue.join(right) if windows.of_words else right)
            if doc_ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), *(pa.array(columns[c], kind) for c, kind in kinds.items()),
                     pa.array(before, pa.binary()), pa.array(behind, pa.binary())],
                    ["doc_id", *kinds, "before", "behind"])

    return run


def surroundings(texts: DataFrame, windows: Windows) -> DataFrame:
    """The places in ``texts`` (see ``with_places``), one a row, with the symbols before and from each anchor on."""
    fields = texts.schema["places"].dataType.elementType.simpleString()[7:-1]
    return texts.mapInArrow(_cut_out(texts, windows), f"doc_id long, {fields}, before binary, behind binary")


def by_anchor(contexts: DataFrame, order: tuple[str, ...], compare: Callable[[pa.Table], pa.Table],
              schema: str) -> DataFrame:
    """Apply ``compare`` to tables that hold all contexts of their anchors, in ``order``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            yield from compare(table).to_batches()

    return (contexts.repartition("gram").sortWithinPartitions("gram", *order).mapInArrow(run, schema))


def window_hashes(texts: DataFrame, windows: Windows) -> DataFrame:
    """One row for each window around each place in ``texts``: its content as a hash, and where both start.

    For anchors with more surroundings than one task should compare; counting these rows is spread over
    tasks however many there are. Surroundings are cut out and hashed in one pass: two would keep two Python
    workers busy for each task, and their memory taken for later ones.
    """
    cut_out = _cut_out(texts, windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(cut_out(batches), "behind", limit=1 << 20):
            for gram, doc_id, n, at, before, behind in zip(*(batch.column(c).to_pylist() for c in (
                    "gram", "doc_id", "n", "at", "before", "behind"))):
                left = len(windows.cut(before))
                text = before + b" " + behind if windows.of_words else before + behind
                codes, _ = windows.symbols(pa.array([text], pa.binary()))
                found = hashes.runs(codes, windows.size)[:left + 1]
                size = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, gram)), pa.array(np.full(size, doc_id)), pa.array(np.full(size, n)),
                     pa.array(np.full(size, at, np.int32)), pa.array((at - left + np.arange(size)).astype(np.int32)), pa.array(found.view(np.int64))],
                    ["gram", "doc_id", "n", "at", "start", "window"])

    return texts.mapInArrow(run, "gram long, doc_id long, n long, at int, start int, window long")


def merged(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Spans in order, cut to a text of ``size`` symbols, with touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        start, stop = max(0, start), min(stop, size)
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        elif start < stop:
            out.append((start, stop))
    return out


def cut_documents(documents: DataFrame, spans: DataFrame, cut: Callable[[bytes, list[tuple[int, int]]], tuple],
                  schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns that ``cut`` makes of each text and its spans, and the columns ``keep``.

    ``spans`` has doc_id, start and stop. Every document gives one row, also without spans.
    """
    wanted = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("places"))
    names = [c.split()[0] for c in schema.split(", ")]
    rows = plain(documents)
    if keep:
        rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                F.col("text").cast("binary").alias("text"), F.struct(*keep).alias("kept"))
    held = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            made = [cut(text or b"", [(p["start"], p["stop"]) for p in places or ()])
                    for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in held), *map(pa.array, zip(*made))],
                                             [*held, *names])

    out = rows.join(wanted, "doc_id", "left").mapInArrow(run, f"{rows.select(*held).schema.simpleString()[7:-1]}, {schema}")
    return out.select("doc_id", *names, *(F.col("kept")[c].alias(c) for c in keep))
