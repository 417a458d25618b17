"""Benchmark passages in a corpus, also with some characters changed, by counting shared q-grams.

A passage of m characters with k edits still shares m + 1 - q - k q of its q-grams with the original
(the q-gram lemma), all on diagonals that lie at most k apart. So hits are counted in overlapping
bands of diagonals, as wide as the passage's edits ask for and each within one document; a band with
enough of them is aligned with the passage, and counts if no more than k edits are needed.

Some q-grams, such as runs of spaces in source code, occur in many passages or many times in one. A passage
may leave its commonest q-grams uncounted: it then needs as many hits fewer, so nothing is missed. Those that
it repeats at neighbouring places are looked up as one, which can only count too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import hashes
from cadence.llm.batches import bounded
from cadence.session import ship_package

Q = 12
EDITS_PERCENT = 5
INDEX_BYTES = 4 << 20  # of benchmark text that is looked up in one pass; a worker holds up to 100 times as much
COMMON = 100  # passages with a q-gram from which it is better not counted
LEAST_HITS = 8  # that a passage keeps to tell it by
PAIRS = 1 << 21  # of text and passage places that are counted at once
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[hashes.SPACES] = 32


def grams(text: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes from each place on."""
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)) if len(text) >= Q else np.empty(0, "<u8")
    rest = Q - 8
    return (eight[:len(eight) - rest] * np.uint64(hashes.BASE)) ^ (eight[rest:] * np.uint64(0xC2B2AE3D27D4EB4F))


def edits_allowed(size: int) -> int:
    """Edits for a passage of ``size`` bytes: a share of its length, and few enough for the lemma."""
    return max(0, min(size * EDITS_PERCENT // 100, (size - Q) // Q))


def align(passage: np.ndarray, text: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """The place in ``text`` with the fewest edits to the whole passage: start, stop and edits.

    ``text`` starts where the band of diagonals does, so a row of the table is one band wide. Cells
    hold edits and, in the lower bits, where their alignment starts.
    """
    end = len(text)
    text = np.r_[text, np.zeros(max(edits, len(passage) - end), np.uint8)]  # room for letters that are missing
    width = len(text) - len(passage) + 1
    one = 1 << 24
    steps = np.arange(width, dtype=np.int64) * one
    row = np.arange(width, dtype=np.int64)
    for i, letter in enumerate(passage):
        change = row + one * (text[i:i + width] != letter)
        change[:-1] = np.minimum(change[:-1], row[1:] + one)
        row = np.minimum.accumulate(change - steps) + steps
        if row.min() >= (edits + 1) * one:
            return None
    best = int(row.argmin())
    return int(row[best] % one), min(end, best + len(passage)), int(row[best] // one)


class PassageIndex:
    """Passages of a benchmark by the q-grams they contain."""

    def __init__(self, items: list[int], texts: list[bytes]):
        self.items = np.array(items, np.int64)
        self.texts = [FOLD[np.frombuffer(t, np.uint8)] for t in texts]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.array([edits_allowed(s) for s in self.sizes], np.int64)
        self.needed = np.maximum(1, self.sizes + 1 - Q - self.edits * Q)
        self.band = np.array([1 << int(4 * e + 2).bit_length() for e in self.edits], np.int64)
        self._enter([grams(t) for t in self.texts])
        bits = max(16, int(8 * len(self.names)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.known = np.zeros(1 << bits, bool)
        self.known[hashes.mix(self.names) >> self.shift] = True

    def _enter(self, found: list[np.ndarray]) -> None:
        """Entries sorted by q-gram: a passage and the first and last place of the q-gram within half a band."""
        names = np.concatenate(found)
        order = np.argsort(names, kind="stable")
        names = names[order]
        owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(g) for g in found])[order]
        place = np.concatenate([np.arange(len(g), dtype=np.int32) for g in found])[order]
        part = place // (self.band[owner] // 2)
        new = np.r_[True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])]
        heads = np.flatnonzero(new)
        last = place[np.r_[heads[1:], len(names)] - 1]
        kept = self._kept(names[heads], owner[heads], np.diff(np.r_[heads, len(names)]))
        self.owner, self.place, self.last = owner[heads][kept], place[heads][kept], last[kept]
        self.names, self.first, self.count = np.unique(names[heads][kept], return_index=True, return_counts=True)

    def _kept(self, names: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which entries to count; passages need fewer hits for those that they leave out."""
        _, which, times = np.unique(names, return_inverse=True, return_counts=True)
        times = times[which]
        common = np.flatnonzero(times > COMMON)
        common = common[np.lexsort((-times[common], owner[common]))]
        total = np.cumsum(places[common])
        heads = np.searchsorted(owner[common], owner[common])
        total -= (total - places[common])[heads]
        left = common[total <= self.needed[owner[common]] - LEAST_HITS]
        np.subtract.at(self.needed, owner[left], places[left])
        kept = np.ones(len(names), bool)
        kept[left] = False
        return kept

    def hits(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` whose q-gram is known, with the q-gram's number."""
        names = grams(text)
        at = np.flatnonzero(self.known[hashes.mix(names) >> self.shift])
        names = names[at]
        gram = np.searchsorted(self.names, names).clip(max=len(self.names) - 1)
        same = self.names[gram] == names
        return at[same], gram[same]

    def search(self, text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Text number, passage, start, stop and edits of every passage found in a batch of texts."""
        text = FOLD[text]
        at, gram = self.hits(text)
        pairs = np.cumsum(self.count[gram])
        cuts = np.searchsorted(pairs, np.arange(0, pairs[-1] if len(pairs) else 0, PAIRS))
        chunks = [(at[a:b], gram[a:b]) for a, b in zip(cuts, [*cuts[1:], len(at)])]
        bands = int((len(text) + 2 * self.sizes.max()) // self.band.min() + 2)
        found: dict[tuple[int, int, int], tuple] = {}
        for half in (0, 1):
            counted = [np.unique(self._bands(*chunk, offsets, half, bands), return_counts=True) for chunk in chunks]
            if not counted:
                break
            keys, which = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n for _, n in counted]))
            enough = keys[n >= self.needed[keys // bands % len(self.items)]]
            for key in enough.tolist():
                rest, number = divmod(key, bands)
                document, passage = divmod(rest, len(self.items))
                width = int(self.band[passage])
                low = number * width - half * width // 2 - int(self.sizes[passage])
                self._verify(text[offsets[document]:offsets[document + 1]], document, passage, low, found)
        return list(found.values())

    def _bands(self, at: np.ndarray, gram: np.ndarray, offsets: np.ndarray, half: int, bands: int) -> np.ndarray:
        """The text, passage and band of diagonals, as one number, of each hit."""
        times = self.count[gram]
        at = np.repeat(at, times)
        entry = np.repeat(self.first[gram] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(len(at))
        owner = self.owner[entry]
        row = np.searchsorted(offsets, at, side="right") - 1
        width = self.band[owner]
        # Counted from the first diagonal that a passage can have in a document, so never below 0.
        start = at - offsets[row] + self.sizes[owner] + half * width // 2
        band, other = (start - self.place[entry]) // width, (start - self.last[entry]) // width
        key = (row * len(self.items) + owner) * bands
        return np.concatenate([key + band, (key + other)[other != band]])

    def _verify(self, text: np.ndarray, row: int, passage: int, low: int, found: dict) -> None:
        """Align a passage with the band of diagonals from ``low`` on in the text of one document."""
        size, edits = int(self.sizes[passage]), int(self.edits[passage])
        start, stop = low - edits, min(low + int(self.band[passage]) + size + edits, len(text))
        if stop - max(start, 0) < size - edits:
            return
        room = np.zeros(max(-start, 0), np.uint8)  # for letters that are missing where the text begins
        span = align(self.texts[passage], np.r_[room, text[max(start, 0):stop]], edits)
        if span and span[2] <= edits:
            key = (row, passage, (start + span[1]) // max(1, size // 2))
            found.setdefault(key, (row, int(self.items[passage]), max(start + span[0], 0), start + span[1], span[2]))


class BenchmarkPart:
    """Passages on their way to the workers, each of which indexes them once."""

    def __init__(self, items: list[int], texts: list[bytes]):
        self.items, self.texts = items, texts

    @cached_property
    def index(self) -> PassageIndex:
        return PassageIndex(self.items, self.texts)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents contain passages of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, start and stop (bytes of the text in UTF-8) and edits. Upper and lower
    case and kinds of white space count as equal. Passages that are blank or shorter than a q-gram are too
    common to tell a copy and are not searched for; null and empty texts contain nothing. Repeated documents
    each give their rows. The benchmark is taken to the tasks in parts of bounded size, however
    large it is, and documents are read once for each; they are not shuffled.
    """
    spark = documents.sparkSession
    ship_package(spark)
    passages = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")) \
        .filter((F.octet_length("text") >= Q) & F.col("text").cast("string").rlike(r"\S"))
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // INDEX_BYTES))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, item_id long, start int, stop int, edits int"
    found = spark.range(0).selectExpr("id AS doc_id", "id AS item_id", *(f"int(id) AS {c}" for c in ("start", "stop", "edits")))
    for number in range(parts):
        chosen = passages.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).collect()
        if chosen:
            part = spark.sparkContext.broadcast(BenchmarkPart([p.item_id for p in chosen], [bytes(p.text) for p in chosen]))
            found = found.union(rows.mapInArrow(_searcher(part), schema))
    return found


def _searcher(part):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=2 << 20):
            text, offsets = hashes.text_bytes(batch.column("text"))
            found = part.value.index.search(text, offsets) if len(text) else []
            if found:
                row, item, start, stop, edits = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(item, pa.int64()),
                     *(pa.array(x, pa.int32()) for x in (start, stop, edits))],
                    ["doc_id", "item_id", "start", "stop", "edits"])

    return run


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with all columns, without those that contain a benchmark passage."""
    found = find_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
