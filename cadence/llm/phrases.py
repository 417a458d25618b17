"""Set phrases of each language: word sequences found far more often than their parts suggest.

Phrases grow by one word at a time. First words are counted and ranked by frequency; then pairs of
them; then frequent pairs are ranked in their turn and paired with the word that follows. Within a
batch of text, the pairs of two ranked parts form a square that is cut into tiles. A tile with many
pairs is counted by address, each pair having a counter of its own; the pairs of the others are
sorted. Only counts leave a task, so a language or phrase of any frequency is no burden to a single one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import hashes
from cadence.llm.batches import bounded
from cadence.session import scratch_path, ship_package

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(65, 91)).astype(np.uint8)
TILE_BITS = 7
RANKED = 1 << 14  # parts that have a rank
SLOT_BITS = 20
FILTER_BITS = 26  # of the table that tells frequent parts: 8 MB, whatever the size of the corpus
KEY = ["lang", "phrase"]


@dataclass
class Parts:
    """The frequent sequences of one length: ranks of the most frequent, and a table that has all of them.

    The table may also have a few others, which then are counted in vain.
    """

    names: np.ndarray
    bits: np.ndarray

    def __post_init__(self):
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slots[self._slots(self.names)[::-1]] = np.arange(len(self.names))[::-1]  # the more frequent one wins

    @staticmethod
    def _slots(names: np.ndarray) -> np.ndarray:
        return (names >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def ranks(self, names: np.ndarray) -> np.ndarray:
        """The rank of each, -1 for those without one."""
        found = self.slots[self._slots(names)]
        return np.where((found >= 0) & (self.names[found] == names), found, -1) if len(self.names) else found

    def has(self, names: np.ndarray) -> np.ndarray:
        places = names >> np.uint64(64 - FILTER_BITS)
        return (self.bits[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1) == 1


class Words:
    """The words of a batch of texts with their languages, and names for sequences of them."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        raw, offsets = hashes.text_bytes(texts)
        self.raw = LOWER[raw]
        ends = PIECE_ENDS[self.raw]
        self.starts, self.ends, words, firsts = hashes.words(np.where(ends, np.uint8(32), self.raw), offsets)
        self.langs = langs.dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8], "big")
                          for x in self.langs.dictionary.to_pylist()] or [0], np.uint64)
        self.text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        lang = self.langs.indices.to_numpy()
        self.words = hashes.mix(words ^ salts[lang[self.text]]) if len(words) else words
        piece = np.cumsum(ends)[self.starts] if len(words) else self.starts
        self.goes_on = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def names(self, size: int) -> np.ndarray:
        """A name for the sequence of ``size`` words from each place on."""
        found = self.words
        for i in range(1, size):
            found = hashes.mix(found[:-1] * np.uint64(hashes.BASE) + self.words[i:])
        return found

    def places(self, size: int) -> np.ndarray:
        """Where sequences of ``size`` words start that lie within a piece."""
        inside = np.ones(max(0, len(self.words) - size + 1), bool)
        for i in range(size - 1):
            inside &= self.goes_on[i:i + len(inside)]
        return np.flatnonzero(inside)

    def phrases(self, places: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
        """Language and text of the sequences at ``places``, words joined by one space."""
        word = (places[:, None] + np.arange(size)).ravel()
        lengths = self.ends[word] - self.starts[word]
        last = np.arange(len(word)) % size == size - 1
        taken = lengths + ~last
        to = np.r_[0, np.cumsum(taken)]
        source = np.arange(to[-1]) + np.repeat(self.starts[word] - to[:-1], taken)
        data = self.raw[np.minimum(source, max(0, len(self.raw) - 1))]
        data[(to[:-1] + lengths)[~last]] = 32
        offsets = to[::size].astype(np.int32)
        texts = pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return self.langs.take(pa.array(self.text[places])).dictionary_decode(), texts


def tally(names: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct one of ``names`` the position of one that has it, and how many do.

    ``left`` and ``right`` are the ranks of its two parts, -1 where there is none.
    """
    side, tiles = 1 << TILE_BITS, RANKED >> TILE_BITS
    ranked = np.flatnonzero((left >= 0) & (right >= 0))
    tile = (left[ranked] >> TILE_BITS) * tiles + (right[ranked] >> TILE_BITS)
    filled = np.bincount(tile, minlength=tiles * tiles)
    dense = np.flatnonzero(4 * filled >= side * side)
    number = np.full(tiles * tiles, -1)
    number[dense] = np.arange(len(dense))
    use = number[tile] >= 0
    by_address = ranked[use]
    address = (number[tile[use]] * side + left[by_address] % side) * side + right[by_address] % side
    counts = np.bincount(address, minlength=1)
    one = np.zeros(len(counts), np.int64)
    one[address] = by_address
    found = np.flatnonzero(counts)

    rest = np.ones(len(names), bool)
    rest[by_address] = False
    rest = np.flatnonzero(rest)
    _, first, sorted_counts = np.unique(names[rest], return_index=True, return_counts=True)
    return np.concatenate([one[found], rest[first]]), np.concatenate([counts[found], sorted_counts])


def _rows(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))


def count_sequences(documents: DataFrame, size: int, words: Parts | None = None, shorter: Parts | None = None) -> DataFrame:
    """lang, phrase and n, how often it occurs, for sequences of ``size`` words.

    With ``shorter``, the frequent sequences of one word less, and ``words``, only those are counted
    that may be frequent themselves.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=1 << 20):
            text = Words(batch.column("text"), batch.column("lang"))
            places, names = text.places(size), text.names(size)
            if shorter:
                parts = text.names(size - 1)
                frequent = shorter.has(parts)
                places = places[frequent[places] & frequent[places + 1]]
                left, right = shorter.ranks(parts[places]), words.ranks(text.words[places + size - 1])
            else:
                left = right = np.full(len(places), -1)
            at, n = tally(names[places], left, right)
            langs, phrases = text.phrases(places[at], size)
            yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(n)], [*KEY, "n"])

    return (_rows(documents).mapInArrow(count, "lang string, phrase string, n long")
            .groupBy(*KEY).agg(F.sum("n").alias("n")))


def ranked_parts(counted: DataFrame, size: int) -> Parts:
    """``Parts`` of a table of frequent sequences. Its size does not depend on that of the table."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Each row is one sequence of ``size`` words, named where its first word is.
            names = Words(batch.column("phrase"), batch.column("lang")).names(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[::size].view(np.int64)), batch.column("n")], ["name", "n"])

    named = counted.select("lang", "phrase", "n").mapInArrow(name, "name long, n long")
    top = named.orderBy(F.desc("n"), "name").limit(RANKED).toArrow().column("name").to_numpy().view(np.uint64)
    words = (named.select(F.shiftrightunsigned("name", 64 - FILTER_BITS).alias("place"))
             .groupBy(F.expr("place div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
             .toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return Parts(top, bits)


def scored(counted: DataFrame, longest: int) -> DataFrame:
    """The phrases of two words or more with a, l, r and score, from the counts of all frequent sequences."""
    words = "split(phrase, ' ')"
    cuts = (counted.withColumn("k", F.explode(F.expr(f"sequence(1, size({words}))"))).filter(f"k < size({words})")
            .select("lang", "phrase", F.col("n").alias("a"), "k", F.expr(f"array_join(slice({words}, 1, k), ' ')").alias("head"),
                    F.expr(f"array_join(slice({words}, k + 1, {longest}), ' ')").alias("tail")))
    heads = counted.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counted.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    wide = "cast({} as decimal(15, 0))".format
    score = f"1000000 * ({wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})"
    return (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", F.expr(score))
            .groupBy(*KEY, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select(*KEY, "a", "cut.l", "cut.r", "cut.score"))


def set_phrases(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Letters A-Z count as a-z. Phrases have two to ``longest`` words and lie between punctuation marks or line
    breaks. ``a`` is how often a phrase occurs, ``least`` times or more; ``l`` and ``r`` are the counts of its two parts
    where it falls apart most easily, ``n`` that of all words, and score is a million times a * a / (l * r).
    Phrases that in ``covered`` percent of cases or more are part of the same longer one are left out. Ties go
    to the more frequent phrase, then to the one first in byte order.
    Null languages count as "und"; null and blank texts have no phrases, repeated rows count each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    words_path = scratch_path(spark, "words")
    count_sequences(documents, 1).write.parquet(words_path)
    all_words = spark.read.parquet(words_path)
    tables = [all_words.filter(F.col("n") >= least)]
    words = parts = ranked_parts(tables[0], 1)
    for size in range(2, longest + 1):
        path = scratch_path(spark, "phrases")
        count_sequences(documents, size, words, parts).filter(F.col("n") >= least).write.parquet(path)
        tables.append(spark.read.parquet(path))
        if size < longest:
            parts = ranked_parts(tables[-1], size)
    counted = tables[0]
    for table in tables[1:]:
        counted = counted.union(table)

    split = "split(phrase, ' ')"
    within = (counted.filter(f"size({split}) > 2")
              .withColumn("size", F.explode(F.expr(f"sequence(2, size({split}) - 1)")))
              .withColumn("first", F.explode(F.expr(f"sequence(1, size({split}) - size + 1)")))
              .select("lang", F.expr(f"array_join(slice({split}, first, size), ' ')").alias("phrase"), F.col("n").alias("longer"))
              .groupBy(*KEY).agg(F.max("longer").alias("longer")))
    left = (scored(counted, longest).join(within, KEY, "left")
            .filter(f"longer is null or 100 * longer < {covered} * a").drop("longer"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may have more phrases than one task should sort: pick the top of parts of it first.
    best = (left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .filter(F.col("rank") <= top))
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
