"""Passages that an earlier document already has, found with suffix automata of reference shards.

A shard holds the surroundings of one anchor (see ``repeats``) in the order of their documents. Each
document is streamed through the automaton of the shard's earlier documents, which tells at every
word how long a run of words ending there occurs in one of them; runs of ``window`` words or more
are spans to remove. A document only meets the shards of its own anchors, so the work grows with the
corpus and not with the number of shards times documents.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.repeats import (Windows, by_anchor, cut_documents, merged, shared_anchors, surroundings,
                                 window_hashes, with_places)

SPANS = "doc_id long, at int, start int, stop int"


class SuffixAutomaton:
    """All runs of words of the texts added so far."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state that ``state`` reaches by a word, parted from longer runs that end alike."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._target(last, word)
            last = new

    def long_matches(self, words: list[bytes], least: int) -> tuple[int, int] | None:
        """From the start of the first run of ``least`` known words to the end of the last one."""
        state = size = 0
        first = stop = -1
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            if size >= least:
                first, stop = (at - least if first < 0 else first), at
        return None if first < 0 else (first, stop)


def compare_shards(table: pa.Table, window: int) -> pa.Table:
    """Spans of each context that occur in a context of the same anchor and an earlier document.

    All runs found in one context hold its anchor, so they overlap and make one span.
    """
    found: list[tuple[int, int, int, int]] = []
    gram = doc = automaton = None
    waiting: list[list[bytes]] = []
    columns = (table.column(c).to_pylist() for c in ("gram", "doc_id", "at", "before", "behind"))
    for next_gram, doc_id, at, before, behind in zip(*columns):
        if next_gram != gram:
            gram, doc, automaton, waiting = next_gram, doc_id, SuffixAutomaton(), []
        if doc_id != doc:
            for words in waiting:
                automaton.add(words)
            doc, waiting = doc_id, []
        left = before.split()
        words = left + behind.split()
        if len(automaton.next) > 1 and (span := automaton.long_matches(words, window)):
            found.append((doc_id, at, at - len(left) + span[0], at - len(left) + span[1]))
        waiting.append(words)
    doc_ids, places, starts, stops = zip(*found) if found else ((), (), (), ())
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "at": pa.array(places, pa.int32()),
                     "start": pa.array(starts, pa.int32()), "stop": pa.array(stops, pa.int32())})


def earlier_passages(documents: DataFrame, window: int = 50, anchor: int = 8, shard: int = 1000) -> DataFrame:
    """Spans of words (doc_id, start, stop) covered by ``window`` words that start in a document
    with a smaller doc_id.

    Words are what stands between ASCII white space. Null, empty and short texts have no spans, and
    documents without a doc_id neither have nor cause any; rows that share a doc_id count as one
    document. An anchor with more than ``shard`` different surroundings is not put into one
    automaton: its windows are grouped by content instead, over many tasks.

    Surroundings that a document repeats are compared once, at their first place in the first
    document that has them; what is found there holds for their other places too.
    """
    windows = Windows(window, anchor, of_words=True)
    shared = shared_anchors(documents, windows)
    contexts = shared.groupBy("gram", "around").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    places = shared.join(contexts, ["gram", "around"])
    whole = (places.filter("doc_id > first.doc_id")
             .select("doc_id", (F.col("at") - windows.reach).alias("start"), (F.col("at") + window).alias("stop")))
    # No doc_id is below the first one; an equality would become a join key and need its own shuffle.
    again = (places.filter("doc_id <= first.doc_id and at > first.at")
             .groupBy("doc_id", F.col("first.at").alias("at")).agg(F.collect_set(F.col("at") - F.col("first.at")).alias("shifts")))
    shards = (contexts.groupBy("gram").agg(F.count("*").alias("n"), F.min("first.doc_id").alias("low"),
                                           F.max("first.doc_id").alias("high")).filter("low < high"))
    texts = with_places(documents, contexts.join(shards, "gram").select("first.*", "gram", "n"))
    few = texts.withColumn("places", F.filter("places", lambda place: place["n"] <= shard))
    many = texts.withColumn("places", F.filter("places", lambda place: place["n"] > shard))
    small = by_anchor(surroundings(few, windows), ("doc_id", "at"), lambda table: compare_shards(table, window), SPANS)
    hashed = window_hashes(many, windows)
    first = hashed.groupBy("gram", "window").agg(F.min("doc_id").alias("first"))
    large = (hashed.join(first, ["gram", "window"]).filter("doc_id > first").groupBy("doc_id", "at")
             .agg(F.min("start").alias("start"), (F.max("start") + window).alias("stop")))
    shifts = F.concat(F.array(F.lit(0)), F.coalesce("shifts", F.array().cast("array<int>")))
    found = (small.union(large).join(again, ["doc_id", "at"], "left")
             .select("doc_id", "start", "stop", F.explode(shifts).alias("shift"))
             .select("doc_id", (F.col("start") + F.col("shift")).alias("start"), (F.col("stop") + F.col("shift")).alias("stop")))
    return whole.union(found)


def kept_words_digest(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    words = text.split()
    spans = merged(spans, len(words))
    removed = sum(b - a for a, b in spans)
    for start, stop in reversed(spans):
        del words[start:stop]
    return removed + len(words), removed, hashlib.sha256(b" ".join(words)).hexdigest()


def kept_text(text: bytes, spans: list[tuple[int, int]]) -> tuple[str]:
    """The text without the spans' words; what is left of a touched text is joined by spaces."""
    if spans:
        words = text.split()
        for start, stop in reversed(merged(spans, len(words))):
            del words[start:stop]
        text = b" ".join(words)
    return (text.decode(errors="replace"),)


def removal_report(documents: DataFrame, window: int = 50) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256 (the words left, joined by a space)."""
    return cut_documents(documents, earlier_passages(documents, window), kept_words_digest,
                         "n_words long, n_removed long, kept_sha256 string")


def remove_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with all columns, their texts without passages of earlier documents."""
    keep = tuple(c for c in documents.columns if c not in ("doc_id", "text"))
    return cut_documents(documents, earlier_passages(documents, window), kept_text, "text string",
                         keep).select(*documents.columns)
