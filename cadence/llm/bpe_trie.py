"""Byte-pair encoding of whole documents by walking a trie of their distinct words.

In byte-pair encoding, the last token of a prefix settles the encoding of that prefix: it is the
only token that ends there and stays apart from the last token of what comes before it. So the
distinct words are put in order, which visits their trie depth first, and each node that a word needs
keeps its last token. A prefix that many words share is encoded once.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import bounded, replace_pieces
from cadence.session import ship_package

# What the vocabulary file calls a word: contractions, runs of letters, single digits, other runs.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CACHED_CHUNKS, CACHED_PAIRS = 200_000, 300_000
LONG_WORD = 200  # letters; the prefixes of such a word are encoded in turn, as each may call for a shorter one


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself, or one from U+0100 on for the rest."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes white-space separated words with a word-end BPE vocabulary, remembering each word.

    ``vocabulary`` is the JSON text of a file of the tokenizers library whose model is a byte-level
    BPE with ``end_of_word_suffix`` and whose normaliser lower-cases.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab: dict[str, int] = model["vocab"]
        self.ids = {t: i.to_bytes(4, "little") for t, i in vocab.items()}
        written = {i: t for t, i in (vocab | self.special).items()}
        names = [written.get(i, "") for i in range(max(written) + 1)]
        self.decimals = pa.array([b"%d " % i for i in range(len(names))], pa.binary())
        self.tokens = pa.array([t.encode() + b" " for t in names], pa.binary())
        self.merge_rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for rank, (left, right) in enumerate(tuple(m) if isinstance(m, list) else m.split(" ")
                                             for m in model["merges"]):
            self.merge_rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        self.letters = byte_letters()
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.word = regex.compile(WORD)
        self.apart: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, bool], list[tuple[str, float]]] = {}
        self.whole = {t for t in vocab if t not in self.parts or self.stays_apart(*self.parts[t][1:], self.parts[t][0])}
        self.lengths: dict[str, list[int]] = {}  # of the tokens that end in three given letters or fewer
        for size, tail in sorted({(n, t[max(0, n - 3):]) for t in self.whole for n in [len(t.removesuffix(self.suffix))]},
                                 reverse=True):
            self.lengths.setdefault(tail, []).append(size)
        self.seen: dict[str, bytes] = {}
        self.seen_before: dict[str, bytes] = {}

    def edge(self, token: str, right: bool) -> list[tuple[str, float]]:
        """The pieces that stand at one edge of a token while it is built, each with the rank of
        the merge that uses it up."""
        found = self.edges.get((token, right))
        if found is None:
            found = self.edges[token, right] = [(token, float("inf"))]
            while token in self.parts:
                rank, *halves = self.parts[token]
                token = halves[right]
                found.append((token, rank))
        return found

    def stays_apart(self, left: str, right: str, limit: float = float("inf")) -> bool:
        """Whether no merge below ``limit`` joins the two tokens across their border.

        Of equal merges the leftmost goes first, so a piece of ``left`` is gone at its own rank,
        while a piece of ``right`` is still there.
        """
        for a, a_gone in self.edge(left, True):
            for b, b_gone in self.edge(right, False):
                rank = self.merge_rank.get((a, b))
                if rank is not None and rank < limit and rank < a_gone and rank <= b_gone:
                    return False
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, as 32-bit integers; words are in byte letters."""
        found: dict[str, bytes] = {}
        last: list[str | None] = [""]  # token of each prefix of the word before, where one was needed
        before = ""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            last += [None] * (len(word) - len(last))
            if len(word) > LONG_WORD:
                for end in range(1, len(word)):
                    last[end] = last[end] or self.last_token(word, end, "", last)
            token = self.last_token(word, len(word), self.suffix, last)
            ids, start = [self.ids[token]], len(word) - len(token) + len(self.suffix)
            while start:
                token = last[start]
                ids.append(self.ids[token])
                start -= len(token)
            found[word] = b"".join(reversed(ids))
            before = word
        return found

    def last_token(self, word: str, end: int, suffix: str, last: list[str | None]) -> str:
        """The token that ends the prefix ``word[:end]``."""
        for tail in range(max(0, end - 3), end):
            for size in self.lengths.get(word[tail:end] + suffix, ()):
                start = end - size
                if start < 0:
                    continue
                token = word[start:end] + suffix
                if token not in self.whole:
                    continue
                if not start:
                    return token
                left = last[start]
                if left is None:
                    left = last[start] = self.last_token(word, start, "", last)
                pair = left, token
                apart = self.apart.get(pair)
                if apart is None:
                    apart = self.apart[pair] = self.stays_apart(*pair)
                if apart:
                    return token
        raise ValueError(f"the vocabulary has no token for {word[end - 1:end]!r}")

    def words_of(self, text: str) -> list[str]:
        """Words of a piece of text without special tokens, normalised and in byte letters."""
        if text.isascii():
            text = text.lower()
            return [text] if text.isalpha() else self.word.findall(text) if text.isprintable() else [
                w.translate(self.letters) for w in self.word.findall(text)]
        text = unicodedata.normalize("NFC", text)
        text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        return [w.encode().decode("latin-1").translate(self.letters) for w in self.word.findall(text)]

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks, each a run without ASCII white space."""
        pieces: dict[str, list[str]] = {}
        known: dict[str, bytes] = {}
        for text in chunks:
            if self.split_special and self.split_special.search(text):
                pieces[text] = [w for part in self.split_special.split(text)
                                for w in ([part] if part in self.special else self.words_of(part))]
                known |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
            else:
                pieces[text] = self.words_of(text)
        known |= self.encode_words({w for p in pieces.values() for w in p} - known.keys())
        for chunk, words in pieces.items():
            self.seen[chunk] = known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words])
        gc.freeze()  # the table lives as long as the process: the collector need not visit it

    def ids_of(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, as 32-bit integers.

        Chunks are remembered until ``CACHED_CHUNKS`` others have come since they were last met.
        """
        if len(self.seen) > CACHED_CHUNKS:
            self.seen, self.seen_before = {}, self.seen
        if len(self.apart) > CACHED_PAIRS:
            self.apart.clear()
        unknown = []
        for chunk in chunks:
            if chunk not in self.seen:
                ids = self.seen_before.get(chunk)
                if ids is None:
                    unknown.append(chunk)
                else:
                    self.seen[chunk] = ids
        self.learn(unknown)
        return [self.seen[c] for c in chunks]

    def digest(self, documents: pa.StringArray) -> Iterator[tuple[int, str, str, np.ndarray]]:
        """Number of ids, SHA-256 of the decimal ids, SHA-256 of the decoded text and the ids of each document."""
        chunks = pc.ascii_split_whitespace(documents)
        (data, starts), = replace_pieces(chunks, self.ids_of)
        ids = np.frombuffer(data, np.int32)
        at = starts[chunks.offsets.to_numpy()] // 4
        sides = [(memoryview(data), starts[at].tolist()) for data, starts in joined(ids, self.decimals, self.tokens)]
        for i in range(len(documents)):
            numbers, text = (hashlib.sha256(data[starts[i]:max(starts[i], starts[i + 1] - 1)]).hexdigest()
                             for data, starts in sides)
            yield int(at[i + 1] - at[i]), numbers, text, ids[at[i]:at[i + 1]]


def joined(ids: np.ndarray, *names: pa.BinaryArray) -> Iterator[tuple[pa.Buffer, np.ndarray]]:
    """For each of ``names``: the names of all ids one after the other, and where each starts (and the last one ends)."""
    for values in names:
        taken = values.take(pa.array(ids))
        yield (taken.buffers()[2] or pa.py_buffer(b""),
               np.frombuffer(taken.buffers()[1], np.int32)[:len(taken) + 1] if len(taken) else np.zeros(1, np.int32))


_ENCODERS: dict[str, WordEncoder] = {}  # a worker process serves many tasks


def encode_documents(documents: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",),
                     with_ids: bool = False) -> DataFrame:
    """Ids and decoded text of every document, as counts and digests, and the ids themselves if ``with_ids``.

    Returns the ``keep`` columns, n_tokens long, ids_sha256 string (decimal ids joined by a space)
    and decoded_sha256 string (tokens joined by a space), then ids array<int> if asked for. A null, empty or blank text has no ids;
    special tokens written in a text count as such; repeated rows each give a row. ``vocabulary``
    is the path of the file on the machine that plans the job; its content travels with the tasks.
    """
    ship_package(documents.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        content = f.read()
    shared = documents.sparkSession.sparkContext.broadcast(content)
    chosen = documents.select(*keep, F.coalesce("text", F.lit("")).alias("__text"))
    schema = chosen.drop("__text").schema.simpleString()[7:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = str(hash(shared.value))
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(shared.value))
        for batch in bounded(batches, "__text", limit=1 << 20):
            n, digests, decoded, ids = zip(*encoder.digest(batch.column("__text")))
            columns = {c: batch.column(c) for c in keep} | {
                "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(digests), "decoded_sha256": pa.array(decoded)}
            if with_ids:
                ends = pa.array(np.cumsum([0, *n]), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return chosen.mapInArrow(run, schema + ", n_tokens: bigint, ids_sha256: string, decoded_sha256: string"
                             + ", ids: array<int>" * with_ids)
