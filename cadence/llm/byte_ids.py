"""Byte-level BPE ids of whole documents, with each distinct piece of text encoded once.

No token of a byte-level vocabulary reaches over a space that a word follows, so a text is cut
before such spaces; the tokenizers library encodes each distinct piece, and a document's ids are
the ids of its pieces one after the other.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cadence.llm.batches import replace_pieces

CACHED_PIECES = 1_200_000
SPACE_LETTER = "\u0120"  # how byte-level vocabularies write a space
OTHER_SPACE = r" [ \t\n\r\v\f]| $"  # a space that no word follows


class PieceIds:
    """Encodes documents with a vocabulary file of the tokenizers library, given as its JSON text."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.code = "H" if self.size <= 1 << 16 else "I"
        self.width = array(self.code).itemsize
        leads = {i for t, i in self.tokenizer.get_vocab().items() if t[0] == SPACE_LETTER}
        self.leads = np.isin(np.arange(self.size), list(leads))
        self.seen: dict[str, bytes] = {}

    def fresh(self, pieces: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in encoded]

    def values(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a space before it."""
        if len(self.seen) + len(pieces) > CACHED_PIECES:
            self.seen.clear()
        missing = [p for p in pieces if p not in self.seen]
        if missing:  # in one text: only a token at the start of a piece begins with a space
            ids = np.array(self.tokenizer.encode(" " + " ".join(missing), add_special_tokens=False).ids, self.code)
            raw, starts = ids.tobytes(), (np.flatnonzero(self.leads[ids]) * self.width).tolist()
            self.seen.update(zip(missing, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)])), strict=True))
        return [self.seen[p] for p in pieces]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text without nulls, ``width`` bytes each in the machine's order.

        A text with a space that no word follows is given to the tokenizer whole.
        """
        whole = pc.match_substring_regex(texts, OTHER_SPACE)
        pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        [(ids, starts)] = replace_pieces(pieces, self.values)
        raw, at = memoryview(ids), pieces.offsets.to_numpy()
        firsts = self.fresh(pc.if_else(whole, texts, pc.list_element(pieces, 0)).to_pylist())
        return [first + raw[a:b] for first, a, b in zip(firsts, starts[at[:-1] + 1], starts[at[1:]])]


_ENCODERS: dict[str, PieceIds] = {}  # a worker process serves many tasks


def piece_ids(vocabulary: str) -> PieceIds:
    """This process's encoder for a vocabulary."""
    return _ENCODERS.get(vocabulary) or _ENCODERS.setdefault(vocabulary, PieceIds(vocabulary))
