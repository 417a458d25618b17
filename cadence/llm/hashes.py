"""Vectorised hashes over the texts of an Arrow batch: words, runs of words or bytes, and anchors.

An anchor is the run of ``k`` symbols with the smallest hash in some window of ``window`` symbols.
Equal windows choose the same anchor at the same place, so comparing the surroundings of equal
anchors finds every repeated window while only a small part of all places is compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C13  # odd, so that its powers have inverses modulo 2**64
SEGMENT = 1 << 19
PLACE = np.uint64((1 << 24) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_CODES = np.where(np.isin(np.arange(256), range(65, 91)), np.roll(BYTE_CODES, -32), BYTE_CODES)


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base & (2**64 - 1), np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The first ``size`` powers of the base, or of its inverse."""
    room = 1 << max(10, (size - 1).bit_length())
    return _powers(room, pow(BASE, -1, 2**64) if inverse else BASE)[:size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each text starts (and the last one ends)."""
    column = column.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, (offsets - offsets[0]).astype(np.int64)


def words(raw: np.ndarray, offsets: np.ndarray, codes: np.ndarray = BYTE_CODES,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: start and end bytes, hashes, and each text's first word.

    The last array has one entry more than there are texts.
    """
    inside = ~SPACES[raw]
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64), firsts
    spans = np.diff(np.r_[starts, len(raw)])
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    values = np.where(inside[starts[0]:], codes[raw[starts[0]:]], np.uint64(0))
    values *= powers(int(spans.max()))[place]
    return starts, ends, mix(np.add.reduceat(values, starts - starts[0])), firsts


def coded(symbols: np.ndarray) -> np.ndarray:
    """Symbols as 64-bit hashes: bytes get theirs here, words have them."""
    return BYTE_CODES[symbols] if symbols.dtype == np.uint8 else symbols


def runs(symbols: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` symbols from each place on; empty when there are fewer."""
    symbols = coded(symbols)
    total = np.r_[np.uint64(0), np.cumsum(symbols * powers(len(symbols) or 1)[:len(symbols)])]
    size = max(0, len(symbols) - k + 1)
    return mix((total[k:] - total[:-k])[:size] * powers(size or 1, True)[:size]) if size else np.empty(0, np.uint64)


def _segment(symbols: np.ndarray, firsts: np.ndarray, first: int, last: int, window: int,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of the windows that start at ``first`` or later and before ``last``."""
    reach = window - k
    low, high = max(0, first - reach), min(len(symbols), last + reach + window)
    part = coded(symbols[low:high])
    total = np.r_[np.uint64(0), np.cumsum(part * powers(len(part)))]
    back = powers(len(part) + 1, True)
    grams = mix((total[k:] - total[:-k]) * back[:len(part) - k + 1])
    best = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= reach + 1:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = reach + 1 - span
    best = np.minimum(best[:-rest], best[rest:]) if rest else best
    heads = np.arange(first, min(last, low + len(best)))
    heads = heads[firsts[np.searchsorted(firsts, heads, side="right")] - heads >= window] - low
    at = np.unique(best[heads] & PLACE).astype(np.int64)
    text = np.searchsorted(firsts, at + low, side="right")
    left = np.maximum(firsts[text - 1] - low, at - reach)
    right = np.minimum(firsts[text] - low, at + window)
    around = mix((total[right] - total[left]) * back[left] + (at - left).astype(np.uint64) * np.uint64(BASE)
                 + ((right - at) << 20).astype(np.uint64))
    return at + low, grams[at], around


def anchors(symbols: np.ndarray, firsts: np.ndarray, window: int, k: int,
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors of all windows that lie within a text, with two hashes of each.

    ``symbols`` are hashes of words, or bytes; ``firsts`` says where each text starts (and the last
    one ends). The first hash is that of the
    anchor, the second that of its surroundings: all windows that hold it, cut off at the text's
    ends. Works through the symbols in segments, so a very long text takes no more memory.
    """
    found = [_segment(symbols, firsts, a, min(a + SEGMENT, len(symbols)), window, k)
             for a in range(0, len(symbols), SEGMENT) if len(symbols) - a >= window]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    at, grams, around = map(np.concatenate, zip(*found))
    at, once = np.unique(at, return_index=True)
    return at, grams[once], around[once]
