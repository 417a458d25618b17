"""Arrow batches in tasks: cutting them to a bounded size and keeping the rows of a key together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8 << 20


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text",
            limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``limit`` bytes of ``column`` each, or a single row that is longer.

    After the last one, Arrow gives the memory that it no longer uses back to the system: a worker process
    lives on after its task, and would hold it beside all that later tasks need.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never part the rows of one key.

    The input must be sorted by ``key``; the largest group bounds the memory.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
        held, count = table.slice(cut).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def replace_pieces(pieces: pa.ListArray, *values_of: Callable[[list], list[bytes]]) -> list[tuple[pa.Buffer, np.ndarray]]:
    """Put a value in place of each piece of each text, asking for the value of a piece once.

    For each of ``values_of``: all values one after the other, and where those of each piece start
    (and the last one ends).
    """
    coded = pieces.values.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    out = []
    for function in values_of:
        values = pa.array(function(distinct), pa.binary()).take(coded.indices)
        starts = np.frombuffer(values.buffers()[1], np.int32)[:len(values) + 1] if len(values) else np.zeros(1, np.int32)
        out.append((values.buffers()[2] or pa.py_buffer(b""), starts))
    return out
