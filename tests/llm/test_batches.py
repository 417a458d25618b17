"""Cutting Arrow batches to a bounded size."""

import pyarrow as pa

from cadence.llm import batches


def test_memory_is_given_back_after_the_last_slice(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    slices = batches.bounded(iter([pa.RecordBatch.from_pydict({"text": ["ab", "cd", None, "efghij"]})]), limit=4)
    assert [next(slices).num_rows for _ in range(2)] == [3, 1]
    assert not released
    assert list(slices) == []
    assert released
