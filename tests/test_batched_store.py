"""The store that is merged while a stream adds to it: no row is lost, doubled or hidden at any time."""

import time
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cadence.plans import transport as P
from cadence.sources.messages import MESSAGE_SCHEMA, stream_message_log
from cadence.sources.tables import SCHEMAS
from cadence.streaming import batched_store as BS
from cadence.streaming.ingest import traffic_rows

SCHEMA = SCHEMAS["readings"]


def test_compacted_store_equals_plain_ingest(spark, sf001, odd, tmp_path):
    for i, folder in enumerate((sf001, odd)):
        want = sorted(map(tuple, P.traffic_ingest(spark, folder).collect()))
        for _ in range(2):  # started again, the job has nothing to add
            got = P.readings_compaction(spark, folder, work_dir=str(tmp_path / str(i)))
            assert sorted(map(tuple, got.collect())) == want
            assert len(BS.pieces(spark, str(tmp_path / str(i) / "store"))) == 1 and len(got.inputFiles()) == 1


def test_stops_and_readers_at_every_point(spark, tmp_path, monkeypatch):
    """The payloads are made up for the test."""
    store, log, real = str(tmp_path / "store"), str(tmp_path / "log"), BS._add

    def stopped_before(rows, *args):
        rows.write.parquet(f"{store}/_left-over-{len(list(tmp_path.glob('store/*')))}")
        raise RuntimeError("stopped on the way")

    def stopped_after(*args):
        real(*args)
        raise RuntimeError("stopped on the way")

    def values(rows):
        return sorted(r.value for r in rows.collect())

    def drain():
        while spark.streams.active:  # a query that has failed takes a moment to end
            time.sleep(0.05)
        BS.start_batches(traffic_rows(stream_message_log(spark, log)), store, str(tmp_path / "checkpoint"),
                         {"availableNow": True}).awaitTermination()

    assert values(BS.read_store(spark, store, SCHEMA)) == []
    readers = []
    for n in range(4):
        payload = f'{{"type": "SOUND", "value": {n}}}'.encode()
        spark.createDataFrame([(b"d", payload, "traffic-sensors", 0, n, datetime(2025, 11, 1), 0)], MESSAGE_SCHEMA) \
            .write.mode("append").parquet(log)
        for step in (drain, lambda: BS.compact(spark, store, SCHEMA)):
            for add in (stopped_before, stopped_after):
                if step is not drain and len(BS.pieces(spark, store)) < 2:
                    continue
                monkeypatch.setattr(BS, "_add", add)
                with pytest.raises(Exception, match="stopped on the way"):
                    step()
            monkeypatch.setattr(BS, "_add", real)
            step()
            readers.append((n, BS.read_store(spark, store, SCHEMA)))
            for upto, reader in readers:
                assert values(reader) == list(range(upto + 1))
        assert len(BS.pieces(spark, store)) == 1
    assert len(BS.superseded(spark, store)) == 6  # four batches, and the merged pieces of two and of three
    assert BS.compact(spark, store, SCHEMA) == 0


@given(st.lists(st.integers(0, 25), max_size=30))
def test_merging_bounds_the_number_of_pieces(sizes):
    groups = BS.merge_groups(sizes, 10)
    merged, at = [], 0
    for a, b in groups:
        assert at <= a and b - a > 1 and all(size < 10 for size in sizes[a:b])
        merged += [*sizes[at:a], sum(sizes[a:b])]
        at = b
    merged += sizes[at:]
    assert sum(merged) == sum(sizes) and len(merged) <= 2 * (sum(sizes) / 10) + 1
    assert BS.merge_groups(merged, 10) == []
