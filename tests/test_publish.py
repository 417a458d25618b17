"""The chain from device lines to the store: stopping either side loses and repeats nothing."""

import collections

import duckdb
import pytest

import brute
from cadence.operators import decode as D
from cadence.plans import transport as P
from cadence.sources.messages import as_messages, read_message_log, stream_message_log
from cadence.sources.tables import SCHEMAS
from cadence.streaming import ingest as I
from cadence.streaming import publish as PB

DRAIN = {"availableNow": True}


def check_log(messages):
    """Offsets are dense in every partition and rise with line_no within a device."""
    offsets, devices = collections.defaultdict(list), collections.defaultdict(list)
    for r in messages:
        offsets[r.partition].append(r.kafka_offset)
        devices[r.device_id].append((r.kafka_offset, r.value, r.partition))
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert all(len({p for _, _, p in rows}) == 1 for rows in devices.values())
    return {d: [v for _, v, _ in sorted(rows)] for d, rows in devices.items()}


def test_every_accepted_line_is_stored_once(spark, sf001, tmp_path):
    lines = duckdb.sql(f"select device_id, line_no, read_at, raw from '{sf001}/serial_lines.parquet' order by 1, 2").fetchall()
    want = [(d, *parsed, at.replace(microsecond=0)) for d, _, at, raw in lines if (parsed := brute.parse_line(raw))]
    for _ in range(2):  # started again, the chain has nothing to add
        rows = P.traffic_lines_to_store(spark, sf001, str(tmp_path)).collect()
        assert sorted((r.device_id, r.sensor_type, int(r.value), r.event_ts) for r in rows) == sorted(want)
        ordered = check_log(rows)
        assert all(values == [v for d, _, v, _ in want if d == device] for device, values in ordered.items())


def test_both_sides_resume_after_a_stop(spark, tmp_path, monkeypatch):
    """The lines are made up for the test."""
    from datetime import datetime
    source, log = str(tmp_path / "lines"), str(tmp_path / "topic")

    def publish():
        lines = spark.readStream.schema(SCHEMAS["serial_lines"]).parquet(source)
        PB.start_line_publish(lines, log, str(tmp_path / "publisher"), 2, DRAIN).awaitTermination()

    def stored():
        I.start_traffic_ingest(stream_message_log(spark, PB.published(log)), str(tmp_path / "store"), str(tmp_path / "consumer"),
                               trigger=DRAIN).awaitTermination()
        return spark.read.parquet(str(tmp_path / "store")).collect()

    real = PB.publish_batch
    for part in range(3):
        rows = [(f"d{i % 3}", part * 30 + i, datetime(2025, 11, 1), f"SOUND,{part * 30 + i}\r\n".encode()) for i in range(30)]
        spark.createDataFrame(rows, SCHEMAS["serial_lines"]).coalesce(1).write.mode("append").parquet(source)

        def stopped_after_publishing(*args):
            real(*args)
            raise RuntimeError("stopped before the batch was noted as done")

        monkeypatch.setattr(PB, "publish_batch", stopped_after_publishing)
        with pytest.raises(Exception, match="stopped before"):
            publish()
        if part == 1:
            stored()  # the consumer may come in between
        monkeypatch.setattr(PB, "publish_batch", real)
        publish()
        ordered = check_log(stored())
        assert ordered == {f"d{k}": [v for v in range(part * 30 + 30) if v % 3 == k] for k in range(3)}
    more = as_messages(D.json_readings(spark.createDataFrame(rows, SCHEMAS["serial_lines"])), D.TRAFFIC_TOPIC, "device_id",
                       "payload", keep=("line_no",))
    PB.publish_batch(more, log, "another-publisher", "line_no", 2)
    messages = read_message_log(spark, PB.published(log))
    assert messages.count() == messages.select("partition", "offset").distinct().count() == 120
