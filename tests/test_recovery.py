"""Readings of messages that the ingest rejects, read by their other spellings."""

from datetime import datetime

import duckdb

import brute
from cadence.operators import decode as D
from cadence.plans import transport as P
from cadence.sources.messages import MESSAGE_SCHEMA
from cadence.sources.tables import SCHEMAS
from cadence.streaming import batched_store as BS


def plain_recovery(obj):
    """(sensor_type, value) of a message's readings, one member after the other."""
    value = brute.numeric(obj.get("value"))
    if isinstance(obj.get("type"), str) and value is not None:
        return []
    if obj.get("sensor") in ("SOUND", "DISTANCE") and value is not None:
        return [(obj["sensor"], value)]
    found = []
    for sensor, names in (("SOUND", ("sound_level", "SOUND")), ("DISTANCE", ("distance", "DISTANCE"))):
        present = [obj[n] for n in names if n in obj]
        if present:
            found.append((sensor, brute.numeric(present[0])))
    return [] if any(v is None for _, v in found) else found


def test_recovery_equals_a_plain_reading(spark, sf001, odd):
    for folder in (sf001, odd):
        sent = duckdb.sql(f"select distinct partition, \"offset\", value from '{folder}/messages.parquet' "
                          "where topic = 'traffic-sensors'").fetchall()
        want = sorted((p, o, *r) for p, o, value in sent for r in plain_recovery(brute.json_obj(value) or {}))
        got = P.readings_recovery(spark, folder)
        assert sorted((r.partition, r.kafka_offset, r.sensor_type, r.value) for r in got.collect()) == want and want
        kept = D.traffic_store_rows(spark.read.parquet(f"{folder}/messages.parquet"))
        assert got.join(kept, ["topic", "partition", "kafka_offset"]).count() == 0


def test_recovered_readings_join_the_store_once(spark, tmp_path):
    """The payloads are made up for the test."""
    payloads = ['{"sensor": "SOUND", "value": "7"}', '{"sound_level": 60, "SOUND": null, "DISTANCE": 5}', '{"sound_level": null, "distance": 5}',
                '{"type": "SOUND", "value": 8}', '{"type": 3, "sensor": "sound", "value": 9}', '{"distance": 4, "type": "x"}', "[]"]
    folder, store = str(tmp_path / "tables"), str(tmp_path / "work" / "store")
    log = f"{folder}/messages.parquet"
    rows = [(None, p.encode(), "traffic-sensors", 0, n, datetime(2025, 11, 1), 0) for n, p in enumerate(payloads)]
    for known in (2, len(rows), len(rows)):
        spark.createDataFrame(rows[:known] + rows[:1], MESSAGE_SCHEMA).write.mode("overwrite").parquet(log)
        P.readings_recovery(spark, folder, str(tmp_path / "work"))
        got = sorted((r.kafka_offset, r.sensor_type, r.value) for r in BS.read_store(spark, store, SCHEMAS["readings"]).collect())
        assert got == [(0, "SOUND", 7.0), (1, "DISTANCE", 5.0), (1, "SOUND", 60.0), (5, "DISTANCE", 4.0)][:3 if known == 2 else 4]
    P.readings_compaction(spark, folder, batches=1, work_dir=str(tmp_path / "work"))
    assert BS.read_store(spark, store, SCHEMAS["readings"]).count() == 5
