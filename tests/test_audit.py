"""The ingest audit against a replay of the log, and for messages with gaps and copies."""

import collections

import duckdb

import brute
from cadence.operators import audit as A
from cadence.operators import decode as D
from cadence.plans import transport as P
from cadence.sources.messages import MESSAGE_SCHEMA


def level_number(value):
    """A level message's number, or None where it has none that fits 32 bits."""
    text = brute.utf8(value)
    number = brute.numeric(text) if text is not None else None
    return number if number is not None and -2**31 <= int(number) < 2**31 else None


def plain_audit(rows):
    """Counts per partition and the rejected messages, decoded one by one."""
    seen, counts = {}, collections.Counter()
    for key, value, topic, partition, offset, ts in rows:
        if topic in ("traffic-sensors", "sound-level"):
            counts[topic, partition] += 1
            seen[topic, partition, offset] = (key, value, topic, partition, offset, ts)
    rejected = {}
    for at, m in seen.items():
        obj = brute.json_obj(m[1]) if at[0] == "traffic-sensors" else None
        stored = (isinstance(obj.get("type"), str) and brute.numeric(obj.get("value")) is not None) if obj else \
            at[0] == "sound-level" and level_number(m[1]) is not None
        if not stored:
            rejected[at] = m
    out = []
    for (topic, partition), n in counts.items():
        offsets = [o for t, p, o in seen if (t, p) == (topic, partition)]
        bad = sum(at[:2] == (topic, partition) for at in rejected)
        out.append((topic, partition, min(offsets), max(offsets), len(offsets), n - len(offsets),
                    max(offsets) - min(offsets) + 1 - len(offsets), len(offsets) - bad, bad))
    return sorted(out), rejected


def test_audit_equals_a_replay(spark, sf001, odd, tmp_path):
    for i, folder in enumerate((sf001, odd)):
        rows = duckdb.sql(f"select key, value, topic, partition, \"offset\", \"timestamp\" from '{folder}/messages.parquet'").fetchall()
        want, rejected = plain_audit(rows)
        path = str(tmp_path / f"quarantine{i}")
        for _ in range(2):  # a second audit replaces the first one's table
            got = P.ingest_audit(spark, folder, path)
            assert sorted(map(tuple, got.collect())) == want
        kept = [(r.topic, r.partition, r.offset, r.key and bytes(r.key), bytes(r.value)) for r in spark.read.parquet(path).collect()]
        assert sorted(kept, key=str) == sorted(((*at, m[0], m[1]) for at, m in rejected.items()), key=str)


def test_gaps_and_copies(spark):
    """The payloads are made up for the test."""
    from datetime import datetime
    offsets = [0, 1, 1, 5, 32768, 32769, 70000, 70000, 70000]
    rows = [(None, b"7" if o != 5 else b"x", "sound-level", 2, o, datetime(2025, 11, 1), 0) for o in offsets]
    messages = spark.createDataFrame([*rows, (None, b"7", "other", 2, 9, datetime(2025, 11, 1), 0)], MESSAGE_SCHEMA)
    got = A.partition_audit(messages, D.rejected_messages(messages)).collect()
    assert [tuple(r) for r in got] == [("sound-level", 2, 0, 70000, 6, 3, 69995, 5, 1)]
    assert A.partition_audit(messages.limit(0), D.rejected_messages(messages.limit(0))).count() == 0
