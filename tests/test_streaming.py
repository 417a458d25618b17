"""Streams: live views equal a brute-force replay of the log; restarts resume without repeats."""

import collections
import os
from datetime import timezone

import duckdb
import numpy as np
import pytest

import brute
from cadence.plans import live as P
from cadence.plans import transport as T
from cadence.sources.messages import read_message_log, stream_message_log
from cadence.streaming import ingest as I
from cadence.streaming import live as L
from cadence.streaming.buffers import breach_stats

DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def log(sf001):
    """Distinct messages of the sf0.01 log in arrival order."""
    rows = duckdb.sql(f"select key, value, topic, partition, \"offset\", \"timestamp\" "
                      f"from '{sf001}/messages.parquet'").fetchall()
    seen = {}
    for m in rows:
        seen.setdefault((m[2], m[3], m[4]), m)
    return sorted(seen.values(), key=lambda m: (m[5], m[3], m[4]))


def _key(k):
    return None if k is None else bytes(k).decode("utf-8", errors="replace")


def test_last_n_and_count(spark, sf001, log, tmp_path):
    bufs, counts = collections.defaultdict(list), collections.Counter()
    for k, v, topic, _, _, ts in log:
        obj = brute.json_obj(v) if topic == "traffic-sensors" else None
        r = obj and brute.aliased(obj)
        if r:
            bufs[(_key(k), r[0])].append((ts, r[1]))
            counts[_key(k)] += 1
    want = []
    for (d, s), rows in bufs.items():
        last = rows[-60:][::-1]
        mean = round(sum(v for _, v in last) / len(last), 9)
        want += [(d, s, i + 1, ts.astimezone(timezone.utc).replace(tzinfo=None), v, last[0][1], mean)
                 for i, (ts, v) in enumerate(last)]
    got = [(r.device_id, r.sensor_type, r.recency, r.arrival_ts, r.value, r.latest, round(r.mean_last_n, 9))
           for r in P.stream_last_n(spark, sf001, work_dir=str(tmp_path / "last")).collect()]
    assert collections.Counter(got) == collections.Counter(want)
    got = dict(tuple(r) for r in P.stream_message_count(spark, sf001, work_dir=str(tmp_path / "count")).collect())
    assert got == dict(counts)


def test_forward_fill_points(spark, sf001, log, tmp_path):
    tz = "Europe/Copenhagen"
    state, points = {}, collections.defaultdict(list)
    for k, v, topic, _, _, ts in log:
        obj = brute.json_obj(v) if topic == "traffic-sensors" else None
        r = obj is not None and brute.wide(obj)
        if not r:
            continue
        event = brute.zoned(obj, brute.local(ts, tz), tz)
        if event is None:
            continue
        s0, d0 = state.get(_key(k), (0.0, 0.0))
        state[_key(k)] = (r[1] if r[1] is not None else s0, r[2] if r[2] is not None else d0)
        points[_key(k)].append((event, *state[_key(k)]))
    want = [(d, i + 1, *p) for d, rows in points.items() for i, p in enumerate(rows[-60:][::-1])]
    got = [tuple(r) for r in P.stream_forward_fill(spark, sf001, work_dir=str(tmp_path / "fill")).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_breach_summary_over_last_500(spark, sf001, log, tmp_path):
    levels = [(ts, brute.strict_int(brute.utf8(v))) for _, v, topic, _, _, ts in log if topic == "sound-level"]
    levels = [(ts, x) for ts, x in levels if x is not None][-500:]
    us = np.array([int(ts.timestamp() * 1_000_000) for ts, _ in levels])
    want = breach_stats(us, np.array([x for _, x in levels], dtype=float), 1000)
    got = tuple(P.stream_breach_summary(spark, sf001, work_dir=str(tmp_path / "breach")).collect()[0])
    assert got[:2] == want[:2] and got[2] == pytest.approx(want[2])


def test_breach_stats_cases():
    us = np.arange(10) * 1_000_000
    vol = np.array([900, 1001, 1010, 1023, 1000, 1005, 24, 1002, 1003, 500], dtype=float)
    b, d, p = breach_stats(us, vol, 1000)
    assert (b, d) == (3, 3_000_000) and p == pytest.approx(100 / 3)
    assert breach_stats(us[:0], vol[:0], 1000) == (0, 0, 0.0)


def test_ingest_restart_adds_nothing_twice(spark, sf001, tmp_path):
    """Feed the log in two parts to one checkpointed ingest; the store equals the whole decoded log."""
    messages = read_message_log(spark, os.path.join(sf001, "messages.parquet"))
    src = tmp_path / "log"
    first, second = messages.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(src / "part1"))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    for part in ("part1", "part2"):
        if part == "part2":
            second.write.parquet(str(src / "part2"))
        stream = stream_message_log(spark, str(src / "*"))
        q = I.start_volume_ingest(stream, store, ckpt, trigger=DRAIN)
        q.awaitTermination()
    got = spark.read.parquet(store)
    want = T.volume_ingest(spark, sf001, work_dir=str(tmp_path / "whole"))
    assert got.count() == want.count() == got.dropDuplicates(["topic", "partition", "offset"]).count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_fanout_sinks_agree(spark, sf001, tmp_path):
    rows = P.stream_fanout(spark, sf001, work_dir=str(tmp_path / "fan")).collect()
    assert rows and all(r.stored_rows >= 0 and r.live_messages >= 0 for r in rows)
    stored = sum(r.stored_rows for r in rows)
    assert stored == T.traffic_ingest(spark, sf001, work_dir=str(tmp_path / "ing")).count()


def test_report_refreshes_without_new_rows_and_moves_its_windows(spark, sf001, tmp_path):
    import time
    from datetime import datetime
    from cadence.sources.tables import load_table
    times = iter([datetime(2025, 11, 2), datetime(2025, 11, 3)])
    seen, last = [], datetime(2025, 11, 3)

    def clock():
        seen.append(next(times, last))
        return seen[-1]

    report = str(tmp_path / "report")
    query = I.start_report_refresh(spark, lambda: load_table(spark, sf001, "readings"), report, str(tmp_path / "ckpt"),
                                   hours=(24,), every="1 second", clock=clock)
    reports = {}
    deadline = time.time() + 120
    while len(reports) < 2 and time.time() < deadline:
        if query.exception():
            raise query.exception()
        if seen and any(p.name == "_SUCCESS" for p in (tmp_path / "report").glob("*/*")):
            rows = I.current_report(spark, report).collect()
            reports[rows[0].refreshed_at] = {(r.device_id, r.metric): r.value for r in rows}
        time.sleep(0.2)
    query.stop()
    assert set(reports) == {datetime(2025, 11, 2), last}
    assert reports[datetime(2025, 11, 2)] != reports[last]


def test_views_exact_across_micro_batches_and_restart(spark, sf001, tmp_path):
    """Messages split at random into six files, one per micro-batch, with a restart after three:
    every live view must equal the one computed from the whole log in a single batch."""
    messages = read_message_log(spark, os.path.join(sf001, "messages.parquet"))
    parts = messages.randomSplit([1.0] * 6, seed=11)
    src = tmp_path / "log"
    views = {"last": (L.start_last_n, L.current_last_n), "fill": (L.start_forward_fill, L.current_forward_fill),
             "count": (L.start_message_count, L.current_message_count),
             "breach": (L.start_breach_summary, L.current_breach_summary)}
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
        if i not in (2, 5):
            continue
        for name, (start, _) in views.items():
            stream = stream_message_log(spark, str(src / "*"), max_files_per_trigger=1)
            start(stream, str(tmp_path / name), trigger=DRAIN).awaitTermination()
    whole = {"last": P.stream_last_n, "fill": P.stream_forward_fill, "count": P.stream_message_count,
             "breach": P.stream_breach_summary}
    for name, (_, current) in views.items():
        got = sorted(map(tuple, current(spark, str(tmp_path / name)).collect()), key=repr)
        want = sorted(map(tuple, whole[name](spark, sf001, work_dir=str(tmp_path / f"{name}_whole")).collect()), key=repr)
        assert got == want, name


def test_bounded_dedup_with_watermark(spark, sf001, tmp_path):
    """With a redelivery bound the ingest still stores each message once."""
    stream = stream_message_log(spark, sf001, "messages.parquet")
    q = I.start_volume_ingest(stream, str(tmp_path / "store"), str(tmp_path / "ckpt"), trigger=DRAIN,
                              redelivery_delay="1 hour")
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "store"))
    want = T.volume_ingest(spark, sf001, work_dir=str(tmp_path / "exact"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_bounded_dedup_keeps_late_messages_over_several_batches(spark, tmp_path):
    from datetime import datetime
    from cadence.sources.messages import MESSAGE_SCHEMA
    def message(offset, hour):
        return None, b"100", "sound-level", 0, offset, datetime(2025, 11, 1, hour), 0
    batches = [[message(1, 12), message(1, 12), message(2, 13)], [message(3, 7), message(1, 12)], [message(4, 6), message(3, 7)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "log" / str(i)))
        stream = stream_message_log(spark, str(tmp_path / "log" / "*"), max_files_per_trigger=1)
        I.start_volume_ingest(stream, str(tmp_path / "store"), str(tmp_path / "ckpt"), trigger=DRAIN,
                              redelivery_delay="1 hour").awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(str(tmp_path / "store")).collect()) == [1, 2, 3, 4]


def test_published_lines_can_be_ingested(spark, tmp_path):
    from datetime import datetime
    at = datetime(2025, 11, 1, 10)
    lines = spark.createDataFrame([(f"d{i % 3}", i, at, f"SOUND,{i}\r\n".encode()) for i in range(30)],
                                  "device_id string, line_no long, read_at timestamp_ntz, raw binary")
    log = str(tmp_path / "traffic")
    T.publish_traffic_lines(lines, log)
    T.publish_traffic_lines(lines, log)
    messages = read_message_log(spark, log)
    assert messages.select("partition", "offset").distinct().count() == 60
    I.start_traffic_ingest(stream_message_log(spark, log), str(tmp_path / "store"), str(tmp_path / "ckpt"),
                           trigger=DRAIN).awaitTermination()
    stored = spark.read.parquet(str(tmp_path / "store")).collect()
    assert sorted(r.value for r in stored) == sorted(2 * [float(i) for i in range(30)])
    for device in ("d0", "d1", "d2"):  # offsets rise with the lines of a device
        values = [r.value for r in sorted(stored, key=lambda r: r.kafka_offset) if r.device_id == device]
        assert values == 2 * sorted(set(values))

    levels = lines.selectExpr("device_id", "line_no", "read_at", "cast(cast(line_no as string) as binary) raw")
    log = str(tmp_path / "level")
    assert sorted(r.payload for r in T.publish_level_lines(levels, log).collect()) == sorted(str(i) for i in range(30))
    I.start_volume_ingest(stream_message_log(spark, log), str(tmp_path / "levels"), str(tmp_path / "ckpt2"),
                          trigger=DRAIN).awaitTermination()
    assert sorted(r.volume for r in spark.read.parquet(str(tmp_path / "levels")).collect()) == list(range(30))
