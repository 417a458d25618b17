"""Decoders: the documented payload cases and agreement with brute-force Python over sf0.01."""

import collections
from datetime import datetime, timezone

import duckdb
import pytest

import brute
from cadence.operators import decode as D
from cadence.plans import transport as P

MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
ARRIVAL = datetime(2025, 11, 3, 9, 0, 0, 250000)


def messages(spark, payloads, topic="traffic-sensors"):
    rows = [(b"dev", p if isinstance(p, bytes) else p.encode(), topic, 0, i, ARRIVAL, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES)


def test_level_decoders(spark):
    m = messages(spark, ["512", "12.7", "-3.9", "1e3", "NaN", "abc", "", "1,2", " 87 \r", b"\xff1"], "sound-level")
    assert [r.volume for r in D.decode_volume_lenient(m).orderBy("offset").collect()] == [512, 12, -3, 1000, 87]
    assert [r.volume for r in D.decode_volume_strict(m).orderBy("offset").collect()] == [512, 87]


def test_sensor_lines(spark):
    raw = [b"SOUND,67\r\n", b"DISTANCE, 7", b"TEMP,-3", b"sound,5", b"DISTANCE,ERROR", b"SOUND,6.5", b"SOUND,1,2",
           b"   ", b"Arduino ready", b"512", b"SOU\xffND,9", b"SOUND,99999999999"]
    lines = spark.createDataFrame([("d", i, datetime(2025, 11, 3), r) for i, r in enumerate(raw)],
                                  "device_id string, line_no long, read_at timestamp_ntz, raw binary")
    got = [(r.sensor_type, r.value) for r in D.parse_sensor_lines(lines).orderBy("line_no").collect()]
    assert got == [("SOUND", 67), ("DISTANCE", 7), ("TEMP", -3), ("sound", 5), ("SOUND", 9)]


def test_json_decoders(spark):
    payloads = ['{"type":"SOUND","value":68}', '{"type":"sound","value":68}', '{"sensor":"DISTANCE","value":7}',
                '{"type":"SOUND"}', '{"type":"SOUND","value":null}', '{"sound_level":55,"distance":12}', '{bad',
                '{"type":"", "sensor":"SOUND", "value":"7"}', '{"type":"TEMP","value":1}']
    m = messages(spark, payloads)
    aliased = [(r.offset, r.sensor_type, r.value) for r in D.decode_json_aliased(m).orderBy("offset").collect()]
    assert aliased == [(0, "SOUND", 68.0), (2, "DISTANCE", 7.0)]
    wide = [(r.offset, r.sensor_type, r.sound_level, r.distance) for r in D.decode_json_wide(m).orderBy("offset").collect()]
    assert wide == [(0, "SOUND", 68.0, None), (1, "SOUND", 68.0, None), (2, "", None, None), (3, "SOUND", 0.0, None),
                    (5, "", 55.0, 12.0), (7, "", None, None), (8, "TEMP", None, None)]


@pytest.mark.parametrize("ts,wall,zoned", [
    ("2025-11-03T10:00:00.900000", datetime(2025, 11, 3, 10), datetime(2025, 11, 3, 10, 0, 0, 900000)),
    ("2025-11-03T10:00:00Z", datetime(2025, 11, 3, 10), datetime(2025, 11, 3, 10)),
    ("2025-11-03T10:00:00+02:00", datetime(2025, 11, 3, 10), datetime(2025, 11, 3, 9)),
    ("2025-11-03T10:00:00-05:00", datetime(2025, 11, 3, 10), datetime(2025, 11, 3, 16)),
    ("2025-11-03T10:00:00+00:00+00:00", datetime(2025, 11, 3, 10), datetime(2025, 11, 3, 11)),
    ("junk", datetime(2025, 11, 3, 10, 0, 0), None),
    (None, datetime(2025, 11, 3, 10, 0, 0), datetime(2025, 11, 3, 10, 0, 0, 250000)),
])
def test_event_time_rules(spark, ts, wall, zoned):
    payload = '{"type":"SOUND","value":1' + ("" if ts is None else f',"ts":"{ts}"') + "}"
    m = messages(spark, [payload])
    got_wall = D.event_time_wallclock(m).collect()[0].event_ts
    assert got_wall == wall
    rows = D.event_time_zoned(m).collect()
    assert (rows[0].event_ts if rows else None) == zoned


def test_echo_distance(spark):
    echoes = spark.createDataFrame([("d", i, datetime(2025, 11, 3), v) for i, v in
                                    enumerate([0, 58, 59, 600, 30000, 240000, None, -100])],
                                   "device_id string, seq long, measured_at timestamp_ntz, duration_us long")
    got = [(r.distance_cm, r.is_error) for r in D.echo_to_distance(echoes).orderBy("seq").collect()]
    assert got == [(None, True), (None, True), (1, False), (10, False), (510, False), (None, True), (None, True),
                   (None, True)]


def test_line_payloads_are_json(spark):
    import json
    lines = spark.createDataFrame([("d", 1, datetime(2025, 11, 3, 8, 0, 1), b"SOUND,67\r\n"),
                                   ("d", 2, datetime(2025, 11, 3, 8, 0, 1, 500), b'DIS"T,4')],
                                  "device_id string, line_no long, read_at timestamp_ntz, raw binary")
    got = [json.loads(r.payload) for r in D.json_readings(lines).orderBy("line_no").collect()]
    assert got == [{"type": "SOUND", "value": 67, "ts": "2025-11-03T08:00:01"},
                   {"type": 'DIS"T', "value": 4, "ts": "2025-11-03T08:00:01.000500"}]


@pytest.fixture(scope="module")
def raw_messages(sf001):
    return duckdb.sql(f"select key, value, topic, partition, \"offset\", \"timestamp\" "
                      f"from '{sf001}/messages.parquet'").fetchall()


def _key(k):
    return None if k is None else bytes(k).decode("utf-8", errors="replace")


def test_aliased_and_wide_match_brute_force(spark, sf001, raw_messages):
    traffic = [m for m in raw_messages if m[2] == "traffic-sensors"]
    want_a, want_w = [], []
    for k, v, _, p, o, _ in traffic:
        obj = brute.json_obj(v)
        if obj is None:
            continue
        a, w = brute.aliased(obj), brute.wide(obj)
        if a:
            want_a.append((p, o, _key(k), a[0], a[1], a[2]))
        if w:
            want_w.append((p, o, _key(k), w[0], w[1], w[2]))
    got_a = [(r.partition, r.offset, r.device_id, r.sensor_type, r.value, r.ts) for r in P.decode_json_aliased(spark, sf001).collect()]
    got_w = [(r.partition, r.offset, r.device_id, r.sensor_type, r.sound_level, r.distance)
             for r in P.decode_json_wide(spark, sf001).collect()]
    assert collections.Counter(got_a) == collections.Counter(want_a)
    assert collections.Counter(got_w) == collections.Counter(want_w)


def test_event_times_match_brute_force(spark, sf001, raw_messages):
    tz = "Europe/Copenhagen"
    want_wall, want_zoned = [], []
    for _, v, topic, p, o, ts in raw_messages:
        obj = brute.json_obj(v) if topic == "traffic-sensors" else None
        if obj is None:
            continue
        fallback = brute.local(ts, tz)
        want_wall.append((p, o, brute.wallclock(obj, fallback)))
        z = brute.zoned(obj, fallback, tz)
        if z is not None:
            want_zoned.append((p, o, z))
    got_wall = [tuple(r) for r in P.event_time_wallclock(spark, sf001).collect()]
    got_zoned = [tuple(r) for r in P.event_time_zoned(spark, sf001).collect()]
    assert collections.Counter(got_wall) == collections.Counter(want_wall)
    assert collections.Counter(got_zoned) == collections.Counter(want_zoned)


def test_lines_match_brute_force(spark, sf001):
    lines = duckdb.sql(f"select device_id, line_no, raw from '{sf001}/serial_lines.parquet'").fetchall()
    want = []
    for d, n, raw in lines:
        r = brute.parse_line(raw)
        if r:
            want.append((d, n, r[0], r[1]))
    got = [tuple(r) for r in P.parse_sensor_lines(spark, sf001).collect()]
    assert collections.Counter(got) == collections.Counter(want)


@pytest.mark.parametrize("name", ["decode_volume_lenient", "decode_volume_strict", "echo_to_distance",
                                  "subscribe_messages", "readings_upsert", "readings_store_by_date"])
def test_matches_sql(spark, sf001, duck001, name):
    import oracle
    oracle.compare(getattr(P, name)(spark, sf001), duck001, getattr(P, name.upper() + "_SQL"))


def _distinct(rows):
    seen = {}
    for m in rows:
        seen.setdefault((m[2], m[3], m[4]), m)
    return list(seen.values())


def test_traffic_ingest_matches_brute_force(spark, sf001, raw_messages, tmp_path):
    tz = "Europe/Copenhagen"
    want = []
    for k, v, topic, p, o, ts in _distinct(raw_messages):
        obj = brute.json_obj(v) if topic == "traffic-sensors" else None
        if obj is None or not isinstance(obj.get("type"), str):
            continue
        value = brute.numeric(obj.get("value"))
        if value is None:
            continue
        received = brute.local(ts, tz).replace(microsecond=0)
        want.append((obj["type"], value, brute.wallclock(obj, received), _key(k) or "unknown", topic, p, o, received))
    got = [tuple(r) for r in P.traffic_ingest(spark, sf001, work_dir=str(tmp_path / "t")).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_volume_ingest_matches_brute_force(spark, sf001, raw_messages, tmp_path):
    want = []
    for _, v, topic, p, o, ts in _distinct(raw_messages):
        if topic != "sound-level":
            continue
        s = brute.utf8(v)
        x = brute.numeric(s) if s is not None else None
        if x is None or not (-2 ** 31 <= int(x) < 2 ** 31):
            continue
        want.append((topic, p, o, ts.astimezone(timezone.utc).replace(tzinfo=None), int(x)))
    got = [tuple(r) for r in P.volume_ingest(spark, sf001, work_dir=str(tmp_path / "v")).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_traffic_line_publish_matches_brute_force(spark, sf001, tmp_path):
    import json
    lines = duckdb.sql(f"select device_id, line_no, read_at, raw from '{sf001}/serial_lines.parquet'").fetchall()
    want = []
    for d, n, read_at, raw in lines:
        r = brute.parse_line(raw)
        if r:
            want.append((d, n, r[0], r[1], read_at.isoformat()))
    rows = P.traffic_line_publish(spark, sf001, log_path=str(tmp_path / "topic")).collect()
    got = [(r.device_id, r.line_no, r.sensor_type, r.value, r.ts) for r in rows]
    assert collections.Counter(got) == collections.Counter(want)
    for r in rows:
        assert json.loads(r.payload) == {"type": r.sensor_type, "value": r.value, "ts": r.ts}
    log = spark.read.parquet(str(tmp_path / "topic"))
    assert log.count() == len(rows) and set(log.select("topic").distinct().toPandas()["topic"]) == {"traffic-sensors"}


def test_only_a_single_json_object_is_decoded(spark):
    """Payloads made up for the test: the first is right, the others are not one JSON object."""
    from datetime import datetime
    from cadence.sources.messages import MESSAGE_SCHEMA
    good = '{"type": "SOUND", "value": 1, "ts": "2025-11-01T10:00:00"}'
    payloads = [good, good.replace('"', "'"), good + " x", good + good, good + "}", good + "," + good, "[" + good + "]", "1",
                good + "]", good + "],[" + good, '"{"', good.replace("1", "NaN", 1), good[:-1] + ",}"]
    messages = spark.createDataFrame([(b"d", p.encode(), "traffic-sensors", 0, i, datetime(2025, 11, 1), 0)
                                      for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
    for decode in (D.decode_json_aliased, D.decode_json_wide, D.event_time_wallclock, D.event_time_zoned):
        assert [r.offset for r in decode(messages).collect()] == [0]
    assert [r.kafka_offset for r in D.traffic_store_rows(messages).collect()] == [0]


def test_last_value_of_a_repeated_name_counts(spark):
    """Payloads made up for the test."""
    from datetime import datetime
    from cadence.sources.messages import MESSAGE_SCHEMA
    payloads = ['{"type": "SOUND", "value": 1, "value": 2, "ts": "2025-11-01T10:00:00"}',
                ' {"type": "SOUND", "value": 2, "ts": "2025-11-01T10:00:00", "more": {"a": 1, "a": [2]}}\n',
                '{"value": 2, "type": "TEMP", "ts": "2025-11-01T10:00:00", "type": "SOUND"}']
    messages = spark.createDataFrame([(b"d", p.encode(), "traffic-sensors", 0, i, datetime(2025, 11, 2), 0)
                                      for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
    assert [(r.sensor_type, r.value) for r in D.decode_json_aliased(messages).collect()] == [("SOUND", 2.0)] * 3
    assert [(r.sensor_type, r.sound_level) for r in D.decode_json_wide(messages).collect()] == [("SOUND", 2.0)] * 3
    assert [(r.sensor_type, r.value) for r in D.traffic_store_rows(messages).collect()] == [("SOUND", 2.0)] * 3
    for decode in (D.event_time_wallclock, D.event_time_zoned):
        assert [r.event_ts for r in decode(messages).collect()] == [datetime(2025, 11, 1, 10)] * 3


def test_time_with_a_line_break_is_unreadable(spark):
    """The payload is made up for the test."""
    from datetime import datetime
    from cadence.sources.messages import MESSAGE_SCHEMA
    payload = b'{"ts": "2025-11-01T10:00:00\\n"}'
    messages = spark.createDataFrame([(b"d", payload, "traffic-sensors", 0, 0, datetime(2025, 11, 2), 0)], MESSAGE_SCHEMA)
    assert D.event_time_zoned(messages).count() == 0
    assert [r.event_ts for r in D.event_time_wallclock(messages).collect()] == [datetime(2025, 11, 2, 1)]


def test_huge_echo_time_is_an_error_reading(spark):
    echoes = spark.createDataFrame([("d", 1, 9 * 10**17), ("d", 2, 1000)], "device_id string, seq long, duration_us long")
    got = {r.seq: (r.distance_cm, r.is_error) for r in D.echo_to_distance(echoes).collect()}
    assert got == {1: (None, True), 2: (17, False)}


def test_valid_replacement_character_stays(spark):
    raw = "A\uFFFDB".encode() + b"\xff,5"
    lines = spark.createDataFrame([("d", 1, raw)], "device_id string, line_no long, raw binary")
    assert [r.sensor_type for r in D.parse_sensor_lines(lines).collect()] == ["A\uFFFDB"]
