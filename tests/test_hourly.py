"""Hourly tables: the live traffic table over several batches, and the noise of each hour."""

from datetime import datetime, timedelta

from cadence.operators import ordered as O
from cadence.sources.messages import MESSAGE_SCHEMA, read_message_log, stream_message_log
from cadence.sources.tables import load_table
from cadence.streaming import hourly as H
from cadence.streaming.ingest import traffic_rows

DRAIN = {"availableNow": True}


def rounded(df):
    return sorted(((r[0], r[1], r[2], r[3] and round(r[3], 6), r[4], r[5] and round(r[5], 6)) for r in df.collect()), key=str)


def test_late_and_repeated_messages_correct_reported_hours(spark, tmp_path):
    """The payloads are made up for the test."""
    def message(offset, kind, value, ts):
        return (b"d", f'{{"type": "{kind}", "value": {value}, "ts": "{ts}"}}'.encode(), "traffic-sensors", 0, offset,
                datetime(2025, 11, 1, 12), 0)
    nine, ten = "2025-11-01T09:59:59.9", "2025-11-01T10:00:00"
    batches = [[message(0, "SOUND", 60, nine), message(1, "SOUND", 40, ten), message(2, "TEMP", 5, ten)],
               [message(0, "SOUND", 60, nine), message(3, "DISTANCE", 7, ten)],
               [message(4, "SOUND", 81, nine), message(3, "DISTANCE", 7, ten)]]
    want = [[("09", 1, 60.0, 0, None), ("10", 1, None, 0, None)],
            [("09", 1, 60.0, 0, None), ("10", 1, None, 1, 7.0)],
            [("09", 2, 70.5, 0, None), ("10", 1, None, 1, 7.0)]]
    changed = []
    for rows, table in zip(batches, want):  # the stream is stopped and started again for each batch
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        H.start_hourly_traffic(stream_message_log(spark, str(tmp_path / "log")), str(tmp_path / "checkpoint"), trigger=DRAIN,
                               changed=lambda new, _: changed.append(new.count())).awaitTermination()
        got = H.current_hourly_traffic(spark, str(tmp_path / "checkpoint")).orderBy("hour_start").collect()
        assert [(f"{r.hour_start:%H}", *r[2:]) for r in got] == table
    assert changed == [2, 1, 1]


def test_batches_in_any_order_give_the_same_table(spark, sf001, tmp_path):
    log = load_table(spark, sf001, "messages")
    log.repartition(3).write.parquet(str(tmp_path / "log"))
    stream = stream_message_log(spark, str(tmp_path / "log"), max_files_per_trigger=1)
    H.start_hourly_traffic(stream, str(tmp_path / "checkpoint"), trigger=DRAIN).awaitTermination()
    at_once = H.hourly_table(H.hourly_sums(traffic_rows(read_message_log(spark, str(tmp_path / "log")))))
    assert rounded(H.current_hourly_traffic(spark, str(tmp_path / "checkpoint"))) == rounded(at_once)


def test_runs_are_cut_at_full_hours(spark):
    start = datetime(2025, 11, 1, 9, 59)
    rows = [(1, start, 1001), (2, start + timedelta(minutes=2), 1023), (3, start + timedelta(minutes=122), 1001),
            (4, start + timedelta(minutes=123), None), (5, start + timedelta(minutes=124), 1000)]
    levels = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, volume int")
    got = O.hourly_noise(levels, ["timestamp", "id"]).orderBy("hour_start").collect()
    minute = 60_000_000
    assert [(r.hour_start.hour, r.samples, r.avg_volume, r.breaches, r.breach_us, r.ceiling) for r in got] == [
        (9, 1, 1001.0, 1, minute, 0), (10, 1, 1023.0, 0, 60 * minute, 1), (11, 0, None, 0, 60 * minute, 0),
        (12, 3, 1000.5, 0, minute, 0)]
    assert [round(r.breach_percent, 3) for r in got] == [1.667, 100.0, 100.0, 1.667]
