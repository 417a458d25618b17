"""Sensor series analytics and ordered runs: worked cases, invariants and agreement with DuckDB."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cadence.operators import ordered as O
from cadence.operators import series as S
from cadence.plans import sensors as P

READINGS = "sensor_type string, value double, event_ts timestamp_ntz, device_id string, topic string, partition int, kafka_offset long, received_at timestamp_ntz"


def readings(spark, rows):
    """rows: (sensor_type, value, event_ts, device_id); arrival follows list order."""
    base = datetime(2025, 11, 1)
    full = [(t, v, ts, d, "traffic-sensors", 0, i, base + timedelta(seconds=i)) for i, (t, v, ts, d) in enumerate(rows)]
    return spark.createDataFrame(full, READINGS)


@pytest.fixture(scope="module")
def traffic(spark):
    t = lambda h, m, s: datetime(2025, 11, 1, h, m, s)
    sound = [(t(8, 0, 0), 40.0), (t(8, 0, 1), 50.0), (t(8, 0, 2), 70.0), (t(9, 0, 0), 84.0), (t(9, 0, 1), 85.0),
             (t(10, 0, 0), 60.0)]
    dist = [(t(8, 0, 0), 10.0), (t(8, 0, 1), 11.0), (t(8, 0, 2), 30.0), (t(9, 0, 0), 31.0), (t(9, 0, 1), 200.0)]
    rows = [("SOUND", v, ts, "d1") for ts, v in sound] + [("DISTANCE", v, ts, "d1") for ts, v in dist]
    rows += [("sound", 99.0, t(8, 0, 0), "d1"), ("TEMP", 5.0, t(8, 0, 0), "d1")]
    return readings(spark, rows)


def test_stats(traffic):
    got = {r.sensor_type: r for r in S.sensor_stats(traffic, 50).collect()}
    s, d = got["SOUND"], got["DISTANCE"]
    assert s.mean == pytest.approx(69.8)
    assert (s.median, s.min, s.max, s["count"]) == (70.0, 50.0, 85.0, 5)
    assert s.stddev == pytest.approx(15.172343, abs=1e-6)
    assert d.mean == pytest.approx(56.4)
    assert (d.median, d["count"]) == (30.0, 5)
    assert d.stddev == pytest.approx(80.896848, abs=1e-6)


def test_bands_profile_and_peaks(traffic):
    i = S.traffic_intensity(traffic, 50).collect()[0]
    assert [i.low, i.medium, i.high] == pytest.approx([40, 40, 20])
    p = S.proximity_shares(traffic).collect()[0]
    assert [p.very_close, p.close, p.far] == pytest.approx([20, 40, 40])
    prof = {r.hour: r.avg_sound for r in S.hourly_profile(traffic, 50).collect()}
    assert prof == {8: 60.0, 9: 84.5, 10: 60.0}
    pk = S.peak_quiet_hours(S.hourly_profile(traffic, 50)).collect()[0]
    assert (pk.peak_hour, pk.quietest_hour) == (9, 8)


def test_correlation_cases(spark, traffic):
    r = S.sensor_correlation(traffic).collect()[0]
    assert (r.n_pairs, r.correlation) == (5, None)
    t0 = datetime(2025, 11, 1)
    neg = [("SOUND", float(s), t0 + timedelta(seconds=k), "d") for k, s in enumerate(range(40, 51))]
    neg += [("DISTANCE", float(100 - s), t0 + timedelta(seconds=k), "d") for k, s in enumerate(range(40, 51))]
    assert S.sensor_correlation(readings(spark, neg)).collect()[0].correlation == pytest.approx(-1.0)
    flat = [(t, v if t == "SOUND" else 7.0, ts, d) for t, v, ts, d in neg]
    assert S.sensor_correlation(readings(spark, flat)).collect()[0].correlation == 0.0
    many = [("SOUND", 1.0, t0, "d"), ("SOUND", 2.0, t0, "d")] + [("DISTANCE", float(k), t0, "d") for k in range(3)]
    assert S.sensor_correlation(readings(spark, many)).collect()[0].n_pairs == 6


def test_correlation_equals_pairwise(spark, sf001):
    r = P._readings(spark, sf001)
    pairs = S.align_sensors(r).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"), F.corr("sound", "distance").alias("c"))
    want = {x.device_id: (x.n, x.c) for x in pairs.collect()}
    for x in S.sensor_correlation(r).collect():
        n, c = want[x.device_id]
        assert x.n_pairs == n
        if n >= 11 and c is not None and c == c:
            assert x.correlation == pytest.approx(c, abs=1e-9)


def levels(spark, values, start=datetime(2025, 10, 29)):
    return spark.createDataFrame([(i, start + timedelta(seconds=i), v) for i, v in enumerate(values)],
                                 "id long, timestamp timestamp_ntz, volume int")


@pytest.mark.parametrize("values,expected", [
    ([900, 1001, 1010, 1023, 1000, 1005, 24, 1002, 1003, 500], (3, 3_000_000, 100 / 3)),
    ([1002, 1003, 500, 24], (1, 1_000_000, 100 / 3)),
    ([1001], (1, 0, 0.0)),
    ([], (0, 0, 0.0)),
])
def test_breach_summary_cases(spark, values, expected):
    got = O.breach_summary(levels(spark, values), [], ["timestamp", "id"], F.col("volume") > 1000, "timestamp")
    row = got.collect()[0]
    assert (row.breaches, row.duration_us) == expected[:2]
    assert row.percent == pytest.approx(expected[2])


@pytest.mark.parametrize("chunks", [1, 3, 7, 16])
def test_runs_do_not_depend_on_chunking(spark, sf001, chunks):
    lv = P._levels(spark, sf001)
    runs = O.threshold_runs(lv, [], P.LEVEL_ORDER, F.col("volume") > 1000, "timestamp", num_chunks=chunks)
    base = O.threshold_runs(lv, [], P.LEVEL_ORDER, F.col("volume") > 1000, "timestamp", num_chunks=5)
    assert sorted(map(tuple, runs.collect())) == sorted(map(tuple, base.collect()))


def test_long_run_across_all_chunks(spark):
    values = [1001] * 200 + [5] + [1001] * 50
    runs = O.threshold_runs(levels(spark, values), [], ["timestamp", "id"], F.col("volume") > 1000, "timestamp",
                            num_chunks=9).orderBy("run_no").collect()
    assert [(r.run_no, r.samples, r.duration_us) for r in runs] == [(1, 200, 199_000_000), (2, 50, 49_000_000)]


def test_forward_fill_from_zero(spark):
    t0 = datetime(2025, 11, 1)
    rows = readings(spark, [("DISTANCE", 10.0, t0, "d"), ("SOUND", 40.0, t0, "d"), ("DISTANCE", 11.0, t0, "d"),
                            ("TEMP", 3.0, t0, "d"), ("SOUND", None, t0, "d")])
    kind = F.upper(F.col("sensor_type"))
    filled = O.forward_fill(rows.filter(F.col("value").isNotNull()), ["device_id"], list(S.ARRIVAL_ORDER),
                            {"sound": F.when(kind == "SOUND", F.col("value")),
                             "distance": F.when(kind == "DISTANCE", F.col("value"))}, num_chunks=3)
    got = [(r.arrival_no, r.sound, r.distance) for r in filled.orderBy("arrival_no").collect()]
    assert got == [(1, 0.0, 10.0), (2, 40.0, 10.0), (3, 40.0, 11.0), (4, 40.0, 11.0)]


def test_value_histogram_counts_sum_to_series(spark, sf001):
    r = P._readings(spark, sf001)
    hist = S.value_histogram(r).groupBy("device_id", "sensor_type").agg(F.sum("n").alias("n"))
    size = S.kept_series(r, 50, keep_null_distance=False).groupBy("device_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, size.collect()))


def test_approx_median_rank_within_one_percent(spark, sf001):
    r = P._readings(spark, sf001)
    values = S.kept_series(r, 50, keep_null_distance=False)
    exact = {(x.device_id, x.sensor_type): sorted(x.v) for x in
             values.groupBy("device_id", "sensor_type").agg(F.collect_list("value").alias("v")).collect()}
    for x in S.approx_median(r, 50).collect():
        vals = exact[(x.device_id, x.sensor_type)]
        n = len(vals)
        assert x["count"] == n
        lo = sum(v < x.median_approx for v in vals)
        hi = sum(v <= x.median_approx for v in vals)
        assert lo - 0.01 * n - 1 <= n / 2 <= hi + 0.01 * n + 1


def test_traffic_report_metrics(spark, traffic):
    rep = {r.metric: r.value for r in S.traffic_report(traffic, 50).collect()}
    assert rep["sound_count"] == 5 and rep["distance_max"] == 200.0
    assert rep["intensity_high"] == pytest.approx(20) and rep["peak_hour"] == 9
    assert "correlation" in rep and rep["correlation"] is None


NAMES = ["readings_scan", "ingest_row_count", "lookback", "noise_filter", "sensor_series", "readings_late_arrivals", "aligned_second_means",
         "last_n", "current_values", "sensor_stats", "device_daily_stats", "traffic_intensity", "proximity_shares",
         "hourly_profile", "peak_quiet_hours", "value_histogram", "align_sensors", "sensor_correlation",
         "forward_fill", "device_daily_breaches", "threshold_runs", "breach_summary", "level_noise_assessment", "time_range",
         "volume_history_breaches", "device_hourly_breaches", "echo_error_rate"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, duck001, name):
    import oracle
    oracle.compare(getattr(P, name)(spark, sf001), duck001, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["sensor_stats", "forward_fill", "device_daily_breaches", "breach_summary",
                                  "device_hourly_breaches", "echo_error_rate",
                                  "current_values", "sensor_correlation"])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    import oracle
    oracle.compare(getattr(P, name)(spark, odd), duck_odd, getattr(P, name.upper() + "_SQL"))


def test_traffic_report_equals_its_parts(spark, sf001):
    recent = S.recent_readings(P._readings(spark, sf001), P.NOW).withColumnRenamed("timestamp", "event_ts")
    want = {}
    for r in S.sensor_stats(recent, 50).collect():
        prefix = "sound" if r.sensor_type == "SOUND" else "distance"
        for m in ("mean", "median", "stddev", "min", "max", "count"):
            want[(r.device_id, f"{prefix}_{m}")] = None if r[m] is None else float(r[m])
    for r in S.traffic_intensity(recent, 50).collect():
        want.update({(r.device_id, "intensity_low"): r.low, (r.device_id, "intensity_medium"): r.medium,
                     (r.device_id, "intensity_high"): r.high})
    for r in S.proximity_shares(recent).collect():
        want.update({(r.device_id, "proximity_very_close"): r.very_close, (r.device_id, "proximity_close"): r.close,
                     (r.device_id, "proximity_far"): r.far})
    for r in S.peak_quiet_hours(S.hourly_profile(recent, 50)).collect():
        want.update({(r.device_id, "peak_hour"): float(r.peak_hour), (r.device_id, "quietest_hour"): float(r.quietest_hour)})
    for r in S.sensor_correlation(recent).collect():
        want[(r.device_id, "correlation")] = r.correlation
    got = {(r.device_id, r.metric): r.value for r in S.traffic_report(recent, 50).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v), k


def test_approx_hourly_quartiles_rank_within_one_percent(spark, sf001):
    r = P._readings(spark, sf001)
    values = S.noise_filter(r, "SOUND", 50).withColumn("hour", F.hour("event_ts"))
    exact = {(x.device_id, x.hour): sorted(x.v) for x in
             values.groupBy("device_id", "hour").agg(F.collect_list("value").alias("v")).collect()}
    for x in S.approx_hourly_quantiles(r, 50).collect():
        vals = exact[(x.device_id, x.hour)]
        n = len(vals)
        assert x.n == n
        for q, got in ((0.25, x.q25), (0.5, x.q50), (0.75, x.q75)):
            assert got in vals
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_hot_series_and_repeated_rows_spread_over_chunks(spark):
    from datetime import datetime
    one_key = spark.createDataFrame([("hot", datetime(2025, 11, 1), i) for i in range(2000)],
                                    "device_id string, ts timestamp_ntz, seq long")
    chunks = O.ordered_chunks(one_key, ["device_id"], ["ts", "seq"], num_chunks=4)
    sizes = [r["count"] for r in chunks.groupBy("__chunk").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2000 * 0.5
    copies = spark.createDataFrame([("hot", datetime(2025, 11, 1), 1)] * 2000, "device_id string, ts timestamp_ntz, seq long")
    sizes = [r["count"] for r in O.ordered_chunks(copies, ["device_id"], ["ts", "seq"], num_chunks=4)
             .groupBy("__chunk").count().collect()]
    assert len(sizes) == 4 and sum(sizes) == 2000


def _readings_of(spark, rows):
    from cadence.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["readings"])


def test_window_report_counts_every_reading_of_a_busy_device(spark):
    second = F.expr("timestamp_ntz'2025-11-02 23:30:00' - make_interval(0, 0, 0, id % 2, 0, 0, 0)")
    rows = spark.range(120_000).select(
        F.lit("SOUND").alias("sensor_type"), (F.col("id") % 7 + 60.0).alias("value"), second.alias("event_ts"),
        F.lit("busy").alias("device_id"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("kafka_offset"), second.alias("received_at"))
    got = {(r.hours, r.metric): r.value for r in S.window_reports(rows, "2025-11-03 00:00:00", (1, 24, 48)).collect()}
    assert [got[h, "sound_count"] for h in (1, 24, 48)] == [60_000, 60_000, 120_000]


def test_correlation_of_constant_series_is_zero(spark):
    from datetime import datetime, timedelta
    rows = []
    for i in range(12):
        at = datetime(2025, 11, 1) + timedelta(seconds=i)
        rows += [("SOUND", 0.1, at, "d", "t", 0, i, at), ("DISTANCE", 0.3, at, "d", "t", 0, 100 + i, at)]
    assert [r.correlation for r in S.sensor_correlation(_readings_of(spark, rows)).collect()] == [0.0]


def test_late_arrivals_need_more_than_the_threshold(spark):
    from datetime import datetime
    noon = datetime(2025, 11, 1, 12)
    rows = [("SOUND", None, noon, "d", "t", 0, 1, noon.replace(minute=1)),
            ("TEMP", 1.0, noon, "d", "t", 0, 2, noon.replace(minute=1, microsecond=1)),
            ("SOUND", 1.0, noon.replace(day=2), "d", "t", 0, 3, noon.replace(day=2, hour=11))]
    got = sorted((r.day.day, r.n, r.late, r.max_delay_us) for r in S.late_arrivals(_readings_of(spark, rows)).collect())
    assert got == [(1, 2, 1, 60_000_001), (2, 1, 0, -3_600_000_000)]


def test_time_range_with_a_bad_bound_takes_the_day_before_now(spark):
    from datetime import datetime
    levels = spark.createDataFrame([(datetime(2025, 11, 1, h), h) for h in (0, 12, 23)], "timestamp timestamp_ntz, id int")
    got = S.time_range(levels, "junk", "2025-11-01 05:00:00", now="2025-11-02 12:00:00").collect()
    assert sorted(r.id for r in got) == [12, 23]
