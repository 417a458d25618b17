"""Sensor analytics jobs over a folder holding the readings and volume_readings stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import ordered as O
from cadence.operators import series as S
from cadence.sources.tables import load_table

NOW = "2025-11-03 00:00:00"
LEVEL_ORDER = ["timestamp", "id"]
DAILY_ORDER = ["event_ts", "received_at", "partition", "kafka_offset"]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "readings")


def _levels(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "volume_readings").filter(F.col("timestamp").isNotNull())


# ---------------------------------------------------------------- store views

def readings_scan(spark: SparkSession, folder: str) -> DataFrame:
    return S.readings_view(_readings(spark, folder))


def ingest_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return S.row_count(_readings(spark, folder))


def lookback(spark: SparkSession, folder: str, now: str = NOW, hours: int = 24) -> DataFrame:
    return S.readings_view(S.lookback(_readings(spark, folder), now, hours))


def noise_filter(spark: SparkSession, folder: str, sensor: str = S.SOUND, threshold: float = 50) -> DataFrame:
    return S.noise_filter(_readings(spark, folder), sensor, threshold).select("device_id", "event_ts", "value")


def sensor_series(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return S.sensor_series(_readings(spark, folder), threshold)


def last_n(spark: SparkSession, folder: str, n: int = 60) -> DataFrame:
    return S.last_n(_readings(spark, folder), n)


def current_values(spark: SparkSession, folder: str, n: int = 60) -> DataFrame:
    return S.current_values(_readings(spark, folder), n)


# ---------------------------------------------------------------- statistics

def sensor_stats(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return S.sensor_stats(_readings(spark, folder), threshold)


def device_daily_stats(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    r = _readings(spark, folder).withColumn("day", F.to_date("event_ts"))
    return S.sensor_stats(r, threshold, keys=("device_id", "day"))


def approx_sensor_median(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return S.approx_median(_readings(spark, folder), threshold)


def approx_hourly_quantiles(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return S.approx_hourly_quantiles(_readings(spark, folder), threshold)


def traffic_intensity(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return S.traffic_intensity(_readings(spark, folder), threshold)


def proximity_shares(spark: SparkSession, folder: str) -> DataFrame:
    return S.proximity_shares(_readings(spark, folder))


def hourly_profile(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return S.hourly_profile(_readings(spark, folder), threshold)


def peak_quiet_hours(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    return S.peak_quiet_hours(S.hourly_profile(_readings(spark, folder), threshold))


def value_histogram(spark: SparkSession, folder: str, bins: int = 30, threshold: float = 50) -> DataFrame:
    return S.value_histogram(_readings(spark, folder), bins, threshold)


def align_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return S.align_sensors(_readings(spark, folder))


def sensor_correlation(spark: SparkSession, folder: str, min_pairs: int = 11) -> DataFrame:
    return S.sensor_correlation(_readings(spark, folder), min_pairs=min_pairs)


def traffic_window_report(spark: SparkSession, folder: str, now: str = NOW,
                          hours: tuple[int, ...] = (1, 6, 12, 24, 48), threshold: float = 50) -> DataFrame:
    """Per-device report over every reading of each look-back window."""
    return S.window_reports(_readings(spark, folder), now, hours, threshold)


def readings_late_arrivals(spark: SparkSession, folder: str, threshold: int = 60) -> DataFrame:
    """Per device and day, how many stored readings arrived late and how late the latest was."""
    return S.late_arrivals(_readings(spark, folder), threshold)


def exact_sensor_median(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    """Exact median and count per device and sensor, for sensors with any number of distinct values."""
    return S.exact_medians(S.kept_series(_readings(spark, folder), threshold, keep_null_distance=False))


def sensor_outages(spark: SparkSession, folder: str, now: str = NOW, gap: float = 60) -> DataFrame:
    """When each device fell silent, for how long, and whether it still is."""
    return S.outages(_readings(spark, folder), now, gap)


def nearest_sensor_pairs(spark: SparkSession, folder: str, tolerance: float = 1.0) -> DataFrame:
    """Each device's sound and distance readings, paired one to one with the nearest in time."""
    return S.nearest_pairs(_readings(spark, folder), tolerance=tolerance)


def close_passes(spark: SparkSession, folder: str, limit: float = 30) -> DataFrame:
    """When something came close to a device, how near it came, and how loud it was meanwhile."""
    return S.close_passes(_readings(spark, folder), limit)


def aligned_second_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and second with both sensors, the number and mean of their readings."""
    return S.second_means(_readings(spark, folder))


# ---------------------------------------------------------------- ordered series

def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's rows in arrival order carrying the latest sound and distance (0 before any)."""
    r = (_readings(spark, folder).filter(F.col("value").isNotNull())
         .select("device_id", "event_ts", "sensor_type", "value", *S.ARRIVAL_ORDER))
    kind = F.upper(F.col("sensor_type"))
    channels = {"sound": F.when(kind == S.SOUND, F.col("value")),
                "distance": F.when(kind == S.DISTANCE, F.col("value"))}
    # Rows equal in the whole arrival key are ordered by their remaining columns, so the result
    # does not depend on how the input happens to be split.
    order = [*S.ARRIVAL_ORDER, "event_ts", "sensor_type", "value"]
    filled = O.forward_fill(r, ["device_id"], order, channels)
    return filled.select("device_id", "arrival_no", "event_ts", "sound", "distance")


def device_daily_breaches(spark: SparkSession, folder: str, threshold: float = 85) -> DataFrame:
    """Runs of loud sound per device and day: count, duration and share of the day's span."""
    r = (_readings(spark, folder).filter(F.col("sensor_type") == S.SOUND)
         .withColumn("day", F.to_date("event_ts")))
    return O.breach_summary(r, ["device_id", "day"], DAILY_ORDER, F.col("value") > threshold, "event_ts")


def device_hourly_breaches(spark: SparkSession, folder: str, threshold: float = 85) -> DataFrame:
    """Runs of loud sound per device, day and hour of day: the drill-down of the daily view."""
    r = (_readings(spark, folder).filter(F.col("sensor_type") == S.SOUND)
         .withColumn("day", F.to_date("event_ts")).withColumn("hour", F.hour("event_ts")))
    return O.breach_summary(r, ["device_id", "day", "hour"], DAILY_ORDER, F.col("value") > threshold, "event_ts")


def echo_error_rate(spark: SparkSession, folder: str, max_cm: int = 4000) -> DataFrame:
    """Share of echo readings flagged as errors per device and hour of day, with the counts."""
    from cadence.operators.decode import echo_to_distance
    flagged = echo_to_distance(load_table(spark, folder, "echoes"), max_cm, keep=("measured_at",))
    return (flagged.groupBy("device_id", F.hour("measured_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_error").alias("errors"))
            .withColumn("error_pct", F.col("errors") * 100.0 / F.col("n")))


def threshold_runs(spark: SparkSession, folder: str, threshold: int = 1000) -> DataFrame:
    runs = O.threshold_runs(_levels(spark, folder), [], LEVEL_ORDER, F.col("volume") > threshold, "timestamp")
    return runs.select("run_no", "start_ts", "end_ts", "samples", "duration_us")


def breach_summary(spark: SparkSession, folder: str, threshold: int = 1000) -> DataFrame:
    return O.breach_summary(_levels(spark, folder), [], LEVEL_ORDER, F.col("volume") > threshold, "timestamp")


def level_noise_assessment(spark: SparkSession, folder: str, threshold: int = 1000) -> DataFrame:
    """How loud each hour was, how long the threshold was exceeded, and how often the sensor hit its maximum."""
    return O.hourly_noise(_levels(spark, folder), LEVEL_ORDER, threshold)


def time_range(spark: SparkSession, folder: str, start: str | None = "2025-10-29 00:00:00",
               end: str | None = "2025-10-29 23:59:59", now: str = NOW) -> DataFrame:
    levels = load_table(spark, folder, "volume_readings")
    return S.time_range(levels, start, end, now).select("id", "timestamp", "volume").orderBy("timestamp", "id")


def volume_history_breaches(spark: SparkSession, folder: str, start: str | None = "2025-10-29 00:00:00",
                            end: str | None = "2025-10-29 23:59:59", now: str = NOW,
                            threshold: int = 1000) -> DataFrame:
    selected = S.time_range(_levels(spark, folder), start, end, now)
    return O.breach_summary(selected, [], LEVEL_ORDER, F.col("volume") > threshold, "timestamp")


# ---------------------------------------------------------------- DuckDB statements of the same results

READINGS_SCAN_SQL = "SELECT event_ts AS timestamp, sensor_type, value, device_id FROM readings"

INGEST_ROW_COUNT_SQL = "SELECT device_id, sensor_type, count(*) AS n FROM readings GROUP BY ALL"

LOOKBACK_SQL = """
SELECT event_ts AS timestamp, sensor_type, value, device_id FROM readings
WHERE event_ts >= TIMESTAMP '2025-11-03 00:00:00' - INTERVAL 24 HOUR
"""

NOISE_FILTER_SQL = "SELECT device_id, event_ts, value FROM readings WHERE sensor_type = 'SOUND' AND value >= 50"

SENSOR_SERIES_SQL = """
SELECT device_id, sensor_type, event_ts, value FROM readings
WHERE (sensor_type = 'SOUND' AND value >= 50) OR sensor_type = 'DISTANCE'
"""

_KEPT = "(SELECT * FROM readings WHERE (sensor_type = 'SOUND' AND value >= 50) OR sensor_type = 'DISTANCE')"

SENSOR_STATS_SQL = f"""
SELECT device_id, sensor_type, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max, count(*) AS count
FROM {_KEPT} GROUP BY ALL
"""

DEVICE_DAILY_STATS_SQL = f"""
SELECT device_id, CAST(event_ts AS DATE) AS day, sensor_type, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max, count(*) AS count
FROM {_KEPT} GROUP BY ALL
"""

TRAFFIC_INTENSITY_SQL = """
SELECT device_id, 100.0 * count_if(value < 70) / count(*) AS low,
       100.0 * count_if(value >= 70 AND value < 85) / count(*) AS medium,
       100.0 * count_if(value >= 85) / count(*) AS high
FROM readings WHERE sensor_type = 'SOUND' AND value >= 50 GROUP BY device_id
"""

PROXIMITY_SHARES_SQL = """
SELECT device_id, 100.0 * count_if(value <= 10) / count(*) AS very_close,
       100.0 * count_if(value > 10 AND value <= 30) / count(*) AS close,
       100.0 * count_if(value > 30) / count(*) AS far
FROM readings WHERE sensor_type = 'DISTANCE' GROUP BY device_id
"""

HOURLY_PROFILE_SQL = """
SELECT device_id, CAST(hour(event_ts) AS INTEGER) AS hour, avg(value) AS avg_sound
FROM readings WHERE sensor_type = 'SOUND' AND value >= 50 GROUP BY ALL
"""

PEAK_QUIET_HOURS_SQL = f"""
WITH p AS ({HOURLY_PROFILE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY avg_sound DESC, hour) AS pk,
             row_number() OVER (PARTITION BY device_id ORDER BY avg_sound, hour) AS qk FROM p)
SELECT a.device_id, a.hour AS peak_hour, b.hour AS quietest_hour, a.avg_sound AS peak_avg, b.avg_sound AS quiet_avg
FROM r a JOIN r b ON a.device_id = b.device_id AND a.pk = 1 AND b.qk = 1
"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT device_id, sensor_type, value FROM readings
           WHERE (sensor_type = 'SOUND' AND value >= 50) OR (sensor_type = 'DISTANCE' AND value IS NOT NULL)),
b AS (SELECT device_id, sensor_type, min(value) AS lo, max(value) AS hi FROM v GROUP BY ALL),
x AS (SELECT v.device_id, v.sensor_type, lo, hi, (hi - lo) / 30 AS w,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((value - lo) / ((hi - lo) / 30)) AS BIGINT) + 1, 30) END AS bin
      FROM v JOIN b ON v.device_id = b.device_id AND v.sensor_type = b.sensor_type)
SELECT device_id, sensor_type, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper,
       count(*) AS n
FROM x GROUP BY device_id, sensor_type, bin, lo, w
"""

ALIGN_SENSORS_SQL = """
WITH s AS (SELECT device_id, date_trunc('second', event_ts) AS second, value FROM readings WHERE sensor_type = 'SOUND'),
d AS (SELECT device_id, date_trunc('second', event_ts) AS second, value FROM readings WHERE sensor_type = 'DISTANCE')
SELECT s.device_id, s.second, s.value AS sound, d.value AS distance
FROM s JOIN d ON s.device_id = d.device_id AND s.second = d.second
"""

EXACT_SENSOR_MEDIAN_SQL = """
SELECT device_id, sensor_type, median(value) AS median, count(*) AS count FROM readings
WHERE (sensor_type = 'SOUND' AND value >= 50) OR (sensor_type = 'DISTANCE' AND value IS NOT NULL)
GROUP BY device_id, sensor_type
"""

SENSOR_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT device_id, event_ts FROM readings WHERE event_ts <= TIMESTAMP '2025-11-03 00:00:00'),
n AS (SELECT device_id, event_ts AS last_seen, lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS back_at FROM t),
s AS (SELECT *, epoch_us(coalesce(back_at, TIMESTAMP '2025-11-03 00:00:00')) - epoch_us(last_seen) AS silent_us FROM n)
SELECT * FROM s WHERE silent_us > 60000000
"""

NEAREST_SENSOR_PAIRS_SQL = """
WITH r AS (SELECT device_id, sensor_type, event_ts, value,
                  row_number() OVER (PARTITION BY device_id, sensor_type, event_ts
                                     ORDER BY received_at, partition, kafka_offset, value) AS repeat_no
           FROM readings WHERE sensor_type IN ('SOUND', 'DISTANCE') AND value IS NOT NULL),
c AS (SELECT s.device_id, s.event_ts AS sound_ts, CAST(s.repeat_no AS INTEGER) AS repeat_no, d.event_ts AS distance_ts,
             s.value AS sound, d.value AS distance, abs(epoch_us(s.event_ts) - epoch_us(d.event_ts)) AS apart
      FROM r s JOIN r d ON s.device_id = d.device_id AND s.repeat_no = d.repeat_no AND s.sensor_type = 'SOUND'
       AND d.sensor_type = 'DISTANCE' AND d.event_ts BETWEEN s.event_ts - INTERVAL 1 SECOND AND s.event_ts + INTERVAL 1 SECOND),
k AS (SELECT *, row_number() OVER (PARTITION BY device_id, repeat_no, sound_ts ORDER BY apart, distance_ts) AS of_sound,
             row_number() OVER (PARTITION BY device_id, repeat_no, distance_ts ORDER BY apart, sound_ts) AS of_distance FROM c)
SELECT device_id, sound_ts, repeat_no, distance_ts, sound, distance FROM k WHERE of_sound = 1 AND of_distance = 1
"""

SENSOR_CORRELATION_SQL = f"""
WITH p AS ({ALIGN_SENSORS_SQL}),
c AS (SELECT device_id, count(*) AS n_pairs,
             count(*) FILTER (WHERE sound IS NOT NULL AND distance IS NOT NULL) AS n_complete,
             covar_samp(sound, distance) AS cov, var_samp(sound) FILTER (WHERE distance IS NOT NULL) AS vx,
             var_samp(distance) FILTER (WHERE sound IS NOT NULL) AS vy
      FROM p GROUP BY device_id)
SELECT device_id, n_pairs,
       CASE WHEN n_pairs < 11 THEN NULL
            WHEN n_complete < 2 OR vx IS NULL OR vy IS NULL OR vx <= 0 OR vy <= 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END AS correlation
FROM c
"""

LAST_N_SQL = """
SELECT device_id, sensor_type, CAST(recency AS INTEGER) AS recency, event_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, sensor_type
                               ORDER BY received_at DESC, partition DESC, kafka_offset DESC) AS recency
  FROM readings WHERE sensor_type IN ('SOUND', 'DISTANCE') AND value IS NOT NULL)
WHERE recency <= 60
"""

CURRENT_VALUES_SQL = f"""
WITH l AS ({LAST_N_SQL}),
a AS (SELECT device_id, sensor_type, arg_min(value, recency) AS latest, avg(value) AS mean_last_n FROM l GROUP BY ALL),
slots AS (SELECT DISTINCT device_id, unnest(['SOUND', 'DISTANCE']) AS sensor_type FROM readings)
SELECT s.device_id, s.sensor_type, coalesce(a.latest, 0.0) AS latest, coalesce(a.mean_last_n, 0.0) AS mean_last_n
FROM slots s LEFT JOIN a ON s.device_id = a.device_id AND s.sensor_type = a.sensor_type
"""

READINGS_LATE_ARRIVALS_SQL = """
SELECT device_id, CAST(event_ts AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 60000000) AS late,
       max(epoch_us(received_at) - epoch_us(event_ts)) AS max_delay_us
FROM readings GROUP BY ALL
"""

ALIGNED_SECOND_MEANS_SQL = """
SELECT device_id, date_trunc('second', event_ts) AS second,
       count(*) FILTER (WHERE sensor_type = 'SOUND') AS n_sound, avg(value) FILTER (WHERE sensor_type = 'SOUND') AS sound,
       count(*) FILTER (WHERE sensor_type = 'DISTANCE') AS n_distance,
       avg(value) FILTER (WHERE sensor_type = 'DISTANCE') AS distance
FROM readings GROUP BY ALL HAVING n_sound > 0 AND n_distance > 0
"""

FORWARD_FILL_SQL = """
WITH r AS (SELECT device_id, event_ts, received_at, partition, kafka_offset, sensor_type, value,
                  CASE WHEN upper(sensor_type) = 'SOUND' THEN value END AS s,
                  CASE WHEN upper(sensor_type) = 'DISTANCE' THEN value END AS d
           FROM readings WHERE value IS NOT NULL)
SELECT device_id,
       row_number() OVER w AS arrival_no, event_ts,
       coalesce(last_value(s IGNORE NULLS) OVER w, 0.0) AS sound,
       coalesce(last_value(d IGNORE NULLS) OVER w, 0.0) AS distance
FROM r
WINDOW w AS (PARTITION BY device_id ORDER BY received_at, partition, kafka_offset, event_ts, sensor_type, value
             ROWS UNBOUNDED PRECEDING)
"""

_LEVEL_RUNS = """
WITH o AS (SELECT id, "timestamp" AS ts, coalesce(volume > {threshold}, false) AS above FROM volume_readings
           WHERE "timestamp" IS NOT NULL {extra}),
f AS (SELECT *, above AND NOT coalesce(lag(above) OVER (ORDER BY ts, id), false) AS start FROM o),
g AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS run_no FROM f),
runs AS (SELECT CAST(run_no AS BIGINT) AS run_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
                CAST(epoch_us(max(ts)) - epoch_us(min(ts)) AS BIGINT) AS duration_us
         FROM g WHERE above GROUP BY run_no)
"""

THRESHOLD_RUNS_SQL = _LEVEL_RUNS.format(threshold=1000, extra="") + \
    "SELECT run_no, start_ts, end_ts, samples, duration_us FROM runs"

_SUMMARY = """
SELECT CAST((SELECT count(*) FROM runs) AS BIGINT) AS breaches,
       CAST(coalesce((SELECT sum(duration_us) FROM runs), 0) AS BIGINT) AS duration_us,
       CASE WHEN coalesce((SELECT epoch_us(max(ts)) - epoch_us(min(ts)) FROM o), 0) > 0
            THEN 100.0 * coalesce((SELECT sum(duration_us) FROM runs), 0)
                 / (SELECT epoch_us(max(ts)) - epoch_us(min(ts)) FROM o)
            ELSE 0.0 END AS percent
"""

LEVEL_NOISE_ASSESSMENT_SQL = _LEVEL_RUNS.format(threshold=1000, extra="") + """
, parts AS (SELECT unnest(generate_series(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS h, start_ts, end_ts FROM runs),
times AS (SELECT h, count(*) FILTER (WHERE date_trunc('hour', start_ts) = h) AS breaches,
                 sum(epoch_us(least(end_ts, h + INTERVAL 1 HOUR)) - epoch_us(greatest(start_ts, h))) AS breach_us
          FROM parts GROUP BY h),
hours AS (SELECT date_trunc('hour', "timestamp") AS h, count(*) AS samples, avg(volume) AS avg_volume,
                 count(*) FILTER (WHERE volume >= 1023) AS ceiling
          FROM volume_readings WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT h AS hour_start, coalesce(samples, 0) AS samples, avg_volume, coalesce(breaches, 0) AS breaches,
       CAST(coalesce(breach_us, 0) AS BIGINT) AS breach_us, coalesce(breach_us, 0) / 36000000.0 AS breach_percent,
       coalesce(ceiling, 0) AS ceiling
FROM hours FULL JOIN times USING (h)
"""

BREACH_SUMMARY_SQL = _LEVEL_RUNS.format(threshold=1000, extra="") + _SUMMARY

VOLUME_HISTORY_BREACHES_SQL = _LEVEL_RUNS.format(
    threshold=1000,
    extra="AND \"timestamp\" BETWEEN TIMESTAMP '2025-10-29 00:00:00' AND TIMESTAMP '2025-10-29 23:59:59'") + _SUMMARY

TIME_RANGE_SQL = """
SELECT id, "timestamp", volume FROM volume_readings
WHERE "timestamp" BETWEEN TIMESTAMP '2025-10-29 00:00:00' AND TIMESTAMP '2025-10-29 23:59:59'
"""

DEVICE_DAILY_BREACHES_SQL = """
WITH o AS (SELECT device_id, CAST(event_ts AS DATE) AS day, event_ts AS ts, received_at, partition, kafka_offset,
                  coalesce(value > 85, false) AS above
           FROM readings WHERE sensor_type = 'SOUND'),
f AS (SELECT *, above AND NOT coalesce(lag(above) OVER w, false) AS start FROM o
      WINDOW w AS (PARTITION BY device_id, day ORDER BY ts, received_at, partition, kafka_offset)),
g AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY device_id, day
             ORDER BY ts, received_at, partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS run_no FROM f),
runs AS (SELECT device_id, day, run_no, epoch_us(max(ts)) - epoch_us(min(ts)) AS d FROM g WHERE above GROUP BY ALL),
per AS (SELECT device_id, day, count(*) AS breaches, sum(d) AS duration_us FROM runs GROUP BY ALL),
span AS (SELECT device_id, day, epoch_us(max(ts)) - epoch_us(min(ts)) AS span_us FROM o GROUP BY ALL)
SELECT s.device_id, s.day, CAST(coalesce(p.breaches, 0) AS BIGINT) AS breaches,
       CAST(coalesce(p.duration_us, 0) AS BIGINT) AS duration_us,
       CASE WHEN s.span_us > 0 THEN 100.0 * coalesce(p.duration_us, 0) / s.span_us ELSE 0.0 END AS percent
FROM span s LEFT JOIN per p ON s.device_id = p.device_id AND s.day = p.day
"""

DEVICE_HOURLY_BREACHES_SQL = """
WITH o AS (SELECT device_id, CAST(event_ts AS DATE) AS day, CAST(hour(event_ts) AS INTEGER) AS hour, event_ts AS ts,
                  received_at, partition, kafka_offset, coalesce(value > 85, false) AS above
           FROM readings WHERE sensor_type = 'SOUND'),
f AS (SELECT *, above AND NOT coalesce(lag(above) OVER w, false) AS start FROM o
      WINDOW w AS (PARTITION BY device_id, day, hour ORDER BY ts, received_at, partition, kafka_offset)),
g AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY device_id, day, hour
             ORDER BY ts, received_at, partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS run_no FROM f),
runs AS (SELECT device_id, day, hour, run_no, epoch_us(max(ts)) - epoch_us(min(ts)) AS d FROM g WHERE above GROUP BY ALL),
per AS (SELECT device_id, day, hour, count(*) AS breaches, sum(d) AS duration_us FROM runs GROUP BY ALL),
span AS (SELECT device_id, day, hour, epoch_us(max(ts)) - epoch_us(min(ts)) AS span_us FROM o GROUP BY ALL)
SELECT s.device_id, s.day, s.hour, CAST(coalesce(p.breaches, 0) AS BIGINT) AS breaches,
       CAST(coalesce(p.duration_us, 0) AS BIGINT) AS duration_us,
       CASE WHEN s.span_us > 0 THEN 100.0 * coalesce(p.duration_us, 0) / s.span_us ELSE 0.0 END AS percent
FROM span s LEFT JOIN per p ON s.device_id = p.device_id AND s.day = p.day AND s.hour = p.hour
"""

ECHO_ERROR_RATE_SQL = """
WITH e AS (SELECT device_id, CAST(hour(measured_at) AS INTEGER) AS hour,
                  (duration_us IS NULL OR duration_us = 0 OR floor(duration_us * 17 / 1000) <= 0
                   OR floor(duration_us * 17 / 1000) > 4000) AS is_error
           FROM echoes)
SELECT device_id, hour, count(*) AS n, count(*) FILTER (WHERE is_error) AS errors,
       100.0 * count(*) FILTER (WHERE is_error) / count(*) AS error_pct
FROM e GROUP BY device_id, hour
"""

CLOSE_PASSES_SQL = """
WITH r AS (SELECT device_id, date_trunc('second', event_ts) AS s, sensor_type, value FROM readings
           WHERE value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT device_id, s, min(value) AS distance FROM r WHERE sensor_type = 'DISTANCE' GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY s)
                - row_number() OVER (PARTITION BY device_id, distance <= 30 ORDER BY s) AS stretch FROM d),
p AS (SELECT device_id, min(s) AS start_ts, max(s) AS end_ts, count(*) AS seconds, min(distance) AS nearest
      FROM n WHERE distance <= 30 GROUP BY device_id, stretch)
SELECT p.device_id, CAST(start_ts AS TIMESTAMP) AS start_ts, CAST(end_ts AS TIMESTAMP) AS end_ts, seconds, nearest,
       max(r.value) AS loudest
FROM p LEFT JOIN r ON r.device_id = p.device_id AND r.sensor_type = 'SOUND' AND r.s BETWEEN start_ts AND end_ts
GROUP BY ALL
"""
