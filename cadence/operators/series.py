"""Sensor series analytics over the long-format readings store, grouped per device.

Every aggregate is a plain grouped aggregation, so Spark combines partial results on the map side
and a busy device never ships its raw rows to one task. Sensor names are compared exactly:
only 'SOUND' and 'DISTANCE' rows take part.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.times import EPOCH_NTZ, micros_between
from cadence.sources.tables import tasks_for


SOUND, DISTANCE = "SOUND", "DISTANCE"
ARRIVAL_ORDER = ("received_at", "partition", "kafka_offset")
TIME_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f",
                "%Y-%m-%d %H:%M", "%Y-%m-%d")


def parse_time(text: str | None) -> datetime | None:
    """A timestamp parameter given as text; None when it is not a valid timestamp."""
    if text is None:
        return None
    for fmt in TIME_FORMATS:
        try:
            return datetime.strptime(text.strip(), fmt)
        except ValueError:
            continue
    return None


def _ntz(value: datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# ---------------------------------------------------------------- scans and filters

def readings_view(readings: DataFrame) -> DataFrame:
    """Chosen columns of the store with event time exposed as ``timestamp``."""
    return readings.select(F.col("event_ts").alias("timestamp"), "sensor_type", "value", "device_id")


def row_count(readings: DataFrame, keys: tuple[str, ...] = ("device_id", "sensor_type")) -> DataFrame:
    return readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def lookback(readings: DataFrame, now: str, hours: int = 24) -> DataFrame:
    """Rows with event time at or after ``now - hours`` (no upper bound)."""
    start = parse_time(now) - timedelta(hours=hours)
    return readings.filter(F.col("event_ts") >= _ntz(start))


def noise_filter(readings: DataFrame, sensor: str = SOUND, threshold: float = 50) -> DataFrame:
    """One sensor's rows with value at or above ``threshold`` (null values never pass)."""
    return readings.filter((F.col("sensor_type") == sensor) & (F.col("value") >= threshold))


def time_range(levels: DataFrame, start: str | None, end: str | None, now: str,
               ts_col: str = "timestamp") -> DataFrame:
    """Rows with ``start <= ts <= end``; if either bound is invalid, the 24 hours before ``now``."""
    lo, hi = parse_time(start), parse_time(end)
    if lo is None or hi is None:
        hi = parse_time(now)
        lo = hi - timedelta(hours=24)
    return levels.filter(F.col(ts_col).between(_ntz(lo), _ntz(hi)))


def kept_series(readings: DataFrame, threshold: float = 50, keep_null_distance: bool = True) -> DataFrame:
    """SOUND rows at or above ``threshold`` (all of them when threshold <= 0) and DISTANCE rows."""
    sound = F.col("sensor_type") == SOUND
    distance = F.col("sensor_type") == DISTANCE
    sound_ok = sound & (F.col("value") >= threshold) if threshold > 0 else sound
    distance_ok = distance if keep_null_distance else distance & F.col("value").isNotNull()
    return readings.filter(sound_ok | distance_ok)


def sensor_series(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Noise-filtered sound beside all distance rows, ordered by device, sensor and time."""
    return (kept_series(readings, threshold)
            .select("device_id", "sensor_type", "event_ts", "value")
            .orderBy("device_id", "sensor_type", "event_ts"))


# ---------------------------------------------------------------- descriptive statistics and bands

def sensor_stats(readings: DataFrame, threshold: float = 50, keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Mean, exact median, sample deviation, min, max and row count per key and sensor."""
    return (kept_series(readings, threshold)
            .groupBy(*keys, "sensor_type")
            .agg(F.avg("value").alias("mean"), F.median("value").alias("median"),
                 F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
                 F.max("value").alias("max"), F.count(F.lit(1)).alias("count")))


def approx_median(readings: DataFrame, threshold: float = 50, accuracy: int = 10000) -> DataFrame:
    """Approximate median (rank error about 1/accuracy of n) and exact count per device and sensor."""
    values = kept_series(readings, threshold, keep_null_distance=False)
    return (values.groupBy("device_id", "sensor_type")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
                 F.count(F.lit(1)).alias("count")))


def exact_medians(values: DataFrame, keys: tuple[str, ...] = ("device_id", "sensor_type"), value: str = "value",
                  margin: float = 0.002) -> DataFrame:
    """Exact median and count of the non-null values of each key, however many distinct ones it has.

    A sketch gives two values that surely enclose the median: ``margin`` is 20 times its greatest error.
    What lies below is only counted, and the few values between are ranked, so no task holds all
    values of a busy key, as an exact percentile does.
    """
    rows = values.filter(F.col(value).isNotNull()).select(F.struct(*keys).alias("key"), F.col(value).alias("v"))
    cuts = F.percentile_approx("v", [0.5 - margin, 0.5 + margin], 10000)
    bounds = rows.groupBy("key").agg(cuts.alias("cuts"), F.count(F.lit(1)).alias("count"))
    counted = (rows.groupBy("key", "v").agg(F.count(F.lit(1)).alias("n"))
               .join(bounds.select("key", F.col("cuts")[0].alias("low"), F.col("cuts")[1].alias("high"), "count"), "key"))
    below = F.col("v") < F.col("low")
    between = F.when(~below, F.col("v"))
    ranked = (counted.filter(F.col("v") <= F.col("high"))
              .groupBy("key", "count", between.alias("v")).agg(F.sum("n").alias("n"))  # all below as one row, first in order
              .withColumn("upto", F.sum("n").over(Window.partitionBy("key").orderBy("v"))))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")), F.col("v")))

    lower, upper = at(F.floor((F.col("count") - 1) / 2)), at(F.floor(F.col("count") / 2))
    return (ranked.groupBy("key", "count").agg(((lower + upper) / 2).alias("median"))
            .select("key.*", "median", "count"))


def outages(readings: DataFrame, now: str, gap: float = 60, slice_seconds: int = 3600) -> DataFrame:
    """Times in which a device sent nothing for longer than ``gap`` seconds, by event time up to ``now``.

    Columns: device_id, last_seen, back_at (null for a device still silent at ``now``), silent_us. Times
    within a slice are compared there, so a busy device spreads over many tasks; between slices only
    the first and last time of each count.
    """
    until = _ntz(parse_time(now))
    rows = (readings.filter(F.col("event_ts") <= until)
            .select("device_id", "event_ts",
                    F.floor(micros_between(F.expr(EPOCH_NTZ), F.col("event_ts")) / (slice_seconds * 1_000_000)).alias("slice")))
    within = Window.partitionBy("device_id", "slice").orderBy("event_ts")
    inner = rows.select("device_id", F.col("event_ts").alias("last_seen"), F.lead("event_ts").over(within).alias("back_at"))
    edges = rows.groupBy("device_id", "slice").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last_seen"))
    between = edges.select("device_id", "last_seen",
                           F.lead("first").over(Window.partitionBy("device_id").orderBy("slice")).alias("back_at"))
    found = inner.filter(F.col("back_at").isNotNull()).union(between)
    silent = micros_between(F.col("last_seen"), F.coalesce("back_at", until))
    return found.withColumn("silent_us", silent).filter(F.col("silent_us") > round(gap * 1_000_000))


def approx_hourly_quantiles(readings: DataFrame, threshold: float = 50, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of noise-filtered sound per device and hour of day."""
    values = noise_filter(readings, SOUND, threshold).withColumn("hour", F.hour("event_ts"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (values.groupBy("device_id", "hour").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("device_id", "hour", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "n"))


def _share(cond: Column) -> Column:
    return F.count_if(cond) * 100.0 / F.count(F.lit(1))


def traffic_intensity(readings: DataFrame, threshold: float = 50, cuts: tuple[float, float] = (70, 85)) -> DataFrame:
    """Percent of noise-filtered sound that is low (< c1), medium ([c1, c2)) and high (>= c2)."""
    v = F.col("value")
    return (noise_filter(readings, SOUND, threshold).groupBy("device_id")
            .agg(_share(v < cuts[0]).alias("low"), _share((v >= cuts[0]) & (v < cuts[1])).alias("medium"),
                 _share(v >= cuts[1]).alias("high")))


def proximity_shares(readings: DataFrame, cuts: tuple[float, float] = (10, 30)) -> DataFrame:
    """Percent of distance rows very close (<= c1), close ((c1, c2]) and far (> c2); nulls count in n."""
    v = F.col("value")
    return (readings.filter(F.col("sensor_type") == DISTANCE).groupBy("device_id")
            .agg(_share(v <= cuts[0]).alias("very_close"), _share((v > cuts[0]) & (v <= cuts[1])).alias("close"),
                 _share(v > cuts[1]).alias("far")))


def hourly_profile(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Mean noise-filtered sound per device and hour of day (wall clock), pooled over dates."""
    return (noise_filter(readings, SOUND, threshold)
            .groupBy("device_id", F.hour("event_ts").alias("hour"))
            .agg(F.avg("value").alias("avg_sound")))


def peak_quiet_hours(profile: DataFrame) -> DataFrame:
    """Loudest and quietest hour per device; exact ties go to the earliest hour."""
    peak = F.max_by(F.struct("hour", "avg_sound"), F.struct(F.col("avg_sound"), -F.col("hour")))
    quiet = F.min_by(F.struct("hour", "avg_sound"), F.struct(F.col("avg_sound"), F.col("hour")))
    return (profile.groupBy("device_id").agg(peak.alias("p"), quiet.alias("q"))
            .select("device_id", F.col("p.hour").alias("peak_hour"), F.col("q.hour").alias("quietest_hour"),
                    F.col("p.avg_sound").alias("peak_avg"), F.col("q.avg_sound").alias("quiet_avg")))


def value_histogram(readings: DataFrame, bins: int = 30, threshold: float = 50) -> DataFrame:
    """Equal-width bins over [min, max] per device and sensor; the top edge falls in the last bin.

    Rows are first counted per distinct value, so a busy device brings few rows to the join.
    """
    values = (kept_series(readings, threshold, keep_null_distance=False)
              .groupBy("device_id", "sensor_type", "value").agg(F.count(F.lit(1)).alias("times")))
    bounds = values.groupBy("device_id", "sensor_type").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / w) + 1, F.lit(bins))).cast("int")
    counted = (values.join(bounds, ["device_id", "sensor_type"])
               .groupBy("device_id", "sensor_type", b.alias("bin"), "lo", "hi")
               .agg(F.sum("times").alias("n")))
    return counted.select("device_id", "sensor_type", "bin",
                          (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                          (F.col("lo") + F.col("bin") * w).alias("upper"), "n")


# ---------------------------------------------------------------- same-second pairing and correlation

def align_sensors(readings: DataFrame, left: str = SOUND, right: str = DISTANCE) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` row of one device within the same floored second."""
    second = F.date_trunc("second", F.col("event_ts")).cast("timestamp_ntz")
    l = readings.filter(F.col("sensor_type") == left).select("device_id", second.alias("second"),
                                                             F.col("value").alias("sound"))
    r = readings.filter(F.col("sensor_type") == right).select("device_id", second.alias("second"),
                                                              F.col("value").alias("distance"))
    return l.join(r, ["device_id", "second"]).select("device_id", "second", "sound", "distance")


def nearest_pairs(readings: DataFrame, left: str = SOUND, right: str = DISTANCE, tolerance: float = 1.0,
                  slice_seconds: int = 600, rows_per_task: int = 250_000) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` reading of one device that are each other's nearest in time.

    The two are at most ``tolerance`` seconds apart, also across a full second, and no reading has two
    partners. Rows of one sensor with the same event time are numbered in order of arrival (repeat_no);
    only equal numbers pair. Of two equally near readings the earlier one counts. Null values don't pair.

    Readings are dealt by device and time slice, so a busy device spreads over many tasks, each of which sorts
    about ``rows_per_task`` readings, however many there are. A row near the
    edge of a slice goes to both sides; a pair belongs to the slice of its ``left`` reading.
    """
    reach, width = round(tolerance * 1_000_000), slice_seconds * 1_000_000
    at = micros_between(F.expr(EPOCH_NTZ), F.col("event_ts"))
    # A partner lies within the tolerance, and what may be nearer to the partner within it once more.
    slices = F.sequence(F.floor((F.col("at") - 2 * reach) / width), F.floor((F.col("at") + 2 * reach) / width))
    dealt = (readings.filter(F.col("sensor_type").isin(left, right) & F.col("value").isNotNull())
             .select("device_id", (F.col("sensor_type") == left).alias("is_left"), "event_ts", "value", *ARRIVAL_ORDER,
                     at.alias("at"))
             .withColumn("slice", F.explode(slices))
             .repartition(tasks_for(readings, rows_per_task), "device_id", "slice"))
    same_time = Window.partitionBy("device_id", "slice", "is_left", "at").orderBy(*ARRIVAL_ORDER, "value")
    rows = dealt.withColumn("repeat_no", F.row_number().over(same_time))

    series = Window.partitionBy("device_id", "slice", "repeat_no")
    is_left, now = F.col("is_left"), F.col("at")

    def other(order: Column) -> Column:
        upto = series.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        of_right, of_left = (F.last(F.when(c, now), ignorenulls=True).over(upto) for c in (~is_left, is_left))
        return F.when(is_left, of_right).otherwise(of_left)

    near = rows.withColumn("before", other(F.asc("at"))).withColumn("after", other(F.desc("at")))
    nearest = F.when(F.col("after") - now < now - F.col("before"), F.col("after")).otherwise(
        F.coalesce("before", "after"))
    near = near.withColumn("nearest", nearest).filter(F.abs(F.col("nearest") - now) <= reach)
    pairs = (near.groupBy("device_id", "slice", "repeat_no", F.when(is_left, now).otherwise(F.col("nearest")).alias("left_at"),
                          F.when(is_left, F.col("nearest")).otherwise(now).alias("right_at"))
             .agg(F.count(F.lit(1)).alias("agree"),
                  *[F.max(F.when(side, F.col(c))).alias(f"{name}_{c}")
                    for name, side in (("left", is_left), ("right", ~is_left)) for c in ("event_ts", "value")]))
    return (pairs.filter((F.col("agree") == 2) & (F.floor(F.col("left_at") / width) == F.col("slice")))
            .select("device_id", F.col("left_event_ts").alias("sound_ts"), "repeat_no",
                    F.col("right_event_ts").alias("distance_ts"), F.col("left_value").alias("sound"),
                    F.col("right_value").alias("distance")))


def _second_moments(readings: DataFrame, left: str, right: str) -> DataFrame:
    """Per (device, second): row count, non-null count, mean and squared deviation of each sensor."""
    second = F.date_trunc("second", F.col("event_ts")).cast("timestamp_ntz")
    cols = []
    for sensor, prefix in ((left, "x"), (right, "y")):
        is_sensor = F.col("sensor_type") == sensor
        value = F.when(is_sensor, F.col("value"))
        cols += [F.count_if(is_sensor).alias(f"{prefix}_rows"), F.count(value).alias(f"{prefix}_n"),
                 F.min(value).alias(f"{prefix}_min"), F.max(value).alias(f"{prefix}_max"),
                 F.avg(value).alias(f"{prefix}_mean"), (F.var_pop(value) * F.count(value)).alias(f"{prefix}_m2")]
    return (readings.filter(F.col("sensor_type").isin(left, right))
            .groupBy("device_id", second.alias("second")).agg(*cols)
            .filter((F.col("x_rows") > 0) & (F.col("y_rows") > 0)))


def sensor_correlation(readings: DataFrame, left: str = SOUND, right: str = DISTANCE,
                       min_pairs: int = 11) -> DataFrame:
    """Pearson r over all same-second (left, right) pairs per device, without forming the pairs.

    Each second is reduced to count, mean and squared deviation per sensor; the pair sums follow
    from those (a second with a and b values contributes a*b pairs), centred on the device means
    for numerical stability. Null when there are fewer than ``min_pairs`` pairs; 0 when undefined.
    """
    s = _second_moments(readings, left, right).withColumn("pairs", F.col("x_n") * F.col("y_n"))
    dev = (s.groupBy("device_id")
           .agg(F.sum(F.col("x_rows") * F.col("y_rows")).alias("n_pairs"), F.sum("pairs").alias("n_complete"),
                F.try_divide(F.sum(F.col("pairs") * F.col("x_mean")), F.sum("pairs")).alias("mx"),
                F.try_divide(F.sum(F.col("pairs") * F.col("y_mean")), F.sum("pairs")).alias("my")))
    dx = F.col("x_mean") - F.col("mx")
    dy = F.col("y_mean") - F.col("my")
    c = (s.filter(F.col("pairs") > 0).join(dev.select("device_id", "mx", "my"), "device_id")
         .groupBy("device_id")
         .agg(F.sum(F.col("pairs") * dx * dy).alias("sxy"),
              # Sums of squares of a constant series need not come out as zero.
              ((F.min("x_min") < F.max("x_max")) & (F.min("y_min") < F.max("y_max"))).alias("varies"),
              F.sum(F.col("y_n") * (F.col("x_m2") + F.col("x_n") * dx * dx)).alias("sxx"),
              F.sum(F.col("x_n") * (F.col("y_m2") + F.col("y_n") * dy * dy)).alias("syy")))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    defined = (F.col("n_complete") >= 2) & F.col("varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(F.col("n_pairs") < min_pairs, F.lit(None).cast("double")).when(
        defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).otherwise(F.lit(0.0))
    return (dev.join(c, "device_id", "left")
            .select("device_id", F.col("n_pairs").cast("long"), corr.alias("correlation")))


# ---------------------------------------------------------------- arrival-order buffers

def last_n(readings: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` latest-arrived non-null values per device and sensor, recency 1 = latest.

    ``row_number() <= n`` is planned with a per-partition group limit, so each map task forwards at
    most ``n`` rows per group to the shuffle.
    """
    w = Window.partitionBy("device_id", "sensor_type").orderBy(*[F.desc(c) for c in ARRIVAL_ORDER])
    return (readings.filter(F.col("sensor_type").isin(SOUND, DISTANCE) & F.col("value").isNotNull())
            .withColumn("recency", F.row_number().over(w).cast("int"))
            .filter(F.col("recency") <= n)
            .select("device_id", "sensor_type", "recency", "event_ts", "value"))


def current_values(readings: DataFrame, n: int = 60) -> DataFrame:
    """Latest value and mean of the last ``n`` values of SOUND and DISTANCE per device (0 if none)."""
    buffered = (last_n(readings, n).groupBy("device_id", "sensor_type")
                .agg(F.max_by("value", F.struct(-F.col("recency"))).alias("latest"),
                     F.avg("value").alias("mean_last_n")))
    devices = readings.select("device_id").distinct()
    slots = devices.select("device_id", F.explode(F.array(F.lit(SOUND), F.lit(DISTANCE))).alias("sensor_type"))
    return (slots.join(buffered, ["device_id", "sensor_type"], "left")
            .select("device_id", "sensor_type", F.coalesce("latest", F.lit(0.0)).alias("latest"),
                    F.coalesce("mean_last_n", F.lit(0.0)).alias("mean_last_n")))


def recent_readings(readings: DataFrame, now: str, hours: int = 24, limit: int | None = None) -> DataFrame:
    """Each device's rows within the look-back window; with ``limit``, only that many of its newest."""
    rows = lookback(readings, now, hours)
    if limit is not None:
        w = Window.partitionBy("device_id").orderBy(F.desc("event_ts"), *[F.desc(c) for c in ARRIVAL_ORDER])
        rows = rows.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= limit).drop("__rank")
    return rows.select("device_id", F.col("event_ts").alias("timestamp"), "sensor_type", "value",
                       "received_at", "partition", "kafka_offset")


# ---------------------------------------------------------------- the per-device report

def traffic_report(recent: DataFrame, threshold: float = 50, intensity_cuts: tuple[float, float] = (70, 85),
                   proximity_cuts: tuple[float, float] = (10, 30)) -> DataFrame:
    """Long (device_id, metric, value) report of stats, bands, peak hours and correlation.

    ``recent`` has the readings columns (event time as ``event_ts``). Statistics and both band
    shares come from one grouped aggregation per (device, sensor); the hourly profile and the
    correlation are the only other passes. A metric is absent when its part has no rows.
    """
    v = F.col("value")
    lo, hi = intensity_cuts
    near, mid = proximity_cuts
    sound_kept = (F.col("sensor_type") == SOUND) & (v >= threshold)
    kept = recent.filter((F.col("sensor_type") == DISTANCE) | sound_kept)
    agg = (kept.groupBy("device_id", "sensor_type")
           .agg(F.avg("value").alias("mean"), F.median("value").alias("median"),
                F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"),
                F.count(F.lit(1)).alias("count"),
                _share(v < lo).alias("intensity_low"), _share((v >= lo) & (v < hi)).alias("intensity_medium"),
                _share(v >= hi).alias("intensity_high"), _share(v <= near).alias("proximity_very_close"),
                _share((v > near) & (v <= mid)).alias("proximity_close"), _share(v > mid).alias("proximity_far")))
    stats = ("mean", "median", "stddev", "min", "max", "count")

    def metrics(sensor: str, names: list[tuple[str, str]]) -> DataFrame:
        return agg.filter(F.col("sensor_type") == sensor).select("device_id", F.explode(F.array(*[
            F.struct(F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value"))
            for metric, col in names])).alias("m"))

    sound = metrics(SOUND, [(f"sound_{m}", m) for m in stats] +
                    [(c, c) for c in ("intensity_low", "intensity_medium", "intensity_high")])
    distance = metrics(DISTANCE, [(f"distance_{m}", m) for m in stats] +
                       [(c, c) for c in ("proximity_very_close", "proximity_close", "proximity_far")])
    peaks = peak_quiet_hours(hourly_profile(recent, threshold)).select("device_id", F.explode(F.array(
        F.struct(F.lit("peak_hour").alias("metric"), F.col("peak_hour").cast("double").alias("value")),
        F.struct(F.lit("quietest_hour").alias("metric"), F.col("quietest_hour").cast("double").alias("value"))))
        .alias("m"))
    corr = sensor_correlation(recent).select("device_id", F.struct(F.lit("correlation").alias("metric"),
                                                                   F.col("correlation").alias("value")).alias("m"))
    return (sound.unionByName(distance).unionByName(peaks).unionByName(corr)
            .select("device_id", "m.metric", "m.value"))


def window_reports(readings: DataFrame, now: str, hours: tuple[int, ...] = (1, 6, 12, 24, 48),
                   threshold: float = 50) -> DataFrame:
    """The report of every device over each look-back window: (hours, device_id, metric, value).

    Every reading since ``now`` less a window's hours counts. A row takes part once per window that
    it lies in, so the store is read once for all of them.
    """
    rows = lookback(readings, now, max(hours))
    starts = [F.when(F.col("event_ts") >= _ntz(parse_time(now) - timedelta(hours=h)), F.lit(h)) for h in hours]
    dealt = rows.withColumn("hours", F.explode(F.array_compact(F.array(*starts))))
    report = traffic_report(dealt.withColumn("device_id", F.struct("hours", "device_id")), threshold)
    return report.select("device_id.hours", "device_id.device_id", "metric", "value")


def late_arrivals(readings: DataFrame, threshold: int = 60) -> DataFrame:
    """Per device and day of event_ts: rows, rows received more than ``threshold`` seconds after their
    event, and the longest delay in microseconds (negative if all came before it)."""
    delay = micros_between(F.col("event_ts"), F.col("received_at"))
    return (readings.groupBy("device_id", F.to_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(delay > threshold * 1_000_000).alias("late"),
                 F.max(delay).alias("max_delay_us")))


def close_passes(readings: DataFrame, limit: float = 30) -> DataFrame:
    """Each time that something came within ``limit`` centimetres of a device.

    The nearest distance of each second counts. A pass is a stretch of a device's seconds, leaving out those
    without a distance, in which that is at most ``limit``; silence doesn't end it. Columns: device_id, start_ts,
    end_ts, seconds (with a distance), nearest, and loudest (sound between start and end, null without any).
    Null and NaN values are ignored.

    A device's seconds are put in order by one task. Their number follows from the time observed, not from
    how many readings the device sends.
    """
    value, second = F.col("value"), F.date_trunc("second", F.col("event_ts")).cast("timestamp_ntz")
    seconds = (readings.filter(F.col("sensor_type").isin(SOUND, DISTANCE) & value.isNotNull() & ~F.isnan(value))
               .groupBy("device_id", second.alias("second"))
               .agg(F.min(F.when(F.col("sensor_type") == DISTANCE, value)).alias("distance"),
                    F.max(F.when(F.col("sensor_type") == SOUND, value)).alias("sound")))
    near = F.when(F.col("distance") <= limit, F.col("second"))
    stretch = Window.partitionBy("device_id", "far_before")
    upto = Window.partitionBy("device_id").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return (seconds.withColumn("far_before", F.count_if(F.col("distance") > limit).over(upto))
            .withColumn("start_ts", F.min(near).over(stretch)).withColumn("end_ts", F.max(near).over(stretch))
            .filter("second between start_ts and end_ts").groupBy("device_id", "start_ts", "end_ts")
            .agg(F.count("distance").alias("seconds"), F.min("distance").alias("nearest"), F.max("sound").alias("loudest")))


def second_means(readings: DataFrame, left: str = SOUND, right: str = DISTANCE) -> DataFrame:
    """Per device and second in which both sensors have a row: rows and mean of each.

    What a chart of aligned readings needs, without a row for every pair of readings.
    """
    return _second_moments(readings, left, right).select(
        "device_id", "second", F.col("x_rows").alias("n_sound"), F.col("x_mean").alias("sound"),
        F.col("y_rows").alias("n_distance"), F.col("y_mean").alias("distance"))
