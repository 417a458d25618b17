"""Exact medians by ranking a few values, and the times in which devices were silent."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cadence.operators import series as S
from cadence.plans import sensors as P
from cadence.sources.tables import SCHEMAS
from oracle import compare


def test_equal_sql(spark, sf001, odd, duck001, duck_odd):
    for folder, con in ((sf001, duck001), (odd, duck_odd)):
        compare(P.exact_sensor_median(spark, folder), con, P.EXACT_SENSOR_MEDIAN_SQL)
        compare(P.sensor_outages(spark, folder), con, P.SENSOR_OUTAGES_SQL)


def test_median_of_many_distinct_values(spark):
    """One key with two million distinct values, one with few, one with a single value and a null key."""
    many = spark.range(2_000_000).select(F.lit("many").alias("k"), (F.xxhash64("id") / 1e6).alias("value"))
    few = spark.range(100_000).select(F.lit("few").alias("k"), (F.col("id") % 2).cast("double").alias("value"))
    odd = spark.createDataFrame([("one", 3.5), ("one", None), (None, 1.0), (None, 2.0), ("none", None)], "k string, value double")
    rows = many.union(few).union(odd)
    want = {r.k: (r.median, r.n) for r in rows.groupBy("k").agg(F.median("value").alias("median"), F.count("value").alias("n")).collect()}
    got = {r.k: (r.median, r["count"]) for r in S.exact_medians(rows, ("k",)).collect()}
    assert want.pop("none") == (None, 0) and got.keys() == want.keys()
    for k, (median, n) in want.items():
        assert got[k] == (pytest.approx(median), n)


def test_outages_at_the_limits(spark):
    now = datetime(2025, 11, 1, 12)
    def rows(device, *seconds):
        return [("SOUND", None, now - timedelta(seconds=s), device, "t", 0, 0, now) for s in seconds]
    readings = spark.createDataFrame([*rows("a", 7300, 7300, 7240, 7179, 3601, 3599, 60), *rows("b", 60.5, -5), *rows("c", -1)],
                                     SCHEMAS["readings"])
    got = S.outages(readings, "2025-11-01 12:00:00").orderBy("device_id", "last_seen").collect()
    ago = [(r.device_id, *((now - t).total_seconds() if t else None for t in (r.last_seen, r.back_at)), r.silent_us / 1e6) for r in got]
    assert ago == [("a", 7240, 7179, 61), ("a", 7179, 3601, 3578), ("a", 3599, 60, 3539), ("b", 60.5, None, 60.5)]
