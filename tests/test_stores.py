"""Sensor stores: first-arrival merge is idempotent; the date-split store replaces only given dates."""

from datetime import datetime

from pyspark.sql import functions as F

from cadence.sources import stores as ST
from cadence.sources.tables import SCHEMAS, load_table


def test_merge_keeps_first_arrival_and_is_idempotent(spark, sf001):
    readings = load_table(spark, sf001, "readings")
    once = ST.merge_first_arrival(readings)
    twice = ST.merge_first_arrival(once.select(*ST.READINGS_COLUMNS))
    assert once.count() == readings.select(*ST.IDENTITY).distinct().count()
    cols = sorted(once.columns)
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
    doubled = ST.merge_first_arrival(readings.unionByName(readings))
    assert sorted(map(tuple, doubled.select(cols).collect())) == sorted(map(tuple, once.select(cols).collect()))
    first = readings.groupBy(*ST.IDENTITY).agg(F.min("received_at").alias("first"))
    joined = once.join(first, ST.IDENTITY)
    assert joined.filter(F.col("first") != F.col("received_at")).count() == 0


def test_date_store_rewrites_only_present_dates(spark, tmp_path):
    path = str(tmp_path / "by_date")
    row = lambda day, v: ("SOUND", v, datetime(2025, 10, day, 12), "d", "t", 0, day * 10 + int(v), datetime(2025, 10, day, 12))
    first = spark.createDataFrame([row(27, 1.0), row(28, 2.0)], SCHEMAS["readings"])
    ST.write_by_event_date(first, path)
    update = spark.createDataFrame([row(28, 5.0), row(29, 6.0)], SCHEMAS["readings"])
    ST.write_by_event_date(update, path)
    back = ST.read_by_event_date(spark, path)
    assert sorted((str(r.event_date), r.value) for r in back.collect()) == [
        ("2025-10-27", 1.0), ("2025-10-28", 5.0), ("2025-10-29", 6.0)]
    pruned = back.filter(F.col("event_date") == "2025-10-29")
    assert "PartitionFilters: [isnotnull(event_date" in pruned._jdf.queryExecution().executedPlan().toString()
