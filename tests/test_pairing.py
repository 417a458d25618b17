"""Pairing sound and distance readings with the nearest in time."""

import random
from datetime import datetime, timedelta

import duckdb
import pandas as pd
import pytest

from cadence.operators import series as S
from cadence.plans import sensors as P
from cadence.sources.tables import SCHEMAS
from oracle import compare

START = datetime(2025, 11, 1, 10)


def reading(kind, seconds, value, device="d", offset=0, received=0):
    return kind, value, START + timedelta(seconds=seconds), device, "t", 0, offset, START + timedelta(seconds=received)


def pairs(spark, rows, **options):
    got = S.nearest_pairs(spark.createDataFrame(rows, SCHEMAS["readings"]), **options)
    return sorted((r.device_id, r.repeat_no, r.sound, r.distance) for r in got.collect())


def test_equals_sql(spark, sf001, odd, duck001, duck_odd):
    for folder, con in ((sf001, duck001), (odd, duck_odd)):
        compare(P.nearest_sensor_pairs(spark, folder), con, P.NEAREST_SENSOR_PAIRS_SQL)


def test_pairs_across_seconds_and_never_twice(spark):
    rows = [reading("SOUND", 0.9, 1.0), reading("DISTANCE", 1.1, 2.0),
            reading("SOUND", 599.5, 3.0), reading("DISTANCE", 600.5, 4.0),  # over the edge of a time slice
            reading("SOUND", 700, 5.0), reading("DISTANCE", 701.000001, 6.0),  # too far apart
            reading("SOUND", 800, 7.0), reading("SOUND", 800.4, 8.0), reading("DISTANCE", 800.5, 9.0),
            reading("DISTANCE", 900, 10.0), reading("SOUND", 900.5, 11.0), reading("DISTANCE", 901, 12.0),
            reading("SOUND", 950, None), reading("DISTANCE", 950, 13.0), reading("sound", 950, 14.0)]
    assert pairs(spark, rows) == [("d", 1, 1.0, 2.0), ("d", 1, 3.0, 4.0), ("d", 1, 8.0, 9.0), ("d", 1, 11.0, 10.0)]
    assert pairs(spark, []) == []


def test_repeats_pair_in_order_of_arrival(spark):
    rows = [reading("SOUND", 5, 2.0, received=9), reading("SOUND", 5, 1.0, received=8), reading("SOUND", 5, 3.0, received=10),
            reading("DISTANCE", 5, 20.0, offset=1), reading("DISTANCE", 5, 10.0, offset=0)]
    assert pairs(spark, rows) == [("d", 1, 1.0, 10.0), ("d", 2, 2.0, 20.0)]


@pytest.mark.parametrize("seed", range(3))
def test_random_times_equal_sql(spark, seed):
    """Fractions of a second, many ties, and slices so short that every row lies near an edge."""
    rng = random.Random(seed)
    rows = [reading(rng.choice(["SOUND", "DISTANCE"]), rng.randrange(0, 400) / 4, float(i), rng.choice("ab"), i, rng.randrange(3))
            for i in range(400)]
    con = duckdb.connect()
    readings = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMAS["readings"].split(", ")])
    con.register("readings", readings)
    compare(S.nearest_pairs(spark.createDataFrame(rows, SCHEMAS["readings"]), slice_seconds=3), con, P.NEAREST_SENSOR_PAIRS_SQL)


def test_tasks_follow_the_number_of_readings(spark):
    rows = spark.createDataFrame([reading("SOUND", i, 1.0, offset=i) for i in range(1000)], SCHEMAS["readings"])
    assert S.nearest_pairs(rows, rows_per_task=10).rdd.getNumPartitions() == 100
