"""Ordered series keep their rows in the shared scratch folder and need no checkpoint folder of the Spark context."""

from datetime import datetime, timedelta

import pytest

from cadence.plans import sensors as P
from cadence.plans import transport as T
from cadence.sources.tables import SCHEMAS

START = datetime(2025, 10, 29, 8)
SOUND = [1.0, 90.0, 91.0, 5.0, 92.0]


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    """A folder for tables, while the shared folder is known to the session but not to the Spark context."""
    monkeypatch.setattr("cadence.session.checkpoint_root", lambda _: str(tmp_path / "shared"))
    context = spark.sparkContext._jsc.sc()
    known = context.getCheckpointDir()
    getattr(context, "checkpointDir_$eq")(spark._jvm.scala.Option.apply(None))
    yield str(tmp_path / "tables")
    getattr(context, "checkpointDir_$eq")(known)


def levels(spark, folder):
    rows = [(i, START + timedelta(seconds=i), v) for i, v in enumerate([1, 1001, 1002, 5, 1003])]
    spark.createDataFrame(rows, SCHEMAS["volume_readings"]).write.parquet(f"{folder}/volume_readings.parquet")


def readings(spark, folder):
    rows = [("SOUND", v, START + timedelta(seconds=i), "d", "t", 0, i, START) for i, v in enumerate(SOUND)]
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(f"{folder}/readings.parquet")


def lines(spark, folder):
    rows = [("d", i, START, bytearray(f"SOUND,{i}", "ascii")) for i in range(3)]
    spark.createDataFrame(rows, SCHEMAS["serial_lines"]).write.parquet(f"{folder}/serial_lines.parquet")


CASES = {
    "breach_summary": (P.breach_summary, levels, [(2, 1_000_000, 25.0)]),
    "device_daily_breaches": (P.device_daily_breaches, readings, [("d", START.date(), 2, 1_000_000, 25.0)]),
    "device_hourly_breaches": (P.device_hourly_breaches, readings, [("d", START.date(), 8, 2, 1_000_000, 25.0)]),
    "forward_fill": (P.forward_fill, readings, [("d", i + 1, START + timedelta(seconds=i), v, 0.0) for i, v in enumerate(SOUND)]),
    "level_noise_assessment": (P.level_noise_assessment, levels, [(START, 5, 602.4, 2, 1_000_000, 100 / 3600, 0)]),
    "threshold_runs": (P.threshold_runs, levels, [(1, *[START + timedelta(seconds=i) for i in (1, 2)], 2, 1_000_000),
                                            (2, *[START + timedelta(seconds=4)] * 2, 1, 0)]),
    "traffic_lines_to_store": (lambda *a: T.traffic_lines_to_store(*a).select("sensor_type", "value", "kafka_offset"), lines,
                               [("SOUND", float(i), i) for i in range(3)]),
    "volume_history_breaches": (P.volume_history_breaches, levels, [(2, 1_000_000, 25.0)]),
}


@pytest.mark.parametrize("name", CASES)
def test_runs_with_the_folder_of_the_session(spark, tables, name):
    query, write, want = CASES[name]
    write(spark, tables)
    assert sorted(map(tuple, query(spark, tables).collect())) == want


@pytest.fixture
def partitions_unset(spark):
    """A session in which nobody has chosen the number of shuffle partitions."""
    key = "spark.sql.shuffle.partitions"
    chosen = spark.conf.get(key)
    spark.conf.unset(key)
    yield
    spark.conf.set(key, chosen)


LEFT_TO_SPARK = [
    "device_daily_breaches",
    "device_hourly_breaches",
    "forward_fill",
    "level_noise_assessment",
    "threshold_runs",
    "traffic_lines_to_store",
    "volume_history_breaches",
]


@pytest.mark.parametrize("name", LEFT_TO_SPARK)
def test_runs_where_the_number_of_partitions_is_left_to_spark(spark, tables, partitions_unset, name):
    query, write, want = CASES[name]
    write(spark, tables)
    assert sorted(map(tuple, query(spark, tables).collect())) == want
