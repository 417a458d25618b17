"""What came close to a device, and how loud it was meanwhile."""

from datetime import datetime, timedelta

from cadence.operators import series as S
from cadence.plans import sensors as P
from cadence.sources.tables import SCHEMAS
from oracle import compare

START = datetime(2025, 11, 1, 12)


def test_equal_sql(spark, sf001, odd, duck001, duck_odd):
    for folder, con in ((sf001, duck001), (odd, duck_odd)):
        compare(P.close_passes(spark, folder), con, P.CLOSE_PASSES_SQL)


def test_passes_of_one_device(spark):
    """The nearest reading of a second counts, sounds beyond a pass don't, and silence doesn't end it."""
    distances = [(0, 31), (2, 30), (2, 90), (3, 12), (900, 5), (901, 30.5), (905, 30), (910, None), (911, float("nan"))]
    sounds = [(1, 99), (2, 40), (500, 70), (901, 98), (906, 97)]
    rows = [(kind, v if v is None else float(v), START + timedelta(seconds=s), "a", "t", 0, 0, START)
            for kind, values in (("DISTANCE", distances), ("SOUND", sounds), ("distance", [(904, 1)])) for s, v in values]
    readings = spark.createDataFrame(rows + rows[:3], SCHEMAS["readings"])
    got = S.close_passes(readings).orderBy("start_ts").collect()
    assert [((r.start_ts - START).seconds, (r.end_ts - START).seconds, r.seconds, r.nearest, r.loudest) for r in got] == \
        [(2, 900, 3, 5.0, 70.0), (905, 905, 1, 30.0, None)]
    assert S.close_passes(readings.limit(0)).count() == 0
