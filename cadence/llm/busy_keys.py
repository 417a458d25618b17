"""Joins on keys of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``key`` and in ``held`` how many of ``rows`` have it.

    ``total`` is the number of ``rows``, or an estimate. Keys that hold more than one row in ``SHARE`` are few, so
    their part of ``table`` goes to all tasks and their rows stay where they are; only the others are shuffled.
    """
    busy = F.col("held") * SHARE > max(total, SHARE)
    values = [c for c in table.columns if c not in (key, "held")]
    few = table.filter(busy).select(key, F.struct(*values).alias("__found"))
    looked_up = rows.join(F.broadcast(few), key, "left")
    at_once = looked_up.filter("__found is not null").select(*rows.columns, *(F.col("__found")[c].alias(c) for c in values))
    others = looked_up.filter("__found is null").drop("__found").join(table.filter(~busy).drop("held"), key)
    return at_once.union(others.select(*rows.columns, *values))
