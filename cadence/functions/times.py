"""Time expressions that do not depend on the session time zone.

Naive (wall clock) values are ``timestamp_ntz``; instants are ``timestamp``. Conversions between
the two always name their zone explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# ISO local date-time with optional fraction (up to microseconds) and optional +hh:mm / -hh:mm offset.
ISO_LOCAL = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
ISO_WITH_OFFSET = rf"^({ISO_LOCAL})([+-]\d{{2}}:\d{{2}})?\z"


def epoch_seconds_to_utc(col: Column) -> Column:
    """Epoch seconds as the UTC wall clock (``timestamp_ntz``)."""
    return F.timestamp_add("SECOND", col, F.expr(EPOCH_NTZ))


def utc_text(epoch_seconds: Column) -> Column:
    """Epoch seconds written as 'yyyy-MM-dd HH:mm:ss' in UTC; null stays null."""
    return F.date_format(epoch_seconds_to_utc(epoch_seconds), "yyyy-MM-dd HH:mm:ss")


def utc_year(epoch_seconds: Column) -> Column:
    return F.year(epoch_seconds_to_utc(epoch_seconds))


def instant_to_local(ts: Column, tz: str) -> Column:
    """An instant (``timestamp``) as the wall clock of zone ``tz`` (``timestamp_ntz``)."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def truncate_to_second(ntz: Column) -> Column:
    """Drop the sub-second part of a wall-clock value."""
    return F.date_format(ntz, "yyyy-MM-dd HH:mm:ss").cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; works for both timestamp kinds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def wallclock_event_time(ts_text: Column, fallback: Column) -> Column:
    """Event time that keeps the written wall clock and ignores any zone.

    Every 'Z' and '+00:00' is removed, the text is cut at the first '+', and a trailing
    '-hh:mm' offset is ignored. The result is truncated to the second. Unreadable, empty or
    missing text gives ``fallback`` truncated to the second.
    """
    cleaned = F.regexp_replace(F.regexp_replace(ts_text, "Z", ""), r"\+00:00", "")
    cut = F.substring_index(cleaned, "+", 1)
    parts = F.regexp_extract(cut, ISO_WITH_OFFSET, 1)
    parsed = F.when(cut.rlike(ISO_WITH_OFFSET), F.regexp_replace(F.substring(parts, 1, 19), "T", " ")
                    .try_cast("timestamp_ntz"))
    return F.coalesce(parsed, truncate_to_second(fallback))


def zoned_event_time(ts_text: Column, tz: str) -> Column:
    """Event time honouring an optional offset, as the wall clock of ``tz``; null when unreadable.

    Every 'Z' is removed and a doubled '+00:00+00:00' is repaired first. Text without an offset is
    taken as written. Fractions are kept.
    """
    cleaned = F.replace(F.regexp_replace(ts_text, "Z", ""), F.lit("+00:00+00:00"), F.lit("+00:00"))
    ok = cleaned.rlike(ISO_WITH_OFFSET)
    wall = F.regexp_replace(F.regexp_extract(cleaned, ISO_WITH_OFFSET, 1), "T", " ").try_cast("timestamp_ntz")
    offset = F.regexp_extract(cleaned, ISO_WITH_OFFSET, 3)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
    as_utc = F.timestamp_add("MINUTE", -minutes, wall)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), as_utc)
    return F.when(ok, F.when(offset == "", wall).otherwise(local))
