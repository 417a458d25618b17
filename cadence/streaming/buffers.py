"""Bounded buffers as pandas helpers, used per key inside streaming state functions.

Arrival order is (arrival_us, partition, offset). A message seen twice has the same order key;
buffers keep one row per (partition, offset).
"""

from __future__ import annotations

import numpy as np
import pandas as pd

ORDER = ["arrival_us", "partition", "offset"]


def latest(events: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` latest distinct messages in arrival order, oldest first."""
    if events.empty:
        return events
    distinct = events.drop_duplicates(subset=["partition", "offset"], keep="last")
    return distinct.sort_values(ORDER, kind="mergesort").tail(n)


def latest_per_key(events: pd.DataFrame, keys: list[str], n: int) -> pd.DataFrame:
    """Per key, the ``n`` latest distinct messages (keys may be null)."""
    if events.empty:
        return events
    distinct = events.drop_duplicates(subset=keys + ["partition", "offset"], keep="last")
    ordered = distinct.sort_values(ORDER, kind="mergesort")
    return ordered.groupby(keys, dropna=False, sort=False).tail(n)


def fill_events(events: pd.DataFrame, n: int, channels: tuple[str, ...], keys: list[str] | None = None) -> pd.DataFrame:
    """Messages that still decide a forward-filled buffer of ``n`` points, per key.

    Keeps each key's ``n`` latest messages plus, for each channel, the latest older message that
    set it: everything else is superseded whatever arrives later.
    """
    if events.empty:
        return events
    keys = keys or []
    ordered = (events.drop_duplicates(subset=keys + ["partition", "offset"], keep="last")
               .sort_values(keys + ORDER, kind="mergesort"))
    if keys:
        from_end = ordered.groupby(keys, dropna=False, sort=False).cumcount(ascending=False).to_numpy()
    else:
        from_end = np.arange(len(ordered))[::-1]
    recent = from_end < n
    keep = recent.copy()
    older = ordered[~recent]
    for c in channels:
        setters = older[older[c].notna()]
        if len(setters):
            last = setters.groupby(keys, dropna=False, sort=False).tail(1) if keys else setters.tail(1)
            keep |= ordered.index.isin(last.index)
    return ordered[keep]


def fill_points(events: pd.DataFrame, n: int, channels: tuple[str, ...], initial: float = 0.0) -> pd.DataFrame:
    """Forward-fill the channels over ordered events and return the last ``n`` points."""
    ordered = events.sort_values(ORDER, kind="mergesort")
    filled = ordered[list(channels)].ffill().fillna(initial)
    out = ordered.drop(columns=list(channels)).join(filled)
    return out.tail(n)


def breach_stats(arrival_us: np.ndarray, volume: np.ndarray, threshold: float) -> tuple[int, int, float]:
    """(runs above threshold, summed run duration in us, percent of the span) over ordered rows."""
    if len(arrival_us) == 0:
        return 0, 0, 0.0
    above = volume > threshold
    prev = np.concatenate([[False], above[:-1]])
    nxt = np.concatenate([above[1:], [False]])
    starts = arrival_us[above & ~prev]
    ends = arrival_us[above & ~nxt]
    duration = int((ends - starts).sum())
    span = int(arrival_us[-1] - arrival_us[0])
    return int(len(starts)), duration, (duration * 100.0 / span) if span > 0 else 0.0
