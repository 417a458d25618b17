"""Brute-force, row-at-a-time Python versions of the decoders, used only to check the Spark jobs."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

INT_RE = re.compile(r"[+-]?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO_RE = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)([+-]\d{2}:\d{2})?")


def utf8(b):
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def strict_int(s):
    if s is None:
        return None
    s = s.strip()
    if not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def json_obj(b):
    s = utf8(b)
    if s is None:
        return None
    try:
        o = json.loads(s)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def numeric(v):
    if is_num(v):
        return float(v)
    if isinstance(v, str) and NUM_RE.fullmatch(v.strip()):
        return float(v.strip())
    return None


def parse_line(raw):
    line = bytes(raw).decode("utf-8", errors="ignore").strip()
    if "," not in line:
        return None
    head, rest = line.split(",", 1)
    v = strict_int(rest)
    return None if v is None else (head, v)


def aliased(o):
    t = o.get("type")
    st = t if isinstance(t, str) and t != "" else (o.get("sensor") if isinstance(o.get("sensor"), str) else None)
    v = o.get("value")
    if st not in ("SOUND", "DISTANCE") or not is_num(v):
        return None
    ts = o.get("ts")
    if ts is not None and not isinstance(ts, str):
        ts = json.dumps(ts)
    return st, float(v), ts


def wide(o):
    if "type" in o and not isinstance(o["type"], str):
        return None
    t = o.get("type", "").upper()
    if "value" in o:
        v = numeric(o["value"])
        if v is None:
            return None
    else:
        v = 0.0
    if t == "SOUND":
        return t, v, None
    if t == "DISTANCE":
        return t, None, v
    out = []
    for a, b in (("sound_level", "SOUND"), ("distance", "DISTANCE")):
        if a in o or b in o:
            x = numeric(o[a] if a in o else o[b])
            if x is None:
                return None
            out.append(x)
        else:
            out.append(None)
    return t, out[0], out[1]


def local(ts_utc, tz):
    return ts_utc.astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def wallclock(o, fallback):
    ts = o.get("ts")
    if isinstance(ts, str) and ts:
        s = ts.replace("Z", "").replace("+00:00", "").split("+")[0]
        m = ISO_RE.fullmatch(s)
        if m:
            try:
                return datetime.fromisoformat(m.group(1)).replace(microsecond=0)
            except ValueError:
                pass
    return fallback.replace(microsecond=0)


def zoned(o, fallback, tz):
    if "ts" not in o:
        return fallback
    ts = o["ts"]
    if not isinstance(ts, str):
        return None
    s = ts.replace("Z", "").replace("+00:00+00:00", "+00:00")
    m = ISO_RE.fullmatch(s)
    if not m:
        return None
    try:
        wall = datetime.fromisoformat(m.group(1))
    except ValueError:
        return None
    if not m.group(3):
        return wall
    sign = -1 if m.group(3)[0] == "-" else 1
    off = timedelta(minutes=sign * (int(m.group(3)[1:3]) * 60 + int(m.group(3)[4:6])))
    return local(wall.replace(tzinfo=timezone(off)), tz)
