"""A record-at-a-time model of the quality job, written for clarity and used only to check the Spark
operators on small inputs.  It walks each log partition in offset order for the watermark and all
records in arrival order for the dedup, exactly as the rules are stated."""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = ["event_id", "user_id", "product_id", "event_type", "event_time", "channel", "device_type",
          "page_id"]
ALLOWED = {"view", "click", "cart", "purchase", "order", "pay"}
JAVA_WS = set(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f        "
              "      　")
STRICT = re.compile(r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                    r"(?:([Zz])|([+-])(\d{2}):(\d{2})(?::(\d{2}))?)")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def _scalar_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return v


def parse(value):
    """(ok, fields dict) with last-wins keys and scalars as text."""
    if value is None:
        return False, None
    try:
        obj = json.loads(value, object_pairs_hook=lambda pairs: dict(pairs), parse_constant=_reject_constant)
    except Exception:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if isinstance(v, (dict, list)):
            return False, None
        out[f] = None if v is None else _scalar_text(v)
    return True, out


def blank(s):
    return s is None or all(c in JAVA_WS for c in s)


def utf16_len(s):
    return len(s.encode("utf-16-be")) // 2


def strict_micros(text):
    """Epoch microseconds of a strict ISO-8601 date-time with offset, else None."""
    if text is None:
        return None
    m = STRICT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, z, sign, oh, om, osec = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int(((frac or "") + "000000")[:6])
    offset = 0
    if not z:
        offset = int(oh) * 3600 + int(om) * 60 + int(osec or 0)
        if sign == "-":
            offset = -offset
    delta = base - EPOCH
    return (delta.days * 86400 + delta.seconds - offset) * 1_000_000 + micros


def validate(value, observed_us, slack_ms=300_000, max_len=256):
    ok, f = parse(value)
    if not ok:
        return "MALFORMED_JSON", None, None
    for name in FIELDS:
        if blank(f[name]):
            return "MISSING_REQUIRED_FIELD", f, None
        if utf16_len(f[name]) > max_len:
            return "FIELD_TOO_LONG", f, None
    if f["event_type"] not in ALLOWED:
        return "INVALID_EVENT_TYPE", f, None
    ts = strict_micros(f["event_time"])
    if ts is None:
        return "INVALID_EVENT_TIME", f, None
    if ts > observed_us + slack_ms * 1000:
        return "FUTURE_EVENT_TIME", f, None
    return None, f, ts


def route_all(records, delay_ms=10_000, ttl_ms=86_400_000):
    """records: iterable of (partition, offset, observed_us, value).  Returns {(p, o): row dict}."""
    out = {}
    valid = {}
    for p, o, obs, value in records:
        reason, f, ts = validate(value, obs)
        out[(p, o)] = {"route": "dlq" if reason else None, "reason_code": reason,
                       "event_id": f["event_id"] if f else None, "watermark": None, "lateness_ms": None,
                       "observed_us": obs, "fields": f, "event_us": ts}
        if reason is None:
            valid[(p, o)] = ts
    # watermark per partition in offset order
    by_part = {}
    for (p, o) in valid:
        by_part.setdefault(p, []).append(o)
    on_time = []
    for p, offsets in by_part.items():
        best = None
        for o in sorted(offsets):
            ms = valid[(p, o)] // 1000
            wm = None if best is None else best - delay_ms - 1
            row = out[(p, o)]
            if wm is not None and ms <= wm:
                row["route"] = "late"
                row["watermark"] = wm
                row["lateness_ms"] = wm - ms
            else:
                on_time.append((row["observed_us"], p, o))
            best = ms if best is None else max(best, ms)
    last_accepted = {}
    for obs, p, o in sorted(on_time):
        row = out[(p, o)]
        eid = row["event_id"]
        prev = last_accepted.get(eid)
        if prev is not None and obs - prev < ttl_ms * 1000:
            row["route"] = "dlq"
            row["reason_code"] = "DUPLICATE_EVENT"
        else:
            row["route"] = "clean"
            last_accepted[eid] = obs
    return out
