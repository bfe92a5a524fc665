"""A plain-Python statement of the staging load rules, used as the expected
result for the Spark loads on small inputs."""

from __future__ import annotations

import datetime
import decimal
import json
import re

EVENT_COLUMNS = [
    ("artist", "string", 256), ("auth", "string", 256), ("firstName", "string", 256), ("gender", "string", 1),
    ("itemInSession", "int", None), ("lastName", "string", 256), ("length", "double", None),
    ("level", "string", 10), ("location", "string", 256), ("method", "string", 256), ("page", "string", 256),
    ("registration", "double", None), ("sessionId", "int", None), ("song", "string", 256),
    ("status", "int", None), ("ts", "ts", None), ("userAgent", "string", 256), ("userId", "int", None),
]
SONG_COLUMNS = [
    ("num_songs", "int", None), ("artist_id", "string", 256), ("artist_latitude", "dec10_6", None),
    ("artist_longitude", "dec10_6", None), ("artist_location", "string", 256), ("artist_name", "string", 256),
    ("song_id", "string", 256), ("title", "string", 256), ("duration", "dec18_0", None), ("year", "int", None),
]

_INT = re.compile(r"^\s*[+-]?\d+\s*$")


class Reject(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("repeated key")
    return dict(pairs)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    if isinstance(v, decimal.Decimal):
        s = format(v.normalize(), "f")
        return s
    return str(v)


def _cut(s, width):
    b = s.encode("utf-8")
    if len(b) <= width:
        return s
    return b[:width].decode("utf-8", errors="ignore")


def _convert(v, kind, width):
    s = _text(v)
    if s is None or re.fullmatch(r"\s*", s):
        return None
    if kind == "string":
        return _cut(s, width)
    if kind in ("int", "ts"):
        if not _INT.match(s):
            raise Reject("not an integer")
        n = int(s)
        if kind == "int" and not (-(2**31) <= n < 2**31):
            raise Reject("int overflow")
        if kind == "ts":
            return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=n)
        return n
    if kind == "double":
        try:
            return float(s)
        except ValueError as e:
            raise Reject("not a number") from e
    if kind.startswith("dec"):
        p, sc = (10, 6) if kind == "dec10_6" else (18, 0)
        try:
            d = decimal.Decimal(s.strip())
        except decimal.InvalidOperation as e:
            raise Reject("not a number") from e
        q = d.quantize(decimal.Decimal(1).scaleb(-sc), rounding=decimal.ROUND_DOWN)
        if abs(q) >= decimal.Decimal(10) ** (p - sc):
            raise Reject("does not fit")
        return q
    raise ValueError(kind)


def classify(text, columns):
    """('blank', None) | ('rejected', None) | ('accepted', tuple of values)."""
    if re.fullmatch(r"\s*", text):
        return "blank", None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_float=decimal.Decimal)
        if not isinstance(obj, dict):
            raise Reject("not an object")
        return "accepted", tuple(_convert(obj.get(name), kind, width) for name, kind, width in columns)
    except (Reject, ValueError):
        return "rejected", None
