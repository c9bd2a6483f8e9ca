"""A plain-Python reading of one topic message, used to check the Spark parser row by row."""

from __future__ import annotations

import json
import re

INT32 = (-(2 ** 31), 2 ** 31 - 1)
FIELDS = ["licensePlate", "make", "model"]


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _year(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT32[0] <= v <= INT32[1] else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v, flags=re.ASCII):
        n = int(v)
        return n if INT32[0] <= n <= INT32[1] else None
    return None


def parse(value: bytes | None):
    """(status, oid, licensePlate, make, model, year) for one message value."""
    empty = (None,) * 5
    if value is None:
        return ("deleted",) + empty
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8",) + empty
    try:
        obj = json.loads(text)
    except ValueError:
        return ("bad_json",) + empty
    if not isinstance(obj, dict):
        return ("bad_json",) + empty
    rid = obj.get("_id")
    if isinstance(rid, str):
        oid = rid
    elif isinstance(rid, dict) and isinstance(rid.get("oid"), str):
        oid = rid["oid"]
    else:
        return ("bad_json",) + empty
    return ("ok", oid, *[_text(obj.get(f)) for f in FIELDS], _year(obj.get("year")))
