"""Plain-Python statements of the message rules, used as the expected side
of tests.  They follow the written rules, not the Spark code."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone
from decimal import Decimal

FIELDS = ["id_casa", "consumo_kwh", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh"]
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*$")
SPECIAL = re.compile(r"^\s*(NaN|[+-]?Infinity)\s*$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """(ok, value): JSON with trailing text ignored and NaN refused."""
    if text is None:
        return False, None
    s = text.lstrip(" \t\r\n")
    try:
        value, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(s)
    except (ValueError, RecursionError):
        return False, None
    return True, value


def number_text(x):
    if isinstance(x, int):
        return str(x)
    d = Decimal(repr(x)) if isinstance(x, float) else Decimal(x)
    d = d.normalize()
    text = format(d, "f")
    return text


def type_field(key, x):
    """(ok, typed)."""
    if x is None:
        return True, None
    if key == "id_casa":
        if isinstance(x, bool):
            return True, "true" if x else "false"
        if isinstance(x, str):
            return True, x
        if isinstance(x, (int, float)):
            return True, number_text(x)
        return False, None
    if key == "placas":
        if isinstance(x, bool):
            return True, x
        if isinstance(x, str):
            w = x.strip().lower()
            if w in ("true", "t", "yes", "y", "1"):
                return True, True
            if w in ("false", "f", "no", "n", "0"):
                return True, False
        return False, None
    if isinstance(x, bool):
        return False, None
    if isinstance(x, (int, float)):
        return True, float(x)
    if isinstance(x, str) and (NUMBER.match(x) or SPECIAL.match(x)):
        s = x.strip().rstrip("dDfF") if NUMBER.match(x) else x.strip()
        return True, float(s)
    return False, None


def event_time(text):
    if not isinstance(text, str) or not TIME.match(text):
        return None
    try:
        t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def validate(text):
    """(reason, typed dict, event_ts) for one message text."""
    ok, obj = parse(text)
    if not ok:
        return "malformed_json", None, None
    if not isinstance(obj, dict):
        return "not_object", None, None
    if not obj:
        return "empty", None, None
    if any(k not in obj for k in FIELDS):
        return "missing_key", None, None
    typed = {}
    for k in FIELDS:
        good, v = type_field(k, obj[k])
        if not good:
            return "bad_type", None, None
        typed[k] = v
    return None, typed, event_time(obj.get("fecha"))


def same_double(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
