"""A plain-Python statement of the delivered-text parsing rules, value by
value, used to check the Spark expressions on whole tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

MISSING = {"", "NA", "N/A", "null", "NULL", "NaN", "nan", "None"}

YMD_FORMATS = ["%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M",
               "%Y-%m-%dT%H:%M:%S"]
SLASH_FORMATS = ["%m/%d/%Y", "%m/%d/%Y %H:%M", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y %I:%M %p",
                 "%m/%d/%Y %I:%M:%S %p"]


def _strptime_any(text, formats):
    for f in formats:
        try:
            return dt.datetime.strptime(text, f)
        except ValueError:
            continue
    return None


def parse_datetime(value):
    if value is None or value in MISSING:
        return None
    s = value.strip()
    for suffix in (" UTC", "UTC", "Z"):
        if s.endswith(suffix):
            s = s[: -len(suffix)].rstrip()
            break
    s = re.sub(r"([+-]\d{2}:?\d{2})$", lambda m: "" if ":" in s[:-len(m.group(1))] else m.group(1), s)
    s = re.sub(r"(:\d{2})\.\d+$", r"\1", s)
    if re.match(r"^\d{4}-", s):
        return _strptime_any(s, YMD_FORMATS)
    if re.match(r"^\d{1,2}/\d{1,2}/\d{4}", s):
        got = _strptime_any(s, SLASH_FORMATS)
        if got is None:
            a, b, rest = s.split("/", 2)
            got = _strptime_any(f"{b}/{a}/{rest}", SLASH_FORMATS)
        return got
    return None


def parse_date(value):
    got = parse_datetime(value)
    return got.date() if got else None


def parse_integer(value):
    if value is None or value in MISSING:
        return None
    try:
        d = Decimal(value.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or "e" in value.lower():
        return None
    return int(d) if d == d.to_integral_value() else None


def parse_money(value):
    if value is None or value in MISSING:
        return None
    try:
        d = Decimal(value.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or "e" in value.lower():
        return None
    return d.quantize(Decimal("0.000001"))


def clean_text(value, keep=()):
    if value is None or (value in MISSING and value not in keep):
        return None
    return value
