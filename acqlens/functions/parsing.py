"""Parsing of delivered CSV text into typed values.

All parsing is built from Spark's built-in expressions, so it runs inside
whole-stage code generation on the executors:

* missing-value tokens become NULL;
* numbers ignore surrounding white space; integer columns accept only
  integral values (``174.0`` is 174), money is DECIMAL(18,6);
* dates and date-times come in mixed forms.  A trailing zone (`` UTC``,
  ``Z``, ``+hh:mm``) is dropped and the wall clock kept.  Year-month-day is
  read first (time after a space or ``T``), then month/day/year with an
  optional 24-hour or AM/PM time, and day/month/year only when the value
  cannot be month first.  Impossible dates and junk are NULL.  Timestamps are
  cut to the whole second and carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

# Field texts that mean "no value" in delivered files.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "None"]

MONEY_TYPE = DecimalType(18, 6)

# year-month-day, optional time after a space or 'T', optional fraction
_YMD = (r"^(\d{4})-(\d{1,2})-(\d{1,2})"
        r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?)?$")
# a/b/yyyy, optional time, optional AM/PM marker
_SLASHED = (r"^(\d{1,2})/(\d{1,2})/(\d{4})"
            r"(?:\s+(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(?:\s*([AaPp][Mm]))?)?$")
# a zone at the end: " UTC", "Z", or an offset after a time or a whole date
_ZONE_WORD = r"(?i)\s*(?:UTC|GMT|Z)$"
_ZONE_OFFSET = (r"(\d:\d{2}(?::\d{2}(?:\.\d+)?)?|^\d{4}-\d{1,2}-\d{1,2}|^\d{1,2}/\d{1,2}/\d{4})"
                r"\s*[+-]\d{2}:?\d{2}$")


def is_missing_token(text: Column, keep=()) -> Column:
    tokens = [t for t in MISSING_TOKENS if t not in keep]
    return text.isNull() | text.isin(tokens)


def clean_text(text: Column, keep=()) -> Column:
    """Field text with missing tokens as NULL; other text kept exactly."""
    return F.when(is_missing_token(text, keep), F.lit(None).cast("string")).otherwise(text)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row however often it is used."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_integer(text: Column) -> Column:
    """Integral number as BIGINT, white space ignored; else NULL.

    The text decides: ``174.0`` is integral, ``174.0000001`` is not, and a
    number beyond 64 bits is NULL."""
    whole = F.regexp_extract(_strip(clean_text(text)), r"^([+-]?\d+)(?:\.0*)?$", 1)
    return _once(whole, lambda x: F.when(x != "", x.try_cast(LongType())))


def parse_money(text: Column) -> Column:
    """Decimal amount as DECIMAL(18,6), white space ignored; else NULL."""
    # Only plain decimal notation counts as a number.
    return _once(_strip(clean_text(text)), lambda number: F.when(
        number.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), number.try_cast(MONEY_TYPE)))


def _strip_zone(text: Column) -> Column:
    no_word = F.regexp_replace(_strip(text), _ZONE_WORD, "")
    return F.regexp_replace(no_word, _ZONE_OFFSET, "$1")


def _groups(text: Column, pattern: str, count: int) -> Column:
    """The groups of a text that matches ``pattern``, found in one go; a group
    that took no part is empty.  No group may hold a comma."""
    listed = ",".join(f"${i}" for i in range(1, count + 1))
    return F.split(F.regexp_replace(text, pattern + r"[\s\S]*", listed), ",")


def _int_or(text: Column, default: int) -> Column:
    return F.when(text == "", F.lit(default)).otherwise(text.cast("int"))


def _second(text: Column) -> Column:
    """Seconds of a minute; 60 and more make the whole value NULL."""
    value = _int_or(text, 0)
    return F.when(value < 60, value)


def _year_first(part: Column) -> Column:
    """The timestamp of the groups of ``_YMD``."""
    return F.try_make_timestamp_ntz(
        part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
        _int_or(part[3], 0), _int_or(part[4], 0), _second(part[5]))


def _year_last(part: Column) -> Column:
    """The timestamp of the groups of ``_SLASHED``, month first if it can be."""
    first, second, year = (part[i].cast("int") for i in range(3))
    hour, minute, sec = _int_or(part[3], 0), _int_or(part[4], 0), _second(part[5])
    marker = F.upper(part[6])
    hour24 = (F.when(marker == "", hour)
              .when((hour < 1) | (hour > 12), F.lit(None).cast("int"))
              .when(marker == "AM", hour % 12)
              .otherwise(hour % 12 + 12))
    return F.coalesce(F.try_make_timestamp_ntz(year, first, second, hour24, minute, sec),
                      F.try_make_timestamp_ntz(year, second, first, hour24, minute, sec))


def parse_datetime(text: Column) -> Column:
    """Mixed-format date or date-time text as TIMESTAMP_NTZ, whole seconds."""
    return _once(_strip_zone(clean_text(text)), lambda s: (
        F.when(s.rlike(_YMD), _once(_groups(s, _YMD, 6), _year_first))
        .when(s.rlike(_SLASHED), _once(_groups(s, _SLASHED, 7), _year_last))))


def parse_date(text: Column) -> Column:
    """Mixed-format date text as DATE; a time in it is dropped."""
    return parse_datetime(text).cast("date")
