"""Column expressions that type the ledger's text fields.

Every function returns a Spark ``Column`` made of built-in expressions, so the
parsing runs inside whole-stage code generation and never fails a job on bad
text: a value that does not fit becomes NULL.  The regular expressions gate the
shape first because Spark's own parsers are more lenient than the layer
contracts (they accept signs, five-digit years, thousands separators in some
modes, and surrounding whitespace).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import AMOUNT_TYPE, TEXT_LIMIT

# Day first, one- or two-digit day and month, four-digit year: '1/2/2023' is 1 February.
DAY_FIRST = "d/M/yyyy"
MONTH_FIRST = "M/d/yyyy"

# An optionally signed decimal numeral: digits with at most one point.
AMOUNT_SHAPE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# ISO-style date text: yyyy, yyyy-M or yyyy-M-d, the last optionally followed by
# 'T' or a blank and anything (a time of day).
ISO_DATE_SHAPE = r"(?s)\A[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pattern_shape(pattern: str) -> str:
    """A regular expression accepting exactly the text layouts a date pattern allows.

    Day and month letters take one or two digits, a run of four ``y`` four digits,
    a run of two ``y`` two digits; every other character stands for itself.
    """
    parts = []
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", pattern):
        token = run.group(0)
        letter = token[0]
        if letter in "dM":
            parts.append("[0-9]{1,2}")
        elif letter in "yu":
            parts.append("[0-9]{%d}" % len(token) if len(token) in (2, 4) else "[0-9]{4}")
        elif letter.isalpha():
            raise ValueError(f"unsupported letter {letter!r} in date pattern {pattern!r}")
        else:
            parts.append(re.escape(token))
    return r"\A" + "".join(parts) + r"\z"


def parse_ledger_date(c: Column | str, pattern: str = DAY_FIRST) -> Column:
    """Date from text of the exact layout ``pattern`` that names a real day, else NULL.

    No blanks are trimmed: ' 1/2/2023 ' is NULL, as are '1/2/23', '31/2/2023' and
    '2023-06-05' under the default day-first pattern.
    """
    c = _col(c)
    return F.when(c.rlike(pattern_shape(pattern)), F.try_to_date(c, pattern))


def parse_amount(c: Column | str) -> Column:
    """Exact DECIMAL(18,2) from an optionally signed decimal numeral, else NULL.

    Surrounding blanks are ignored; rounding is half away from zero ('10.005' is
    10.01).  Thousands separators, currency marks and words give NULL, and so
    does a numeral too large for the type.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_SHAPE), t.try_cast(AMOUNT_TYPE))


def coerce_iso_date(c: Column | str) -> Column:
    """Date from ISO-style text without a pattern, as ``to_date(col)`` reads it, else NULL.

    Accepts yyyy, yyyy-M and yyyy-M-d (optionally followed by a time) after
    trimming blanks; day-first text is NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t))


def lower_type(c: Column | str) -> Column:
    """Lower-cased transaction type; blanks and unknown values are kept as they are."""
    return F.lower(_col(c))


def is_bad(raw: Column | str, parsed: Column) -> Column:
    """True where the raw text is present but does not parse (an empty string counts)."""
    return _col(raw).isNotNull() & parsed.isNull()


def is_overlong(c: Column | str, limit: int = TEXT_LIMIT) -> Column:
    """True where the text has more than ``limit`` characters (code points, not bytes)."""
    return F.coalesce(F.length(_col(c)) > F.lit(limit), F.lit(False))


def any_overlong(columns, limit: int = TEXT_LIMIT) -> Column:
    """True where any of ``columns`` is longer than ``limit`` characters."""
    flags = [is_overlong(c, limit) for c in columns]
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight(day: Column | str, plus_days: int = 0) -> Column:
    """00:00 UTC of a date (plus ``plus_days`` days) as a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds((F.unix_date(_col(day)) + F.lit(plus_days)).cast("long") * F.lit(86400))
