"""Date-text parsing with the accepted load formats.

Accepted, each matched against the whole untrimmed text with ASCII digits:
``YYYY-MM-DD`` optionally followed by white space and ``HH:MM:SS``; ``M/D/YY``; ``M/D/YYYY``.
Two-digit years 70-99 are 19xx and 00-69 are 20xx. A well-formed but impossible date (2/30/15)
and every other text give null. Callers may add patterns of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostermill.functions.text import col_, strip

ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(\s+[0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
MDY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
MDY4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Two-digit years at or above this value belong to the 1900s.
YY_PIVOT = 70


@dataclass(frozen=True)
class DatePattern:
    """A regular expression whose groups give (year, month, day) in the order named."""
    regex: str
    year_group: int
    month_group: int
    day_group: int
    two_digit_year: bool = False


DEFAULT_PATTERNS = (
    DatePattern(ISO, 1, 2, 3),
    DatePattern(MDY2, 3, 1, 2, two_digit_year=True),
    DatePattern(MDY4, 3, 1, 2),
)


def _date_from(raw: Column, p: DatePattern) -> Column:
    y = F.regexp_extract(raw, p.regex, p.year_group).cast("int")
    if p.two_digit_year:
        y = F.when(y >= YY_PIVOT, y + 1900).otherwise(y + 2000)
    m = F.regexp_extract(raw, p.regex, p.month_group).cast("int")
    d = F.regexp_extract(raw, p.regex, p.day_group).cast("int")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.try_to_date(text, "yyyy-MM-dd")


def date_status(c, patterns=DEFAULT_PATTERNS) -> Column:
    """One of ``blank``, ``parsed``, ``impossible``, ``unrecognised`` for raw date text."""
    raw = col_(c)
    blank = raw.isNull() | (strip(raw) == "")
    expr = F.when(blank, F.lit("blank"))
    for p in patterns:
        expr = expr.when(raw.rlike(p.regex),
                         F.when(_date_from(raw, p).isNotNull(), F.lit("parsed")).otherwise(F.lit("impossible")))
    return expr.otherwise(F.lit("unrecognised"))


def parse_date(c, patterns=DEFAULT_PATTERNS) -> Column:
    """The parsed date, or null for blank, impossible or unrecognised text."""
    raw = col_(c)
    expr = F.when(raw.isNull() | (strip(raw) == ""), F.lit(None).cast("date"))
    for p in patterns:
        expr = expr.when(raw.rlike(p.regex), _date_from(raw, p))
    return expr.otherwise(F.lit(None).cast("date"))


def reparse_date(c, old, patterns=DEFAULT_PATTERNS) -> Column:
    """Backfill rule: blank gives null, accepted text gives its date, anything else keeps ``old``."""
    raw = col_(c)
    status = date_status(raw, patterns)
    return (F.when(status == "blank", F.lit(None).cast("date"))
            .when(status == "parsed", parse_date(raw, patterns))
            .otherwise(col_(old)))
