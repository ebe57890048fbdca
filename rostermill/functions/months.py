"""Report month from a report's file name.

The month is the first of the twelve English month abbreviations, tried in calendar order, that
occurs anywhere in the upper-cased base name (so ``JUNE`` and ``SEPT`` count). The year is 2000
plus the last two digits of the base name, which must end in at least four digits (an ``MMDDYY``
stamp). Raw December sheets carry the following January's stamp; ``december_rollover`` moves them
back a year without renaming anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostermill.functions.text import col_

# Month abbreviations in calendar order; the first one found in the name wins.
MONTH_TOKENS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def base_name(file_name) -> Column:
    """File name without its final extension (no regular expression: cut at the last dot)."""
    f = col_(file_name)
    dot = F.locate(".", F.reverse(f))
    return F.when(dot > 0, f.substr(F.lit(1), F.length(f) - dot)).otherwise(f)


def month_no(file_name) -> Column:
    """1-12 for the first month token (in calendar order) found in the upper-cased base name."""
    name = F.upper(base_name(file_name))
    hit = F.array_position(F.array(*[F.instr(name, t) > 0 for t in MONTH_TOKENS]), True)
    return F.when(hit > 0, hit.cast("int"))


def stamp_year(file_name) -> Column:
    """2000 plus the last two digits, when the base name ends in at least four digits."""
    tail = F.substring(base_name(file_name), -4, 4)
    return F.when(tail.rlike("^[0-9]{4}$"), F.substring(tail, 3, 2).cast("int") + 2000)


def stamp_parts(file_name) -> tuple[Column, Column, Column]:
    """(month_no, year, report_month); all null when either part cannot be read."""
    m = month_no(file_name)
    y = stamp_year(file_name)
    ok = m.isNotNull() & y.isNotNull()
    return (F.when(ok, m), F.when(ok, y), F.make_date(y, m, F.lit(1)))


def rolled_month(file_name, stamp_month, rollover: Column | bool) -> Column:
    """Shift December back one year where ``rollover`` holds (raw sheets), else keep the stamp."""
    roll = F.lit(rollover) if isinstance(rollover, bool) else rollover
    sm = col_(stamp_month)
    return F.add_months(sm, F.when(roll & (F.month(sm) == 12), F.lit(-12)).otherwise(F.lit(0)))


def report_month(file_name, rollover_for_xlsx: bool = True) -> Column:
    """Report month of a file, with the December rollover applied to ``.xlsx`` names."""
    m = month_no(file_name)
    y = stamp_year(file_name)
    roll = col_(file_name).endswith(".xlsx") & F.lit(rollover_for_xlsx) & (m == 12)
    return F.make_date(y - F.when(roll, 1).otherwise(0), m, F.lit(1))
