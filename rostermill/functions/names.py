"""Name and subject expressions for report rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostermill.functions.text import blank_to_null, col_, strip

ENGLISH, MATH = "English", "Math"


def full_name(last, first) -> Column:
    """``Last, First``; one part alone if the other is missing; null if both are. Parts are stripped."""
    return F.nullif(F.concat_ws(", ", blank_to_null(last), blank_to_null(first)), F.lit(""))


def norm_level(level) -> Column:
    """Level code stripped and upper-cased; blank becomes null."""
    return F.upper(blank_to_null(level))


def subject_code(level) -> Column:
    """``E`` when the normalised level starts with E, else ``M`` (a null level counts as not E)."""
    lv = F.upper(strip(col_(level)))
    return F.when(F.coalesce(lv.startswith("E"), F.lit(False)), F.lit("E")).otherwise(F.lit("M"))


def subject_from_level(level) -> Column:
    return F.when(subject_code(level) == "E", F.lit(ENGLISH)).otherwise(F.lit(MATH))
