"""Text normalisation expressions.

Spark's ``trim`` only removes spaces, while report cells carry tabs, newlines and no-break spaces,
so stripping uses a Unicode-aware regular expression anchored with ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, in code-point order: TAB, LF, VT, FF, CR, SPACE, NEL, NO-BREAK
# SPACE, OGHAM SPACE MARK, EN QUAD through HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK
# SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE. Trimming with this set avoids a regex engine.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
BOM = "\ufeff"
_RUNS = r"(?U)\s+"

# Words that mean "no value" when a cell holds them as text.
TEXTUAL_NULLS = ["NAN", "NONE", "NULL"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space at both ends; inner white space and null stay."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def strip_bom(c) -> Column:
    """Remove a leading byte-order mark and surrounding Unicode white space."""
    return F.rtrim(F.ltrim(col_(c), F.lit(WHITE_SPACE + BOM)), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """Null when the text is empty after stripping; otherwise the stripped text."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def is_blank(c) -> Column:
    """True for null, empty-after-strip, or a textual null word in any case."""
    s = F.upper(strip(col_(c).cast("string")))
    return col_(c).isNull() | (s == "") | s.isin(*TEXTUAL_NULLS)


def match_key(c) -> Column:
    """Tolerant comparison key: null as empty, runs of white space as one space, stripped, lower-cased."""
    s = F.regexp_replace(F.coalesce(col_(c), F.lit("")), _RUNS, " ")
    return F.lower(strip(s))


def whole_number(c) -> Column:
    """Read text such as ``12`` or ``12.0`` (white space allowed) as a bigint; other text is null."""
    s = strip(col_(c).cast("string"))
    ok = s.rlike(r"^[+-]?[0-9]+(\.0*)?\z")
    return F.when(ok, F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def digits_only(c) -> Column:
    return F.regexp_replace(col_(c), r"[^0-9]", "")
