"""The load-file contract: display headers of monthly batch files and their stored column names.

A load file is accepted only when every required header is present and no unknown header appears;
names compare after stripping white space. The check reads only the first record of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.text import strip
from rostermill.operators.common import bounded_broadcast
from rostermill.sources.csv_files import header_records, whole_records

# Student load file: display header and stored column, in file order.
STUDENT_HEADERS = [("First Name", "first_name"), ("Last Name", "last_name"), ("Full Name", "full_name"),
                   ("DOB (MM/DD/YY)", "dob"), ("Address", "address"), ("Tel:", "tel"), ("Source", "source"),
                   ("Email", "email"), ("DOE (Date of Enrollment MM/DD/YY)", "doe"), ("Center", "center")]
STUDENT_PHONE_ALIASES = ["Tel", "Telephone", "Phone", "Phone Number"]
STUDENT_REQUIRED = ["Full Name", "Email"]

# Progress load file: display header and stored column, in file order.
PROGRESS_HEADERS = [("First Name", "first_name"), ("Last Name", "last_name"), ("Full Name", "full_name"),
                    ("Email", "email"), ("Subject", "subject"), ("Cur Wks. Level", "level"), ("lvs", "lvs"),
                    ("Cur Wks. No.", "worksheet_no"), ("Notes", "notes"), ("Date", "date"), ("Center", "center"),
                    ("Student ID", "student_id")]
PROGRESS_OPTIONAL = ["Notes", "Student ID"]


def contract(kind: str) -> tuple[list[str], list[str]]:
    """(required, accepted) header names for ``students`` or ``progress`` files."""
    if kind == "students":
        return STUDENT_REQUIRED, [h for h, _ in STUDENT_HEADERS] + STUDENT_PHONE_ALIASES
    if kind == "progress":
        accepted = [h for h, _ in PROGRESS_HEADERS]
        return [h for h in accepted if h not in PROGRESS_OPTIONAL], accepted
    raise ValueError(f"unknown load file kind {kind!r}")


def check_headers(headers: DataFrame, kind: str, file_col: str = "batch_file") -> DataFrame:
    required, accepted = contract(kind)
    names = F.filter(F.transform("header", lambda h: strip(h)), lambda h: h.isNotNull() & (h != ""))
    def lit(xs):
        return F.array(*[F.lit(x) for x in xs])
    missing = F.array_sort(F.array_except(lit(required), names))
    unknown = F.array_sort(F.array_except(names, lit(accepted)))
    return headers.select(F.col(file_col).alias("batch_file"), F.lit(kind).alias("kind"),
                          missing.alias("missing"), unknown.alias("unknown"),
                          ((F.size(missing) == 0) & (F.size(unknown) == 0)).alias("ok"))


def check_load_headers(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """One row per load file under ``root/batch_file=<name>/``: missing and unknown headers, ok."""
    return check_headers(header_records(spark, root, ["batch_file"]), kind)


class InvalidLoadFile(ValueError):
    """A load file's header breaks the load contract."""


def require_valid(checked: DataFrame) -> None:
    bad = checked.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise InvalidLoadFile("; ".join(f"{r['batch_file']}: missing {r['missing']}, unknown {r['unknown']}"
                                        for r in bad))


def read_load_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Rows of every load file under ``root/batch_file=<name>/``, with ``row_no`` and stored column names.

    Each file's own header tells where its columns are; absent optional ones are null. One file with a
    missing or an unknown header stops the load.
    """
    records = whole_records(spark, root, ["batch_file"])
    heads = records.where(F.col("rec_no") == 0).select(
        "batch_file", F.transform("cells", lambda h: strip(h)).alias("header"))
    require_valid(check_headers(heads, kind))
    rows = records.where(F.col("rec_no") > 0).join(bounded_broadcast(heads), "batch_file")

    def value(header: str, column: str):
        names = [header, *(STUDENT_PHONE_ALIASES if column == "tel" else [])]
        places = [F.nullif(F.array_position("header", F.lit(n)), F.lit(0)) for n in names]
        return F.get("cells", (F.coalesce(*places) - 1).cast("int")).alias(column)

    columns = STUDENT_HEADERS if kind == "students" else PROGRESS_HEADERS
    return rows.select("batch_file", F.col("rec_no").alias("row_no"), *[value(h, c) for h, c in columns])
