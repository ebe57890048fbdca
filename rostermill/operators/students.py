"""Student profiles from reports and batches, and row-level views of the report union.

A profile is keyed by (e-mail, first name, last name) with nulls equal. Each attribute takes its own
first known value in source order, computed with ``min_by`` over a grouped aggregate, which Spark
evaluates partially on the map side, so a key with very many rows never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.window import Window
from pyspark.sql import functions as F

from rostermill.functions import names
from rostermill.functions.dates import date_status
from rostermill.functions.months import report_month
from rostermill.functions.text import blank_to_null, strip
from rostermill.operators import headers as H
from rostermill.operators import ladder as LD
from rostermill.operators.progress import with_center
from rostermill.operators.reports import resolved_rows, union_rows
from rostermill.sources.report_lines import COPY_KEY, FILE_KEY, header_line_no

STUDENT_COLUMNS = ["first_name", "last_name", "full_name", "dob_raw", "address", "tel", "source", "email",
                   "enrollment_date_raw", "center"]


def first_known(value: str | Column, order: Column) -> Column:
    """The value at the smallest ``order`` among rows where it is not null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, F.when(v.isNotNull(), order))


def student_rows(lines: DataFrame, centers: DataFrame, fallback=H.DEFAULT_FALLBACK) -> DataFrame:
    """Report rows usable for the student build (ambiguous raw sheets and incomplete files left out)."""
    rows = resolved_rows(lines, fallback, keep_ambiguous=True)
    rows = rows.where(~(F.col("is_xlsx") & F.col("ambiguous")))
    rows = rows.where(F.size("missing_students") == 0)
    picked = [F.col(f"v_{c}").alias(c)
              for c in ["first_name", "last_name", "dob_raw", "address", "email", "enrollment_date_raw", "tel"]]
    rows = rows.select(*FILE_KEY, "row_no", *picked, "report_month")
    return with_center(rows, centers)


def build_students(lines: DataFrame, centers: DataFrame, month: str | None = None,
                   with_order: bool = False, by_month: bool = False) -> DataFrame:
    """One profile per (email, first, last); ``month`` limits it to reports of that report month.

    ``with_order`` adds ``ord``, the profile's first position in source order, and ``lines``, the number of report lines
    behind it. ``by_month`` makes a profile for each ``report_month`` instead, from the reports of that month alone.
    """
    rows = student_rows(lines, centers)
    if month is not None:
        rows = rows.where(F.col("report_month") == F.lit(month).cast("date"))
    rows = rows.select(
        strip("first_name").alias("first_name"), strip("last_name").alias("last_name"),
        F.lower(strip("email")).alias("email"), strip("tel").alias("tel"),
        "dob_raw", "address", F.col("file_name").alias("source"), "enrollment_date_raw", "center",
        F.struct(F.col("report_month").isNull().alias("a"), F.col("report_month").alias("b"),
                 F.col("folder").alias("c"), F.col("file_name").alias("d"), F.col("row_no").alias("e"))
        .alias("ord"))
    months = ["report_month"] if by_month else []
    prof = rows.withColumns({c: F.col("ord.b") for c in months}).groupBy("email", "first_name", "last_name", *months).agg(
        *[first_known(c, F.col("ord")).alias(c) for c in
          ["dob_raw", "address", "tel", "source", "enrollment_date_raw", "center"]],
        F.min("ord").alias("ord"), F.count("*").alias("lines"))
    prof = prof.withColumn("full_name", names.full_name("last_name", "first_name"))
    return prof.select(*STUDENT_COLUMNS, *(["ord", "lines"] if with_order else []), *months)


def first_non_null_profile(batch: DataFrame) -> DataFrame:
    """A student batch collapsed to one row per normalised (email, first, last)."""
    rows = batch.select(
        F.lower(strip("email")).alias("email"), strip("first_name").alias("first_name"),
        strip("last_name").alias("last_name"),
        "full_name", "dob", "address", "tel", "source", "doe", "center",
        F.struct("batch_file", "row_no").alias("ord"))
    attrs = ["full_name", "dob", "address", "tel", "source", "doe", "center"]
    return rows.groupBy("email", "first_name", "last_name").agg(
        *[first_known(c, F.col("ord")).alias(c) for c in attrs])


# ---- row-level views of the report union -------------------------------------------------------

def normalize_fields(lines: DataFrame) -> DataFrame:
    u = union_rows(lines)
    return u.select(*FILE_KEY, "row_no",
                    strip("first_name").alias("first_name"), strip("last_name").alias("last_name"),
                    strip("tel").alias("tel"), strip("email").alias("email"),
                    F.lower(strip("email")).alias("student_email"),
                    F.upper(strip("level")).alias("level"), F.upper(strip("subject_raw")).alias("subject_raw"))


def full_name_view(lines: DataFrame) -> DataFrame:
    u = union_rows(lines)
    return u.select(*FILE_KEY, "row_no", names.full_name("last_name", "first_name").alias("full_name"))


def subject_view(rows: DataFrame) -> DataFrame:
    code = names.subject_code("level")
    sheet = F.upper(strip("subject_raw"))
    return rows.select(
        *FILE_KEY, "row_no", names.subject_from_level("level").alias("subject"), code.alias("subject_code"),
        sheet.alias("sheet_subject"),
        F.coalesce(sheet.isNotNull() & (sheet != code), F.lit(False)).alias("conflict"),
        F.upper(strip("level")).alias("level"))


def subject_from_level(lines: DataFrame) -> DataFrame:
    return subject_view(union_rows(lines)).drop("level")


def subject_level_conflicts(lines: DataFrame) -> DataFrame:
    v = subject_view(union_rows(lines)).where(F.col("conflict"))
    return v.select(*FILE_KEY, "row_no", "sheet_subject", "level", "subject")


def level_rank_lookup(lines: DataFrame, ladder: DataFrame) -> DataFrame:
    u = union_rows(lines).select(*FILE_KEY, "row_no", F.upper(blank_to_null("level")).alias("level"))
    return LD.attach_rank(u, "level", ladder).select(*FILE_KEY, "row_no", "level", "lvs")


def unknown_level_codes(lines: DataFrame, ladder: DataFrame) -> DataFrame:
    u = union_rows(lines).select(*FILE_KEY, F.upper(blank_to_null("level")).alias("level"), "report_month")
    u = u.where(F.col("level").isNotNull())
    # Only membership matters here, so a ladder with conflicting ranks does not stop the report.
    known = LD.normalised(ladder).where(F.col("code").isNotNull()).select(F.col("code").alias("level")).distinct()
    unknown = u.join(known, "level", "left_anti")
    return unknown.groupBy("level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("folder", "file_name").alias("files"),
        F.min("report_month").alias("first_month"), F.max("report_month").alias("last_month"))


def unparsed_dates(lines: DataFrame) -> DataFrame:
    u = union_rows(lines)
    fields = F.array(
        F.struct(F.lit("dob").alias("field"), F.col("dob_raw").alias("raw")),
        F.struct(F.lit("enrollment_date").alias("field"), F.col("enrollment_date_raw").alias("raw")))
    v = u.select(F.inline(fields)).withColumn("status", date_status(F.col("raw")))
    return v.groupBy("field", "status").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("raw").alias("distinct_texts"))


def progress_reason() -> Column:
    """Why the progress build skips a file, from its layout; null if it doesn't."""
    return (F.when(F.col("ambiguous"), F.lit("ambiguous_header"))
            .when(F.size("missing_progress") > 0, F.lit("missing_columns"))
            .when(F.col("report_month").isNull(), F.lit("bad_name")))


def rejected_landings(lines: DataFrame) -> DataFrame:
    """``folder, file_name, landed_at, reason`` of each landing that the progress build would skip as the file's only copy.

    A landing without a header line lacks every column.
    """
    # With the time in its folder's name each landing is a file of its own, which no later copy replaces.
    alone = F.concat_ws("\n", "folder", F.unix_micros("landed_at"))
    lay = H.layouts(lines.where(F.col("line_no") == header_line_no()).withColumn("folder", alone)).select(
        F.col("folder").alias("alone"), "file_name", "ambiguous", H.missing_columns(H.PROGRESS_REQUIRED).alias("missing_progress"),
        report_month("file_name").alias("report_month"), F.lit(True).alias("has_header"))
    landings = lines.select(*COPY_KEY).distinct().withColumn("alone", alone)
    reason = F.when(F.col("has_header").isNull(), F.lit("missing_columns")).otherwise(progress_reason())
    return (landings.join(lay, ["alone", "file_name"], "left").withColumn("reason", reason)
            .where("reason is not null").select(*COPY_KEY, "reason"))


def rejects_report(lines: DataFrame, fallback=H.DEFAULT_FALLBACK) -> DataFrame:
    """Every report file the progress or student build skips, with the first reason that holds."""
    lay = H.file_layouts(lines, fallback)
    stud_reason = (F.when(F.col("ambiguous") & F.col("is_xlsx"), F.lit("ambiguous_header"))
                   .when(F.size("missing_students") > 0, F.lit("missing_columns")))
    jobs = F.array(F.struct(F.lit("progress").alias("job"), progress_reason().alias("reason")),
                   F.struct(F.lit("students").alias("job"), stud_reason.alias("reason")))
    return lay.select(*FILE_KEY, F.inline(jobs)).where(F.col("reason").isNotNull())


def student_profile_history(lines: DataFrame) -> DataFrame:
    """Validity intervals of each student's address and phone over report months.

    Per student, attribute and month the value is the first non-blank one in source order (a grouped
    ``min_by``); runs of equal values over the student's known months become intervals
    (gaps-and-islands over that student's months only).
    """
    u = union_rows(lines).where(F.col("report_month").isNotNull())
    person = ["email", "first_name", "last_name"]
    u = u.select(F.lower(strip("email")).alias("email"), strip("first_name").alias("first_name"),
                 strip("last_name").alias("last_name"), "report_month",
                 F.struct("folder", "file_name", "row_no").alias("ord"),
                 blank_to_null("address").alias("address"), blank_to_null("tel").alias("tel"))
    # One row a line is sorted for both attributes; they part only once there is one row a month.
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("ord"))).alias(c) for c in ("address", "tel")]
    months = u.where("address is not null or tel is not null").groupBy(*person, "report_month").agg(*first)
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in ("address", "tel")])
    monthly = months.select(*person, "report_month", F.inline(pairs)).where(F.col("value").isNotNull())
    key = [*person, "attribute"]
    w = Window.partitionBy(*key).orderBy("report_month")
    changed = F.coalesce(F.col("value") != F.lag("value").over(w), F.lit(True)).cast("int")
    monthly = monthly.withColumn("run", F.sum(changed).over(w))
    return monthly.groupBy(*key, "run").agg(
        F.first("value").alias("value"), F.min("report_month").alias("valid_from"),
        F.max("report_month").alias("valid_to")).select(
        "email", "first_name", "last_name", "attribute", "value", "valid_from", "valid_to")
