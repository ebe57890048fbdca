"""The monthly load: one report month from raw reports to the stored student and progress tables.

Steps, in order: build the month's progress batch and student batch from the reports, replace known
misspelt names, review both batches, snapshot both stored tables under one stamp, load students,
then load progress and link it to the updated students. Loads are insert-only on natural keys, so
running the same month again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.operators import loading, progress, students
from rostermill.operators.common import materialize, null_safe_anti
from rostermill.plans import jobs
from rostermill.sources.csv_files import write_csv
from rostermill.sources.loadfiles import PROGRESS_HEADERS, STUDENT_HEADERS
from rostermill.sources.report_lines import file_facts, lines_of
from rostermill.sources.snapshots import snapshot_tables
from rostermill.sources.tables import read_stored

SOURCE_ORDER = ("folder", "file_name", "row_no")
LOAD_FILE_COLUMNS = [*progress.PROGRESS_COLUMNS, "dob_raw", "address", "tel", "source", "enrollment_date_raw"]


@dataclass
class MonthlyInputs:
    lines: DataFrame
    centers: DataFrame
    ladder: DataFrame
    name_fixes: DataFrame
    student_store: DataFrame | None = None
    progress_store: DataFrame | None = None


def progress_batch(inp: MonthlyInputs, month: str) -> DataFrame:
    rows = progress.build_progress_rows(inp.lines, inp.centers, inp.ladder, keep_source=True)
    rows = progress.target_month(rows, month)
    rows = progress.known_name_fixes(rows, inp.name_fixes)
    return rows.withColumn("student_id", F.lit(None).cast("string"))


def student_batch(inp: MonthlyInputs, month: str) -> DataFrame:
    """The month's student profiles shaped like a student load file, with their source order."""
    prof = students.build_students(inp.lines, inp.centers, month=month, with_order=True)
    prof = progress.known_name_fixes(prof, inp.name_fixes)
    return prof.select("first_name", "last_name", "full_name", F.col("dob_raw").alias("dob"), "address", "tel",
                       "source", "email", F.col("enrollment_date_raw").alias("doe"), "center", "ord")


def loaded_students(inp: MonthlyInputs, month: str) -> DataFrame:
    return loading.load_students(student_batch(inp, month), inp.student_store, order=("ord",))


def in_month(inp: MonthlyInputs, month: str) -> MonthlyInputs:
    """The same inputs with the lines of one month's reports only, found through the index of files."""
    files = file_facts(inp.lines).where(F.col("report_month") == F.lit(month).cast("date"))
    return replace(inp, lines=lines_of(inp.lines, files))


def prepare_load_files(inp: MonthlyInputs, month: str) -> DataFrame:
    """What a load of ``month`` would find new, for review: rows of its progress and of its student file (``kind``).

    Known names are fixed, and rows whose key is already stored are left out. Rows that repeat a key stay, as the
    load reduces them. Columns that a file lacks are null. Fails when name fixes conflict.
    """
    inp = in_month(inp, month)
    new = null_safe_anti(progress_batch(inp, month), inp.progress_store, loading.PROGRESS_KEY)
    new = new.select(F.lit("progress").alias("kind"), *progress.PROGRESS_COLUMNS)
    profiles = null_safe_anti(student_batch(inp, month), inp.student_store, loading.STUDENT_KEY)
    profiles = profiles.withColumnsRenamed({"dob": "dob_raw", "doe": "enrollment_date_raw"}).drop("ord").withColumn("kind", F.lit("students"))
    return new.unionByName(profiles, allowMissingColumns=True).select("kind", *LOAD_FILE_COLUMNS)


def write_load_files(inp: MonthlyInputs, month: str, out_dir: str) -> None:
    """Write ``prepare_load_files`` as one CSV file for students and one for progress, with the headers that loads accept.

    They lie under ``out_dir/students`` and ``out_dir/progress``, where ``jobs.load_student_files`` and
    ``jobs.load_progress_files`` read them. The stored tables stay as they are.
    """
    rows = materialize(prepare_load_files(inp, month))
    stored = {"dob": "dob_raw", "doe": "enrollment_date_raw", "date": "progress_date"}
    for kind, headers in (("students", STUDENT_HEADERS), ("progress", PROGRESS_HEADERS)):
        headers = [(h, stored.get(c, c)) for h, c in headers if c != "student_id"]
        file = rows.where(F.col("kind") == kind).select(*[F.col(c).alias(h) for h, c in headers])
        write_csv(file.coalesce(1), f"{out_dir}/{kind}/batch_file={kind} {month}", [h for h, _ in headers])


def monthly_load(inp: MonthlyInputs, month: str) -> DataFrame:
    """The progress table after loading ``month``: stored rows plus inserted ones, ids linked."""
    inp = in_month(inp, month)
    new_students = loaded_students(inp, month)
    return loading.load_typed_progress(progress_batch(inp, month), inp.progress_store, new_students,
                                       tie_break=SOURCE_ORDER)


def review(progress_rows: DataFrame, student_rows: DataFrame, month: str) -> DataFrame:
    """Row counts and sorted distinct months of both batches, for a look before loading."""
    p = progress_rows.agg(
        F.lit("progress").alias("kind"), F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set(F.col("progress_date").cast("string"))).alias("months"))
    s = student_rows.agg(
        F.lit("students").alias("kind"), F.count(F.lit(1)).alias("rows"),
        F.lit(F.array(F.lit(month))).alias("months"))
    return p.unionByName(s)


def run_monthly_load(spark: SparkSession, inp: MonthlyInputs, month: str, student_table: str, progress_table: str,
                     snapshots: str, stamp: str) -> dict:
    """Review, snapshot, then append to the stored student table and the progress table.

    Students come before progress, which links against them. The stored tables are those at the two
    paths. Returns the review rows, snapshot counts and the counts of both loads.
    """
    inp = in_month(inp, month)
    new_progress, new_students = materialize(progress_batch(inp, month)), materialize(student_batch(inp, month))
    reviewed = [r.asDict() for r in review(new_progress, new_students, month).collect()]
    stored = {"student_store": read_stored(spark, student_table),
              "progress_store": jobs.read_progress_table(spark, progress_table)}
    snaps = [r.asDict() for r in snapshot_tables(spark, stored, snapshots, stamp).collect()]
    metrics = [jobs.append_students(spark, new_students, student_table, order=("ord",)),
               jobs.append_progress(spark, new_progress, read_stored(spark, student_table), progress_table, SOURCE_ORDER)]
    return {"review": reviewed, "snapshots": snaps, "metrics": metrics}
