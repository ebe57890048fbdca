"""The first load: the whole report history into empty tables, as one monthly load after another would leave them.

A monthly load inserts only keys that it doesn't find stored. So a student's row comes from the first month that names
the student, and progress rows of different months never meet. Both tables can therefore be built in one
pass over all months, instead of one load for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.operators import loading
from rostermill.operators.common import materialize
from rostermill.operators.progress import build_progress_rows, known_name_fixes
from rostermill.operators.students import build_students
from rostermill.plans import jobs
from rostermill.plans.monthly import SOURCE_ORDER, MonthlyInputs


def monthly_profiles(inp: MonthlyInputs) -> DataFrame:
    """The student profiles of each month's load, one row per month, full name and e-mail."""
    profiles = build_students(inp.lines, inp.centers, with_order=True, by_month=True).where("report_month is not null")
    profiles = known_name_fixes(profiles, inp.name_fixes).withColumnsRenamed({"dob_raw": "dob", "enrollment_date_raw": "doe"})
    # Dealt by student alone, so that choosing each student's first month needs no second shuffle.
    return loading.dedup_by_key(profiles.repartition(*loading.STUDENT_KEY), [*loading.STUDENT_KEY, "report_month"], order=("ord",))


def first_students(profiles: DataFrame) -> DataFrame:
    """The student table after all loads, with ``loaded_month``: each student as the first month gives it."""
    first = loading.dedup_by_key(profiles, order=("report_month",))
    return loading.student_rows(first, "report_month").withColumnRenamed("report_month", "loaded_month")


def all_progress(inp: MonthlyInputs) -> DataFrame:
    """The progress table after all loads, before it is linked to students."""
    rows = known_name_fixes(build_progress_rows(inp.lines, inp.centers, inp.ladder, keep_source=True), inp.name_fixes)
    best = loading.best_row_per_key(rows, tie_break=SOURCE_ORDER)
    return best.withColumn("student_id", F.lit(None).cast("string")).select(*loading.STORE_PROGRESS_COLUMNS)


def load_history(inp: MonthlyInputs) -> DataFrame:
    """Every student of the history with the month that brought it and its number of progress rows.

    Equals loads of all readable report months in calendar order, begun with empty tables. Text is compared exactly, so
    another spelling is another student. Fails when name fixes conflict.
    """
    students = first_students(monthly_profiles(inp))
    counts = all_progress(inp).groupBy("full_name", "email").agg(F.count("*").alias("progress_rows")).withColumnsRenamed(
        {"full_name": "name", "email": "address_of"})
    same = F.col("full_name").eqNullSafe(F.col("name")) & F.col("email").eqNullSafe(F.col("address_of"))
    return students.join(counts, same, "left").select(*students.columns, F.coalesce("progress_rows", F.lit(0)).alias("progress_rows"))


def write_history(inp: MonthlyInputs, student_table: str, progress_table: str) -> DataFrame:
    """Write both tables to new folders; returns the ``job, month, inserted, skipped, linked`` counts of the monthly loads.

    A progress row is linked in the month of its own load, or in that of its student if this comes later.
    """
    profiles = materialize(monthly_profiles(inp))
    students = materialize(first_students(profiles))
    progress = materialize(loading.link_student_id(all_progress(inp), students))
    students.drop("loaded_month").write.parquet(student_table)
    jobs.create_progress_table(progress, progress_table)
    new = students.groupBy(F.col("loaded_month").alias("month")).agg(F.count("*").alias("inserted"))
    seen = profiles.groupBy(F.col("report_month").alias("month")).agg(F.count("*").alias("rows")).join(new, "month", "left")
    inserted = F.coalesce("inserted", F.lit(0))
    people = seen.select(F.lit("students").alias("job"), "month", inserted.alias("inserted"), (F.col("rows") - inserted).alias("skipped"), F.lit(0).alias("linked"))
    linked = progress.join(students.select("student_id", "loaded_month"), "student_id").select(
        F.greatest("progress_date", "loaded_month").alias("month"), F.lit(0).alias("new"), F.lit(1).alias("linked"))
    both = progress.select(F.col("progress_date").alias("month"), F.lit(1).alias("new"), F.lit(0).alias("linked")).unionByName(linked)
    rows = both.groupBy("month").agg(F.sum("new").alias("inserted"), F.sum("linked").alias("linked"))
    return people.unionByName(rows.select(F.lit("progress").alias("job"), "month", "inserted", F.lit(0).alias("skipped"), "linked"))
