"""Insert-only loads of monthly batches into the stored student and progress tables.

A load deduplicates the batch on the natural key, drops keys already stored (null-safe anti-join),
appends the rest, and (for progress) fills missing student ids over the whole table. Every step is
a join or a top-1 window that Spark limits per partition before the shuffle (``WindowGroupLimit``),
so repeated keys never pile up in one task. A rerun of the same batch inserts nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rostermill.functions.dates import date_status, parse_date
from rostermill.functions.text import whole_number
from rostermill.operators.common import null_safe_anti

STUDENT_KEY = ["full_name", "email"]
PROGRESS_KEY = ["full_name", "email", "subject", "progress_date", "center"]
STORE_STUDENT_COLUMNS = ["student_id", "first_name", "last_name", "full_name", "dob_raw", "dob", "address", "tel",
                         "source", "email", "enrollment_date_raw", "enrollment_date", "center"]
STORE_PROGRESS_COLUMNS = ["first_name", "last_name", "full_name", "email", "subject", "level", "lvs",
                          "worksheet_no", "notes", "progress_date", "center", "student_id"]
BATCH_PROGRESS_COLUMNS = ["batch_file", "row_no", "first_name", "last_name", "full_name", "email", "subject",
                          "level", "lvs", "worksheet_no", "notes", "progress_date", "center", "student_id"]


# ---- students ------------------------------------------------------------------------------

def dedup_by_key(batch: DataFrame, keys=STUDENT_KEY, order=("batch_file", "row_no")) -> DataFrame:
    """One whole row per key (nulls equal): the first in source order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return batch.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def new_rows_only(batch: DataFrame, store: DataFrame, keys=STUDENT_KEY) -> DataFrame:
    return null_safe_anti(batch, store, keys)


def parse_dates(batch: DataFrame) -> DataFrame:
    return batch.select(
        "batch_file", "row_no",
        F.col("dob").alias("dob_raw"), parse_date("dob").alias("dob"), date_status("dob").alias("dob_status"),
        F.col("doe").alias("enrollment_date_raw"), parse_date("doe").alias("enrollment_date"),
        date_status("doe").alias("enrollment_status"))


def student_id_for(full_name: Column, email: Column) -> Column:
    """Deterministic new id: a hash of the natural key, so a rerun produces the same id."""
    return F.sha2(F.to_json(F.struct(full_name.alias("full_name"), email.alias("email"))), 256)


def students_to_insert(batch: DataFrame, store: DataFrame, order=("batch_file", "row_no")) -> DataFrame:
    """Batch rows that a load appends, shaped like the stored table."""
    return student_rows(new_rows_only(dedup_by_key(batch, order=order), store))


def student_rows(batch: DataFrame, *extra: str) -> DataFrame:
    """Rows of a student batch shaped like the stored table, with their new ids, and ``extra`` columns of the batch."""
    return batch.select(
        student_id_for(F.col("full_name"), F.col("email")).alias("student_id"),
        "first_name", "last_name", "full_name", F.col("dob").alias("dob_raw"), parse_date("dob").alias("dob"),
        "address", "tel", "source", "email", F.col("doe").alias("enrollment_date_raw"),
        parse_date("doe").alias("enrollment_date"), "center", *extra)


def load_students(batch: DataFrame, store: DataFrame, order=("batch_file", "row_no")) -> DataFrame:
    """Stored students plus the new ones; stored rows unchanged."""
    return store.select(*STORE_STUDENT_COLUMNS).unionByName(students_to_insert(batch, store, order))


def marked_new(rows: DataFrame, store: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``is_new``: whether no stored row has the same key, nulls equal."""
    stored = store.select(*[F.col(k).alias(f"__s_{k}") for k in keys]).distinct().withColumn("__hit", F.lit(True))
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(stored[f"__s_{k}"]) for k in keys])
    return (rows.join(stored, same, "left").withColumn("is_new", F.col("__hit").isNull())
            .drop("__hit", *[f"__s_{k}" for k in keys]))


# ---- progress ------------------------------------------------------------------------------

def typed_progress_batch(batch: DataFrame) -> DataFrame:
    """The progress batch with ``lvs`` as a whole number and ``date`` as ``progress_date``.

    Load files may lack the notes and the student id; both are null then.
    """
    batch = batch.withColumns({c: F.lit(None).cast("string") for c in ("notes", "student_id") if c not in batch.columns})
    return batch.select(
        "batch_file", "row_no", "first_name", "last_name", "full_name", "email", "subject", "level",
        whole_number("lvs").alias("lvs"), "worksheet_no", "notes",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("progress_date"), "center", "student_id")


def best_row_per_key(rows: DataFrame, keys=PROGRESS_KEY, tie_break=("batch_file", "row_no")) -> DataFrame:
    """Top-1 per key: highest lvs, then greatest worksheet_no as binary text (nulls last), then source order."""
    order = [F.col("lvs").desc_nulls_last(), F.col("worksheet_no").desc_nulls_last()] + [F.col(c) for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def new_progress_rows(batch: DataFrame, store: DataFrame) -> DataFrame:
    return null_safe_anti(typed_progress_batch(batch), store, PROGRESS_KEY).select(*BATCH_PROGRESS_COLUMNS)


def smallest_ids(students: DataFrame) -> DataFrame:
    """One row per (full_name, email): the smallest student_id (binary text order)."""
    return (students.where(F.col("student_id").isNotNull())
            .groupBy(*STUDENT_KEY).agg(F.min("student_id").alias("__sid")))


def link_student_id(progress: DataFrame, students: DataFrame, flag: bool = False) -> DataFrame:
    """Fill null student ids by null-safe (full_name, email); rows that already have one skip the join."""
    ids = smallest_ids(students).select(F.col("full_name").alias("__fn"), F.col("email").alias("__em"), "__sid")
    have = progress.where(F.col("student_id").isNotNull())
    need = progress.where(F.col("student_id").isNull())
    cond = need["full_name"].eqNullSafe(ids["__fn"]) & need["email"].eqNullSafe(ids["__em"])
    linked = need.join(ids, cond, "left").withColumn("student_id", F.col("__sid")).drop("__fn", "__em", "__sid")
    if flag:
        have = have.withColumn("linked", F.lit(False))
        linked = linked.withColumn("linked", F.col("student_id").isNotNull())
    return have.unionByName(linked)


def progress_to_insert(typed_batch: DataFrame, store: DataFrame, tie_break=("batch_file", "row_no")) -> DataFrame:
    """Rows of a typed progress batch that a load appends: best row per key, keys not yet stored."""
    kept = best_row_per_key(typed_batch, tie_break=tie_break)
    return null_safe_anti(kept, store, PROGRESS_KEY).select(*STORE_PROGRESS_COLUMNS)


def load_typed_progress(typed_batch: DataFrame, store: DataFrame, students: DataFrame, flag: bool = False,
                        tie_break=("batch_file", "row_no")) -> DataFrame:
    table = add_missing_columns(store, ["notes", "student_id"]).select(*STORE_PROGRESS_COLUMNS)
    table = table.unionByName(progress_to_insert(typed_batch, table, tie_break))
    return link_student_id(table, students, flag=flag)


def load_progress(batch: DataFrame, store: DataFrame, students: DataFrame, flag: bool = False) -> DataFrame:
    """Stored progress plus new keys of the batch, then student ids filled over the whole table."""
    return load_typed_progress(typed_progress_batch(batch), store, students, flag)


def load_counts(job: str, batch: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows read from a batch, left after dedup, inserted and skipped; ``kept`` comes from ``marked_new``."""
    is_new = kept.select("is_new").unionByName(batch.select(F.lit(None).cast("boolean").alias("is_new")))
    return is_new.agg(F.lit(job).alias("job"), F.count_if(F.col("is_new").isNull()).alias("read"),
                      F.count("is_new").alias("after_dedup"), F.count_if("is_new").alias("inserted"),
                      F.count_if(~F.col("is_new")).alias("skipped"))


def load_metrics(student_batch: DataFrame, student_store: DataFrame, progress_batch: DataFrame,
                 progress_store: DataFrame) -> DataFrame:
    """Counts of both loads, computed from the batches as classified before writing."""
    kept = marked_new(dedup_by_key(student_batch), student_store, STUDENT_KEY)
    s = load_counts("students", student_batch, kept).withColumn("linked", F.lit(None).cast("long"))
    kept = marked_new(best_row_per_key(typed_progress_batch(progress_batch)), progress_store, PROGRESS_KEY)
    p = load_counts("progress", progress_batch, kept)
    linked = (load_progress(progress_batch, progress_store, student_store, flag=True)
              .agg(F.lit("progress").alias("job"), F.count_if("linked").alias("linked")))
    return s.unionByName(p.join(linked, "job"))


def batch_review(student_batch: DataFrame, progress_batch: DataFrame) -> DataFrame:
    s = student_batch.groupBy("batch_file").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("students").alias("kind"), "batch_file", "rows", F.lit(None).cast("array<string>").alias("dates"))
    p = progress_batch.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("date")).alias("dates")).select(
        F.lit("progress").alias("kind"), "batch_file", "rows", "dates")
    return s.unionByName(p)


def add_missing_columns(table: DataFrame, columns: list[str], dtype: str = "string") -> DataFrame:
    """Append each listed column the table lacks, null in every row; present columns untouched."""
    present = set(table.columns)
    for c in columns:
        if c not in present:
            table = table.withColumn(c, F.lit(None).cast(dtype))
    return table


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests as an independent check.
_TYPED_BATCH_SQL = """
SELECT batch_file, row_no, first_name, last_name, full_name, email, subject, level,
       CASE WHEN regexp_full_match(trim(lvs, E' \\t\\n\\r'), '[+-]?[0-9]+(\\.0*)?')
            THEN CAST(regexp_extract(trim(lvs, E' \\t\\n\\r'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS lvs,
       worksheet_no, notes, try_strptime(date, '%Y-%m-%d')::DATE AS progress_date, center, student_id
FROM progress_batch
"""

DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name, email ORDER BY batch_file, row_no) AS rn
  FROM student_batch) WHERE rn = 1
"""

NEW_ROWS_ONLY_SQL = """
SELECT b.* FROM student_batch b WHERE NOT EXISTS (
  SELECT 1 FROM student_store s WHERE s.full_name IS NOT DISTINCT FROM b.full_name
                                  AND s.email IS NOT DISTINCT FROM b.email)
"""

NEW_PROGRESS_ROWS_SQL = f"""
SELECT b.* FROM ({_TYPED_BATCH_SQL}) b WHERE NOT EXISTS (
  SELECT 1 FROM progress_store s WHERE s.full_name IS NOT DISTINCT FROM b.full_name
    AND s.email IS NOT DISTINCT FROM b.email AND s.subject IS NOT DISTINCT FROM b.subject
    AND s.progress_date IS NOT DISTINCT FROM b.progress_date AND s.center IS NOT DISTINCT FROM b.center)
"""

BEST_ROW_PER_KEY_SQL = f"""
SELECT full_name, email, subject, progress_date, center, batch_file, row_no, first_name, last_name, level,
       lvs, worksheet_no, notes, student_id FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name, email, subject, progress_date, center
       ORDER BY lvs DESC NULLS LAST, worksheet_no COLLATE C DESC NULLS LAST, batch_file, row_no) AS rn
  FROM ({_TYPED_BATCH_SQL})) WHERE rn = 1
"""

LINK_STUDENT_ID_SQL = """
SELECT p.* EXCLUDE (student_id),
       coalesce(p.student_id, (SELECT min(s.student_id) FROM student_store s
                               WHERE s.full_name IS NOT DISTINCT FROM p.full_name
                                 AND s.email IS NOT DISTINCT FROM p.email)) AS student_id
FROM progress_store p
"""

BATCH_REVIEW_SQL = """
SELECT 'students' AS kind, batch_file, count(*) AS rows, CAST(NULL AS VARCHAR[]) AS dates
FROM student_batch GROUP BY batch_file
UNION ALL
SELECT 'progress', batch_file, count(*), list_sort(list_distinct(list(date) FILTER (WHERE date IS NOT NULL)))
FROM progress_batch GROUP BY batch_file
"""

LOAD_PROGRESS_SQL = f"""
WITH kept AS ({BEST_ROW_PER_KEY_SQL}),
ins AS (SELECT k.* FROM kept k WHERE NOT EXISTS (
  SELECT 1 FROM progress_store s WHERE s.full_name IS NOT DISTINCT FROM k.full_name
    AND s.email IS NOT DISTINCT FROM k.email AND s.subject IS NOT DISTINCT FROM k.subject
    AND s.progress_date IS NOT DISTINCT FROM k.progress_date AND s.center IS NOT DISTINCT FROM k.center)),
t AS (SELECT first_name, last_name, full_name, email, subject, level, lvs, worksheet_no, notes, progress_date,
             center, student_id FROM progress_store
      UNION ALL
      SELECT first_name, last_name, full_name, email, subject, level, lvs, worksheet_no, notes, progress_date,
             center, student_id FROM ins)
SELECT t.* EXCLUDE (student_id),
       coalesce(t.student_id, (SELECT min(s.student_id) FROM student_store s
                               WHERE s.full_name IS NOT DISTINCT FROM t.full_name
                                 AND s.email IS NOT DISTINCT FROM t.email)) AS student_id
FROM t
"""
