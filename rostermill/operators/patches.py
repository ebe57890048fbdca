"""One-off fixes to stored tables: a worksheet-number patch and a date backfill.

Both are keyed updates expressed as joins that return the whole new table; writing it back is the
caller's step. Patch keys compare null-safely; backfill targets use plain equality, so a null key
never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions.dates import reparse_date
from rostermill.functions.text import whole_number
from rostermill.operators.loading import PROGRESS_KEY, STORE_PROGRESS_COLUMNS, STORE_STUDENT_COLUMNS, best_row_per_key

PATCH_COLUMNS = ["first_name", "last_name", "full_name", "email", "subject", "level", "lvs", "worksheet_no",
                 "progress_date", "center"]


def typed_patch(patch: DataFrame) -> DataFrame:
    extra = [c for c in patch.columns if c.startswith("__")]
    return patch.select(
        *extra, "first_name", "last_name", "full_name", "email", "subject", "level", whole_number("lvs").alias("lvs"),
        "worksheet_no", F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("progress_date"), "center")


def _key_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__p_{k}") for k in PROGRESS_KEY],
                     F.col("worksheet_no").alias("__p_ws"), *[c for c in right.columns if c.startswith("__")])
    cond = None
    for k in PROGRESS_KEY:
        c = left[k].eqNullSafe(r[f"__p_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def diff_preview(patch: DataFrame, store: DataFrame) -> DataFrame:
    """Counts of (patch row, stored row) pairs whose worksheet number would change; writes nothing."""
    p = typed_patch(patch.withColumn("__row", F.to_json(F.struct(*patch.columns))))
    s = store.select(*PROGRESS_KEY, "worksheet_no")
    j = _key_join(s, p, "inner").where(~F.col("worksheet_no").eqNullSafe(F.col("__p_ws")))
    return j.agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_distinct(F.to_json(F.struct(*PROGRESS_KEY))).alias("stored_rows"),
                 F.count_distinct("__row").alias("patch_rows"))


def patch_column(patch: DataFrame, store: DataFrame, flag: bool = False) -> DataFrame:
    """Stored rows with worksheet_no taken from the patch where a key matches and the value differs.

    ``flag`` adds ``changed``.
    """
    p = best_row_per_key(typed_patch(patch), tie_break=("first_name", "last_name", "level"))
    j = _key_join(store.select(*STORE_PROGRESS_COLUMNS), p.withColumn("__hit", F.lit(True)), "left")
    changed = F.coalesce(F.col("__hit"), F.lit(False)) & ~F.col("worksheet_no").eqNullSafe(F.col("__p_ws"))
    out = j.withColumns({"changed": changed, "worksheet_no": F.when(changed, F.col("__p_ws")).otherwise(F.col("worksheet_no"))})
    return out.select(*STORE_PROGRESS_COLUMNS, *(["changed"] if flag else []))


def backfill_dates(store: DataFrame, targets: DataFrame) -> DataFrame:
    """Re-parse dob and enrollment_date of target students; unreadable text keeps the old date."""
    t = (targets.select(F.col("full_name").alias("__fn"), F.col("email").alias("__em")).distinct()
         .withColumn("__hit", F.lit(True)))
    j = store.join(t, (store["full_name"] == t["__fn"]) & (store["email"] == t["__em"]), "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = (j.withColumn("dob", F.when(hit, reparse_date("dob_raw", "dob")).otherwise(F.col("dob")))
           .withColumn("enrollment_date", F.when(hit, reparse_date("enrollment_date_raw", "enrollment_date"))
                       .otherwise(F.col("enrollment_date"))))
    return out.select(*STORE_STUDENT_COLUMNS)


def backfill_matches(store: DataFrame, targets: DataFrame) -> DataFrame:
    t = targets.select("full_name", "email").distinct()
    return store.join(t, ["full_name", "email"], "left_semi")


def verify_targets(store: DataFrame, targets: DataFrame) -> DataFrame:
    updated = backfill_matches(backfill_dates(store, targets), targets)
    return (updated.select("full_name", "email", "dob_raw", "dob", "enrollment_date_raw", "enrollment_date")
            .orderBy("full_name", "email"))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests as an independent check.
DIFF_PREVIEW_SQL = """
WITH p AS (SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS pd FROM worksheet_patch)
SELECT count(*) AS pairs,
       count(DISTINCT (s.full_name, s.email, s.subject, s.progress_date, s.center)) AS stored_rows,
       count(DISTINCT (p.first_name, p.last_name, p.full_name, p.email, p.subject, p.level, p.lvs,
                       p.worksheet_no, p.date, p.center)) AS patch_rows
FROM progress_store s JOIN p
  ON s.full_name IS NOT DISTINCT FROM p.full_name AND s.email IS NOT DISTINCT FROM p.email
 AND s.subject IS NOT DISTINCT FROM p.subject AND s.progress_date IS NOT DISTINCT FROM p.pd
 AND s.center IS NOT DISTINCT FROM p.center
WHERE s.worksheet_no IS DISTINCT FROM p.worksheet_no
"""

def _parse_sql(raw: str, old: str) -> str:
    """DuckDB expression for the accepted date formats; unreadable non-blank text gives ``old``."""
    def mk(y, m, d):
        return f"try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d')::DATE"
    iso = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})(\\s+[0-9]{2}:[0-9]{2}:[0-9]{2})?$'"
    mdy2 = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$'"
    mdy4 = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"

    def g(pat, i):
        return f"CAST(regexp_extract({raw}, {pat}, {i}) AS INTEGER)"
    yy = g(mdy2, 3)
    return f"""CASE WHEN {raw} IS NULL OR trim({raw}, E' \\t\\n\\r') = '' THEN NULL
      WHEN regexp_matches({raw}, {iso}) THEN coalesce({mk(g(iso, 1), g(iso, 2), g(iso, 3))}, {old})
      WHEN regexp_matches({raw}, {mdy2})
        THEN coalesce({mk(f"CASE WHEN {yy} >= 70 THEN 1900 + {yy} ELSE 2000 + {yy} END", g(mdy2, 1), g(mdy2, 2))}, {old})
      WHEN regexp_matches({raw}, {mdy4}) THEN coalesce({mk(g(mdy4, 3), g(mdy4, 1), g(mdy4, 2))}, {old})
      ELSE {old} END"""


BACKFILL_DATES_SQL = f"""
SELECT s.* EXCLUDE (dob, enrollment_date),
  CASE WHEN t.full_name IS NOT NULL THEN {_parse_sql("s.dob_raw", "s.dob")} ELSE s.dob END AS dob,
  CASE WHEN t.full_name IS NOT NULL THEN {_parse_sql("s.enrollment_date_raw", "s.enrollment_date")}
       ELSE s.enrollment_date END AS enrollment_date
FROM student_store s
LEFT JOIN (SELECT DISTINCT full_name, email FROM backfill_targets) t
  ON s.full_name = t.full_name AND s.email = t.email
"""

PARSE_DATES_SQL = f"""
SELECT batch_file, row_no, dob AS dob_raw, {_parse_sql("dob", "NULL")} AS dob,
       doe AS enrollment_date_raw, {_parse_sql("doe", "NULL")} AS enrollment_date
FROM student_batch
"""
