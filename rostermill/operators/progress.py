"""The monthly progress table built from every report of every centre.

One row per data line of each usable report: names and e-mail stripped, level normalised, subject
derived from the level, display name ``Last, First``, the ladder rank, the report month and the
centre label. Files are rejected as a whole (ambiguous header, missing columns, unreadable name);
rows are rejected when a required value is blank. Everything stays one lazy plan: a header
aggregate, a layout join, a cutoff join and two broadcast dimension joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions import names
from rostermill.functions.text import is_blank, strip
from rostermill.operators import headers as H
from rostermill.operators import ladder as LD
from rostermill.operators.common import bounded_broadcast, global_rank
from rostermill.operators.reports import union_rows
from rostermill.sources.report_lines import FILE_KEY

PROGRESS_COLUMNS = ["first_name", "last_name", "full_name", "email", "subject", "level", "lvs",
                    "worksheet_no", "notes", "progress_date", "center"]
PROGRESS_KEY = ["full_name", "email", "subject", "progress_date", "center"]
REQUIRED_ORDER = ["full_name", "subject", "level", "lvs", "progress_date"]


def center_labels(centers: DataFrame) -> DataFrame:
    return bounded_broadcast(centers.select("folder", "center").dropDuplicates(["folder"]))


def with_center(rows: DataFrame, centers: DataFrame) -> DataFrame:
    """Attach the centre label of each row's folder (exact text); unknown folders get ``''``."""
    return (rows.join(center_labels(centers), "folder", "left")
            .withColumn("center", F.coalesce("center", F.lit(""))))


def usable_for_progress(rows: DataFrame) -> DataFrame:
    """Rows of files that have every progress column and a readable report month."""
    ok = F.size("missing_progress") == 0
    return rows.where(ok & F.col("report_month").isNotNull())


def progress_candidates(lines: DataFrame, centers: DataFrame, ladder: DataFrame,
                        fallback=H.DEFAULT_FALLBACK) -> DataFrame:
    """Derived progress rows before the blank filter, with source-order columns kept."""
    rows = usable_for_progress(union_rows(lines, fallback))
    level = F.upper(strip("level"))
    rows = rows.select(
        *FILE_KEY, "row_no", "subject_raw",
        strip("first_name").alias("first_name"), strip("last_name").alias("last_name"),
        names.full_name("last_name", "first_name").alias("full_name"),
        strip("email").alias("email"),
        names.subject_from_level("level").alias("subject"),
        level.alias("level"), "worksheet_no", "notes",
        F.col("report_month").alias("progress_date"))
    rows = LD.attach_rank(rows, "level", ladder, "lvs")
    return with_center(rows, centers)


def blank_reason() -> Column:
    expr = None
    for c in REQUIRED_ORDER:
        cond = is_blank(c)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def build_progress_rows(lines: DataFrame, centers: DataFrame, ladder: DataFrame,
                        keep_source: bool = False) -> DataFrame:
    rows = progress_candidates(lines, centers, ladder).where(blank_reason().isNull())
    cols = PROGRESS_COLUMNS + (["folder", "file_name", "row_no", "subject_raw"] if keep_source else [])
    return rows.select(*cols)


def build_progress(lines: DataFrame, centers: DataFrame, ladder: DataFrame) -> DataFrame:
    return build_progress_rows(lines, centers, ladder)


def drop_blank_required(lines: DataFrame, centers: DataFrame, ladder: DataFrame) -> DataFrame:
    """Rows the progress build rejects, with the first blank required column as reason."""
    rows = progress_candidates(lines, centers, ladder).withColumn("reason", blank_reason())
    return rows.where(F.col("reason").isNotNull()).select(*PROGRESS_COLUMNS, "reason")


def project_output(lines: DataFrame, centers: DataFrame, ladder: DataFrame) -> DataFrame:
    return build_progress(lines, centers, ladder).select(*PROGRESS_COLUMNS)


def target_month(progress: DataFrame, month: str = "2026-01-01") -> DataFrame:
    """Progress rows of one month; the filter reaches a Parquet scan when ``progress`` is stored."""
    return progress.where(F.col("progress_date") == F.lit(month).cast("date"))


class NameFixConflict(ValueError):
    """A misspelt name maps to two different corrections."""


def name_fix_table(fixes: DataFrame) -> DataFrame:
    distinct = fixes.select("wrong_name", "right_name").distinct()
    bad = (distinct.groupBy("wrong_name").agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") > 1).limit(5).collect())
    if bad:
        raise NameFixConflict(f"names with conflicting fixes: {[r['wrong_name'] for r in bad]}")
    return bounded_broadcast(distinct.where(F.col("wrong_name").isNotNull()))


def known_name_fixes(rows: DataFrame, fixes: DataFrame, column: str = "full_name") -> DataFrame:
    """Replace exact misspelt names by their fix, once (no chains); other columns unchanged."""
    table = name_fix_table(fixes).withColumnRenamed("wrong_name", "__wrong")
    out = rows.join(table, rows[column] == table["__wrong"], "left")
    fixed = F.when(F.col("__wrong").isNotNull(), F.col("right_name")).otherwise(F.col(column))
    return out.withColumn(column, fixed).drop("__wrong", "right_name")


def sorted_outputs(lines: DataFrame, centers: DataFrame, ladder: DataFrame) -> DataFrame:
    """Progress rows with ``sheet_subject`` and ``ord``, their 1-based export position."""
    rows = build_progress_rows(lines, centers, ladder, keep_source=True)
    rows = rows.withColumn("sheet_subject", F.upper(strip("subject_raw")))
    order = [F.col(c).asc_nulls_first() for c in
             ["center", "first_name", "last_name", "sheet_subject", "progress_date", "folder", "file_name", "row_no"]]
    ranked = global_rank(rows, order)
    return ranked.select(*PROGRESS_COLUMNS, "sheet_subject", "ord")
