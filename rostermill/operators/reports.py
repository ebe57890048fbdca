"""From report lines to resolved report rows.

``resolved_rows`` is the shared backbone: every data line of every latest copy, joined to its
file's layout (one row per file, see ``headers``), with the merged values of its resolved columns.
Raw sheets are cut at their first mostly empty line: the cutoff is a grouped ``min`` per file
(partial aggregation) joined back by copy key, which reuses the layout join's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.operators import headers as H
from rostermill.operators.common import bounded_broadcast, kept_with, materialize
from rostermill.sources.report_lines import COPY_KEY, FILE_KEY, file_facts, header_line_no, is_xlsx, latest_copies

DEFAULT_NULL_THRESHOLD = 10
# Layout rows are about a kilobyte; beyond this many files the layout join shuffles instead.
LAYOUT_BROADCAST_MAX_FILES = 50_000


def _data_lines_all_copies(lines: DataFrame) -> DataFrame:
    hl = header_line_no()
    return (lines.where(F.col("line_no") > hl)
            .select(*COPY_KEY, (F.col("line_no") - hl).cast("int").alias("row_no"), "cells"))


def layouts_with_cutoff(lines: DataFrame, fallback=H.DEFAULT_FALLBACK,
                        null_threshold: int | None = DEFAULT_NULL_THRESHOLD) -> DataFrame:
    """Per-file layouts plus ``cutoff``: the first raw-sheet line with too many null values.

    The cutoff is a grouped ``min`` over one pass of the lines (partial aggregation, so a huge file
    costs one partial row per task) and lands in the small per-file table, which is checkpointed so
    the main pass needs no second look at the lines and no shuffle of them.
    """
    lay = H.file_layouts(lines, fallback)
    if null_threshold is None:
        return lay.withColumn("cutoff", F.lit(None).cast("int"))

    def build() -> DataFrame:
        raw = lay.where(F.col("is_xlsx")).select(*COPY_KEY, "cols")
        rows = _data_lines_all_copies(lines).join(bounded_broadcast(raw, LAYOUT_BROADCAST_MAX_FILES), COPY_KEY)
        widest, n_cols = lay.widths
        slots = [H.first_value(F.get(F.col("cols"), j)["positions"], widest) for j in range(n_cols)]
        nulls = sum((F.when((F.lit(j) < F.size("cols")) & s.isNull(), 1).otherwise(0) for j, s in enumerate(slots)),
                    F.lit(0))
        cut = (rows.where(nulls > F.lit(null_threshold)).groupBy(*COPY_KEY)
               .agg(F.min("row_no").cast("int").alias("cutoff")))
        return materialize(lay.join(cut, COPY_KEY, "left"))

    return kept_with(lines, ("cutoff", fallback, null_threshold), build)


def resolved_rows(lines: DataFrame, fallback=H.DEFAULT_FALLBACK, null_threshold: int | None = DEFAULT_NULL_THRESHOLD,
                  keep_ambiguous: bool = False) -> DataFrame:
    """Data rows of latest copies with ``cols`` (layout), ``cells`` and ``values`` (merged, in column order).

    Raw sheets are truncated at the first line with more than ``null_threshold`` null values among
    the surviving columns; ``None`` disables truncation. Ambiguous files are left out unless asked.
    The per-file layout is broadcast after a size check, so the lines are never shuffled here.
    """
    lay = layouts_with_cutoff(lines, fallback, null_threshold)
    widest, n_cols = H.file_layouts(lines, fallback).widths
    if not keep_ambiguous:
        lay = lay.where(~F.col("ambiguous"))
    rows = _data_lines_all_copies(lines).join(bounded_broadcast(lay, LAYOUT_BROADCAST_MAX_FILES), COPY_KEY, "inner")
    rows = rows.where(F.col("cutoff").isNull() | (F.col("row_no") < F.col("cutoff"))).drop("cutoff")
    rows = rows.withColumn("values", H.fixed_values(n_cols, widest))
    for alias, _ in H.NAMED:
        rows = rows.withColumn(f"v_{alias}", H.first_value(F.col(f"p_{alias}"), widest))
    return rows.withColumn("v_tel", F.get(F.col("cells"), F.col("p_tel")))


def skip_preamble(lines: DataFrame) -> DataFrame:
    """Raw sheets: drop lines 0-3, promote line 4 to ``header``; one row per later line."""
    latest = latest_copies(lines).where(is_xlsx())
    head = latest.where(F.col("line_no") == 4).select(*COPY_KEY, F.col("cells").alias("header"))
    body = latest.where(F.col("line_no") > 4)
    return body.join(head, COPY_KEY, "inner").select(
        *FILE_KEY, (F.col("line_no") - 4).cast("int").alias("row_no"), "header", "cells")


def truncate_at_sparse_row(lines: DataFrame, null_threshold: int = DEFAULT_NULL_THRESHOLD) -> DataFrame:
    rows = resolved_rows(lines, null_threshold=null_threshold, keep_ambiguous=True).where(F.col("is_xlsx"))
    return rows.select(*FILE_KEY, "row_no", "cells")


def report_month_table(lines: DataFrame) -> DataFrame:
    """One row per distinct file: month_no, year and report_month of its name (no rollover)."""
    return file_facts(lines).select(*FILE_KEY, "month_no", "year", F.col("stamp_month").alias("report_month"))


def december_rollover(lines: DataFrame) -> DataFrame:
    return file_facts(lines).select(*FILE_KEY, "stamp_month", "report_month")


def clean_reports(lines: DataFrame, fallback=H.DEFAULT_FALLBACK,
                  null_threshold: int = DEFAULT_NULL_THRESHOLD) -> DataFrame:
    """Raw sheets in long form: one row per kept data line and surviving column."""
    rows = resolved_rows(lines, fallback, null_threshold).where(F.col("is_xlsx"))
    pairs = F.arrays_zip(F.transform("cols", lambda c: c["name"]).alias("header"), F.col("values").alias("value"))
    return rows.select(*FILE_KEY, "row_no", "report_month", F.inline(pairs)).select(
        *FILE_KEY, "row_no", "header", "value", "report_month")


def report_content(lines: DataFrame) -> DataFrame:
    """Every kept line of every report as ``(folder, file_name, row_no, cells, level_index)``.

    Raw sheets appear as cleaned (resolved header as row 0, merged values, truncated); CSV reports as
    received. ``level_index`` is the level column found on the header (see ``headers.find_columns``).
    """
    lay = layouts_with_cutoff(lines)
    lay = lay.where(~(F.col("is_xlsx") & F.col("ambiguous")))
    header = F.when(F.col("is_xlsx"), F.transform("cols", lambda c: c["name"])).otherwise(F.col("header"))
    lay = lay.select("*", header.alias("out_header"), *H.find_columns_expr(header))
    small = bounded_broadcast(lay.select(*COPY_KEY, "is_xlsx", "cols", "cutoff", "level_position"), LAYOUT_BROADCAST_MAX_FILES)
    rows = _data_lines_all_copies(lines).join(small, COPY_KEY)
    rows = rows.where(F.col("cutoff").isNull() | (F.col("row_no") < F.col("cutoff")))
    widest, n_cols = H.file_layouts(lines).widths
    values = F.when(F.col("is_xlsx"), H.fixed_values(n_cols, widest)).otherwise(F.col("cells"))
    body = rows.select(*FILE_KEY, "row_no", values.alias("cells"), F.col("level_position").alias("level_index"))
    heads = lay.select(*FILE_KEY, F.lit(0).alias("row_no"), F.col("out_header").alias("cells"),
                       F.lit(None).cast("int").alias("level_index"))
    return heads.unionByName(body)


UNION_COLUMNS = [
    ("subject_raw", H.SUBJECT), ("last_name", H.LAST_NAME), ("first_name", H.FIRST_NAME),
    ("dob_raw", H.DOB), ("address", H.ADDRESS), ("tel", None), ("email", H.EMAIL),
    ("enrollment_date_raw", H.DOE), ("level", H.LEVEL), ("worksheet_no", H.NUMBER), ("notes", H.NOTES),
]


def named_cells() -> list:
    """Columns picked by resolved name from a row of ``resolved_rows`` (positions precomputed per file)."""
    return [F.col(f"v_{alias}").alias(alias) for alias, _ in UNION_COLUMNS]


def union_reports(lines: DataFrame, fallback=H.DEFAULT_FALLBACK) -> DataFrame:
    """Data rows of all reports stacked by column name; rejects only ambiguous headers.

    Raw sheets are cleaned (fallback positions, truncation); cleaned CSV keep their headers.
    """
    rows = union_rows(lines, fallback)
    return rows.select(*FILE_KEY, "row_no", *[a for a, _ in UNION_COLUMNS])


def union_rows(lines: DataFrame, fallback=H.DEFAULT_FALLBACK) -> DataFrame:
    """Like ``union_reports`` but keeps ``cols``, ``is_xlsx`` and ``report_month`` for later steps."""
    rows = resolved_rows(lines, fallback)
    return rows.select(*FILE_KEY, "landed_at", "row_no", "is_xlsx", "cols", *named_cells(), "report_month",
                       "missing_progress", "missing_students")


def source_lineage(lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Distinct files tagged with their centre label; an unknown folder gets ``''``."""
    files = file_facts(lines).select(*FILE_KEY)
    return files.join(centers.select("folder", "center"), "folder", "left").select(
        *FILE_KEY, F.coalesce("center", F.lit("")).alias("center"))


def coalesce_columns(lines: DataFrame) -> DataFrame:
    """Merged level, number and subject value of every data line (no fallback, no truncation)."""
    rows = resolved_rows(lines, fallback=None, null_threshold=None)
    return rows.select(*FILE_KEY, "row_no", F.col("v_level").alias("level"),
                       F.col("v_worksheet_no").alias("worksheet_no"), F.col("v_subject_raw").alias("subject_raw"))
