"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (see ``rostermill.sources.tables``). Jobs that write
(exports, backups, rewrites) live in ``rostermill.plans.jobs``; the functions here only build plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostermill.operators import arrivals, headers, households, ladder, loading, overviews, \
    patches, progress, reports, students, trends
from rostermill.plans import history, monthly
from rostermill.plans.monthly import MonthlyInputs, in_month
from rostermill.sources.tables import Tables

DEFAULT_ACTIVE_MONTH = "2025-12-01"
DEFAULT_LOAD_MONTH = "2026-01-01"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---- reports: scanning and header reconciliation --------------------------------------------

def skip_preamble(spark, data_dir) -> DataFrame:
    return reports.skip_preamble(_t(spark, data_dir).report_lines)


def truncate_at_sparse_row(spark, data_dir) -> DataFrame:
    return reports.truncate_at_sparse_row(_t(spark, data_dir).report_lines)


def header_aliases(spark, data_dir) -> DataFrame:
    return headers.header_aliases(_t(spark, data_dir).report_lines)


def header_patterns(spark, data_dir) -> DataFrame:
    return headers.header_patterns(_t(spark, data_dir).report_lines)


def coalesce_columns(spark, data_dir) -> DataFrame:
    return reports.coalesce_columns(_t(spark, data_dir).report_lines)


def drop_unnamed_columns(spark, data_dir) -> DataFrame:
    return headers.drop_unnamed_columns(_t(spark, data_dir).report_lines)


def positional_fallback(spark, data_dir) -> DataFrame:
    return headers.positional_fallback(_t(spark, data_dir).report_lines)


def optional_columns(spark, data_dir) -> DataFrame:
    return headers.optional_columns(_t(spark, data_dir).report_lines)


def find_columns(spark, data_dir) -> DataFrame:
    return headers.find_columns(_t(spark, data_dir).report_lines)


def skip_incomplete_reports(spark, data_dir) -> DataFrame:
    return headers.skip_incomplete_reports(_t(spark, data_dir).report_lines)


def clean_reports(spark, data_dir) -> DataFrame:
    return reports.clean_reports(_t(spark, data_dir).report_lines)


def union_reports(spark, data_dir) -> DataFrame:
    return reports.union_reports(_t(spark, data_dir).report_lines)


def source_lineage(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.source_lineage(t.report_lines, t.centers)


def report_month(spark, data_dir) -> DataFrame:
    return reports.report_month_table(_t(spark, data_dir).report_lines)


def december_rollover(spark, data_dir) -> DataFrame:
    return reports.december_rollover(_t(spark, data_dir).report_lines)


def rejects_report(spark, data_dir) -> DataFrame:
    return students.rejects_report(_t(spark, data_dir).report_lines)


# ---- progress and students built from reports ------------------------------------------------

def build_progress(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return progress.build_progress(t.report_lines, t.centers, t.level_ladder)


def drop_blank_required(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return progress.drop_blank_required(t.report_lines, t.centers, t.level_ladder)


def project_output(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return progress.project_output(t.report_lines, t.centers, t.level_ladder)


def target_month(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    inp = in_month(MonthlyInputs(t.report_lines, t.centers, t.level_ladder, t.name_fixes), DEFAULT_LOAD_MONTH)
    return progress.target_month(progress.build_progress(inp.lines, inp.centers, inp.ladder), DEFAULT_LOAD_MONTH)


def sorted_outputs(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return progress.sorted_outputs(t.report_lines, t.centers, t.level_ladder)


def known_name_fixes(spark, data_dir) -> DataFrame:
    return progress.known_name_fixes(build_progress(spark, data_dir), _t(spark, data_dir).name_fixes)


def build_students(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return students.build_students(t.report_lines, t.centers)


def normalize_fields(spark, data_dir) -> DataFrame:
    return students.normalize_fields(_t(spark, data_dir).report_lines)


def full_name(spark, data_dir) -> DataFrame:
    return students.full_name_view(_t(spark, data_dir).report_lines)


def subject_from_level(spark, data_dir) -> DataFrame:
    return students.subject_from_level(_t(spark, data_dir).report_lines)


def subject_level_conflicts(spark, data_dir) -> DataFrame:
    return students.subject_level_conflicts(_t(spark, data_dir).report_lines)


def level_rank_lookup(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return students.level_rank_lookup(t.report_lines, t.level_ladder)


def unknown_level_codes(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return students.unknown_level_codes(t.report_lines, t.level_ladder)


def unparsed_dates(spark, data_dir) -> DataFrame:
    return students.unparsed_dates(_t(spark, data_dir).report_lines)


def ladder_validation(spark, data_dir) -> DataFrame:
    return ladder.ladder_validation(_t(spark, data_dir).level_ladder)


# ---- stored progress analytics ---------------------------------------------------------------

def level_drops(spark, data_dir) -> DataFrame:
    return trends.level_drops(_t(spark, data_dir).progress_store)


def active_level_drops(spark, data_dir) -> DataFrame:
    return trends.active_level_drops(_t(spark, data_dir).progress_store, DEFAULT_ACTIVE_MONTH)


def level_drop_summary(spark, data_dir) -> DataFrame:
    return trends.level_drop_summary(_t(spark, data_dir).progress_store)


def current_levels(spark, data_dir) -> DataFrame:
    return trends.current_levels(_t(spark, data_dir).progress_store)


def stalled_students(spark, data_dir) -> DataFrame:
    return trends.stalled_students(_t(spark, data_dir).progress_store)


def center_progress_rates(spark, data_dir) -> DataFrame:
    return trends.center_progress_rates(_t(spark, data_dir).progress_store)


def next_level_forecast(spark, data_dir) -> DataFrame:
    return trends.next_level_forecast(_t(spark, data_dir).progress_store)


def months_per_level(spark, data_dir) -> DataFrame:
    return trends.months_per_level(_t(spark, data_dir).progress_store)


# ---- batches and loads -----------------------------------------------------------------------

def dedup_by_key(spark, data_dir) -> DataFrame:
    return loading.dedup_by_key(_t(spark, data_dir).student_batch)


def first_non_null_profile(spark, data_dir) -> DataFrame:
    return students.first_non_null_profile(_t(spark, data_dir).student_batch)


def new_rows_only(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return loading.new_rows_only(t.student_batch, t.student_store)


def new_progress_rows(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return loading.new_progress_rows(t.progress_batch, t.progress_store)


def best_row_per_key(spark, data_dir) -> DataFrame:
    return loading.best_row_per_key(loading.typed_progress_batch(_t(spark, data_dir).progress_batch))


def parse_dates(spark, data_dir) -> DataFrame:
    return loading.parse_dates(_t(spark, data_dir).student_batch)


def link_student_id(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return loading.link_student_id(t.progress_store, t.student_store)


def load_students(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return loading.load_students(t.student_batch, t.student_store)


def load_progress(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return loading.load_progress(t.progress_batch, t.progress_store, t.student_store)


def load_metrics(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return loading.load_metrics(t.student_batch, t.student_store, t.progress_batch, t.progress_store)


def batch_review(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return loading.batch_review(t.student_batch, t.progress_batch)


def add_missing_columns(spark, data_dir) -> DataFrame:
    return loading.add_missing_columns(_t(spark, data_dir).progress_store, ["notes", "student_id", "load_batch"])


def diff_preview(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return patches.diff_preview(t.worksheet_patch, t.progress_store)


def patch_column(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return patches.patch_column(t.worksheet_patch, t.progress_store)


def backfill_dates(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return patches.backfill_dates(t.student_store, t.backfill_targets)


def verify_targets(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return patches.verify_targets(t.student_store, t.backfill_targets)


# ---- corrections -----------------------------------------------------------------------------


# ---- arrivals, households, history -----------------------------------------------------------

def report_coverage(spark, data_dir) -> DataFrame:
    return arrivals.report_coverage(_t(spark, data_dir).report_lines)


def late_reports(spark, data_dir) -> DataFrame:
    return arrivals.late_reports(_t(spark, data_dir).report_lines)


def resent_reports(spark, data_dir) -> DataFrame:
    return arrivals.resent_reports(_t(spark, data_dir).report_lines)


def household_groups(spark, data_dir) -> DataFrame:
    return households.household_groups(_t(spark, data_dir).student_store)


def name_fix_candidates(spark, data_dir) -> DataFrame:
    return households.name_fix_candidates(_t(spark, data_dir).progress_store)


def student_profile_history(spark, data_dir) -> DataFrame:
    return students.student_profile_history(_t(spark, data_dir).report_lines)


def merge_students(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return households.merge_students(students.build_students(t.report_lines, t.centers, with_order=True))


def region_report(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return overviews.region_report(t.progress_store, t.centers, DEFAULT_ACTIVE_MONTH)


def report_cards(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return overviews.report_cards(t.progress_store, t.student_store)


def restated_months(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return overviews.restated_months(t.report_lines, t.centers, t.level_ladder)


# ---- loads -----------------------------------------------------------------------------------

def _inputs(spark, data_dir) -> MonthlyInputs:
    t = _t(spark, data_dir)
    return MonthlyInputs(t.report_lines, t.centers, t.level_ladder, t.name_fixes, t.student_store, t.progress_store)


def prepare_load_files(spark, data_dir) -> DataFrame:
    return monthly.prepare_load_files(_inputs(spark, data_dir), DEFAULT_LOAD_MONTH)


def monthly_load(spark, data_dir) -> DataFrame:
    return monthly.monthly_load(_inputs(spark, data_dir), DEFAULT_LOAD_MONTH)


def load_history(spark, data_dir) -> DataFrame:
    return history.load_history(_inputs(spark, data_dir))
