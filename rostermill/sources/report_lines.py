"""Report lines as received: one row per line of a report file, with the copy it belongs to.

A report arrives as lines ``(folder, file_name, line_no, cells, landed_at)``. A file can land more
than once; the latest ``landed_at`` copy replaces earlier ones. ``.xlsx`` files are raw sheet
extracts (four preamble lines, header on line 4); ``.csv`` files are already cleaned (header on
line 0).

Latest copies are chosen with a grouped ``max`` (partial aggregation before the shuffle, so a file
holding a huge share of the lines costs one small partial row per task) and a semi-join back on the
copy key, never with a window over the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions import months
from rostermill.operators.common import bounded_broadcast, kept_with, materialize

FILE_KEY = ["folder", "file_name"]
COPY_KEY = ["folder", "file_name", "landed_at"]

XLSX_HEADER_LINE = 4
CSV_HEADER_LINE = 0
# File names that a filter on the scan lists, at most.
PUSHED_NAMES = 1000


def is_xlsx(file_name="file_name") -> Column:
    return F.col(file_name).endswith(".xlsx") if isinstance(file_name, str) else file_name.endswith(".xlsx")


def is_csv(file_name="file_name") -> Column:
    return F.col(file_name).endswith(".csv") if isinstance(file_name, str) else file_name.endswith(".csv")


def header_line_no() -> Column:
    """Line number of the header: 4 for raw sheets, 0 for cleaned CSV, null for other files."""
    return F.when(is_xlsx(), F.lit(XLSX_HEADER_LINE)).when(is_csv(), F.lit(CSV_HEADER_LINE))


def latest_copy_keys(lines: DataFrame) -> DataFrame:
    """One row per (folder, file_name): the landed_at of its latest copy."""
    return lines.groupBy(*FILE_KEY).agg(F.max("landed_at").alias("landed_at"))


def latest_copies(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest copy."""
    return lines.join(latest_copy_keys(lines), COPY_KEY, "left_semi")


def report_files(lines: DataFrame) -> DataFrame:
    """Distinct (folder, file_name), repeated landings counted once."""
    return lines.select(*FILE_KEY).distinct()


def header_lines(lines: DataFrame) -> DataFrame:
    """The header line of each latest copy, with its kind.

    These few lines are written once, so that the steps which resolve headers read no other line again.
    """
    def build() -> DataFrame:
        latest = latest_copies(lines)
        return materialize(latest.where(F.col("line_no") == header_line_no())
                           .select(*COPY_KEY, is_xlsx().alias("is_xlsx"), F.col("cells").alias("header")))

    return kept_with(lines, "header_lines", build)


def file_facts(lines: DataFrame) -> DataFrame:
    """The index of report files: one row per (folder, file_name) with its first and last landing, number of
    copies and month facts.

    The per-file table is written once to the checkpoint folder before any month is derived, so the
    month expressions run once per file; otherwise the optimizer may push them below the per-file
    aggregate and evaluate them once per line.
    """
    def build() -> DataFrame:
        files = materialize(lines.groupBy(*FILE_KEY).agg(F.min("landed_at").alias("first_landed"),
                                                         F.max("landed_at").alias("last_landed"),
                                                         F.count_distinct("landed_at").alias("copies")))
        m, y, stamp = months.stamp_parts(F.col("file_name"))
        return files.select("*", m.cast("int").alias("month_no"), y.cast("int").alias("year"),
                            stamp.alias("stamp_month"), months.report_month(F.col("file_name")).alias("report_month"))

    return kept_with(lines, "file_facts", build)


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """All lines of the given ``files`` (folder, file_name), written once, so that later steps read no other file.

    The names of up to ``PUSHED_NAMES`` files also go to the scan, which then skips what holds none of them.
    """
    wanted = materialize(files.select(*FILE_KEY).distinct())
    names = [r[0] for r in wanted.select("file_name").distinct().limit(PUSHED_NAMES + 1).collect()]
    if len(names) <= PUSHED_NAMES:
        lines = lines.where(F.col("file_name").isin(names))
    return materialize(lines.join(bounded_broadcast(wanted), FILE_KEY, "left_semi"))
