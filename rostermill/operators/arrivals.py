"""How reports arrive: coverage of report months, late arrivals and re-sent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.sources.report_lines import COPY_KEY, FILE_KEY, file_facts


def _file_months(lines: DataFrame) -> DataFrame:
    return file_facts(lines).select(*FILE_KEY, "first_landed", "report_month")


def report_coverage(lines: DataFrame) -> DataFrame:
    """Every calendar month between a folder's first and last report month, with its file count.

    Unreadable months need no filter: they form a null group that no calendar month joins, and
    ``min``/``max`` skip them. (A filter here would be pushed below the per-file aggregate and
    evaluated once per line instead of once per file.)
    """
    f = _file_months(lines)
    counts = f.groupBy("folder", F.col("report_month").alias("month")).agg(
        F.count(F.lit(1)).alias("files"))
    span = f.groupBy("folder").agg(F.min("report_month").alias("lo"), F.max("report_month").alias("hi"))
    cal = span.select("folder", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (cal.join(counts, ["folder", "month"], "left")
            .select("folder", "month", F.coalesce("files", F.lit(0)).cast("long").alias("files")))


def late_reports(lines: DataFrame, allowed_days: int = 45) -> DataFrame:
    """Files whose first copy landed more than ``allowed_days`` after the end of their report month."""
    f = _file_months(lines)
    # Midnight UTC, whatever time zone the session shows times in.
    month_end = F.unix_date(F.add_months("report_month", 1)) * 86400
    days = F.floor((F.col("first_landed").cast("double") - month_end) / 86400).cast("int")
    f = f.withColumn("days_late", days)
    return f.where(F.col("days_late") > allowed_days).select(*FILE_KEY, "report_month", "first_landed", "days_late")


def resent_reports(lines: DataFrame) -> DataFrame:
    """Files that landed more than once, and whether every copy equals the first one line by line.

    Each copy is compared with the first copy by an equi-join on the line number; copies are equal
    when they have as many lines as the first and every line matches, so the check is exact and
    never gathers a file in one place.
    """
    copies = lines.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = copies.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"), F.min_by("n_lines", "landed_at").alias("first_n"))
    resent = per_file.where(F.col("copies") > 1)
    ref = (lines.join(resent.select(*FILE_KEY, F.col("first_landed").alias("landed_at")), COPY_KEY, "left_semi")
           .select(*FILE_KEY, "line_no", F.col("cells").alias("ref_cells")))
    others = lines.join(resent.select(*FILE_KEY, "first_landed"), FILE_KEY, "inner").where(
        F.col("landed_at") != F.col("first_landed"))
    same_line = F.coalesce(F.col("cells") == F.col("ref_cells"), F.lit(False))
    matched = (others.join(ref, FILE_KEY + ["line_no"], "left")
               .groupBy(*COPY_KEY).agg(F.count_if(same_line).alias("matched"), F.count(F.lit(1)).alias("n")))
    verdict = (matched.join(resent.select(*FILE_KEY, "first_n"), FILE_KEY)
               .groupBy(*FILE_KEY).agg(F.min((F.col("matched") == F.col("n")) & (F.col("n") == F.col("first_n")))
                                        .alias("same_content")))
    return resent.join(verdict, FILE_KEY, "left").select(
        *FILE_KEY, "copies", "first_landed", "last_landed", F.coalesce("same_content", F.lit(False)).alias("same_content"))
