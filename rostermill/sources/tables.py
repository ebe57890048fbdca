"""Access to the stored tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "report_lines", "centers", "level_ladder", "corrections", "student_batch", "student_store",
    "progress_store", "progress_batch", "worksheet_patch", "backfill_targets", "name_fixes",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table. Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table that loads append to; columns added later are null in older files."""
    return spark.read.option("mergeSchema", "true").parquet(path)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, path).report_lines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        df = read_table(self.spark, self.data_dir, name)
        if name == "report_lines":
            # Per-line work is heavy (array and text expressions); use every core even when the
            # lines arrive as a single small file.
            from rostermill.operators.common import spread
            df = spread(df)
        return df
