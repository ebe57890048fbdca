"""A folder of CSV reports whose manifest names the current file of each one.

Files are never changed. Publishing writes new files beside the old ones and then a new manifest, a complete list
with the next number; the last manifest written to its end counts. Readers therefore see each report once,
either before or after a change, and a run that fails half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.operators.common import materialize
from rostermill.sources.csv_files import WRITE_OPTIONS, whole_records
from rostermill.sources.folders import subfolders
from rostermill.sources.report_lines import FILE_KEY

MANIFEST = "folder string, file_name string, path string, bytes long, run string"


class ReportStore:
    """Reports under ``root``, each known by the folder and file name it was received with."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def manifest(self) -> DataFrame:
        """``folder, file_name, path, bytes, run``: the current file of each report."""
        done = [int(name) for name, ended in subfolders(self.spark, f"{self.root}/manifest").items() if ended]
        if not done:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest/{max(done)}")

    def publish(self, content: DataFrame) -> DataFrame:
        """Make the lines of ``folder, file_name, row_no, cells`` the current content of their reports.

        Row 0 is the header. Every report becomes one CSV file, its shorter lines filled up with empty
        cells. Other reports keep their files. Returns the new manifest entries.
        """
        run = uuid.uuid4().hex
        # A file has one writer, so its width is found in the same task that its lines are sorted in.
        widths = content.groupBy(*FILE_KEY).agg(F.greatest(F.max(F.size("cells")), F.lit(2)).alias("width"))
        rows = materialize(content.join(widths, FILE_KEY).repartition(*FILE_KEY))
        for width in sorted(r[0] for r in rows.select("width").distinct().collect()):
            lines = rows.where(F.col("width") == width).sortWithinPartitions(*FILE_KEY, "row_no")
            (lines.select(*FILE_KEY, *[F.get("cells", F.lit(k)).alias(f"c{k}") for k in range(width)])
             .write.mode("append").options(**WRITE_OPTIONS).partitionBy(*FILE_KEY).csv(f"{self.root}/files/run={run}"))
        new = materialize(self._written(run))
        numbers = [int(name) for name in subfolders(self.spark, f"{self.root}/manifest")]
        if not new.isEmpty():
            current = self.manifest().join(new, FILE_KEY, "left_anti").unionByName(new)
            current.write.parquet(f"{self.root}/manifest/{max(numbers, default=0) + 1}")
        return new

    def _written(self, run: str) -> DataFrame:
        """The files of a run; names that a path can't hold stand in it as %XX."""
        if not subfolders(self.spark, f"{self.root}/files/run={run}"):
            return self.spark.createDataFrame([], MANIFEST)
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
                 .load(f"{self.root}/files/run={run}").select("path", F.col("length").alias("bytes")))
        name = lambda column: F.url_decode(F.replace(F.regexp_extract("path", f"/{column}=([^/]*)/", 1), F.lit("+"), F.lit("%2B"))).alias(column)
        return files.select(*map(name, FILE_KEY), "path", "bytes", F.lit(run).alias("run"))

    def lines(self) -> DataFrame:
        """``folder, file_name, row_no, cells`` of all reports as they are now; only runs with current files are read."""
        current = materialize(self.manifest())
        runs = [r[0] for r in current.select("run").distinct().collect()]
        if not runs:
            return self.spark.createDataFrame([], "folder string, file_name string, row_no int, cells array<string>")
        files = f"{self.root}/files"
        records = whole_records(self.spark, [f"{files}/run={run}" for run in runs], ["run", *FILE_KEY], base=files)
        return records.join(current.select("run", *FILE_KEY), ["run", *FILE_KEY], "left_semi").select(
            *FILE_KEY, F.col("rec_no").alias("row_no"), "cells")
