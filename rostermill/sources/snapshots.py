"""Point-in-time copies of stored tables under one caller-given stamp, taken before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_path(root: str, table: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/{table}/snapshot={stamp}"


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, stamp: str) -> DataFrame:
    """Copy every table to ``root/<name>/snapshot=<stamp>``; refuse if a copy with that stamp exists.

    Returns one row per table with the row count of its copy, read back from the copy itself.
    """
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(snapshot_path(root, name, stamp))
    counts = [spark.read.parquet(snapshot_path(root, name, stamp))
              .agg(F.lit(name).alias("table_name"), F.lit(stamp).alias("stamp"), F.count(F.lit(1)).alias("rows"))
              for name in tables]
    return reduce(DataFrame.unionByName, counts)
