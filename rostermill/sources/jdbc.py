"""Stored tables in a relational database, read in parallel ranges and appended to.

Spark's JDBC writer can only insert, so keyed updates (id linking, patches, backfills) are written
as new rows to a separate table for the database to merge; the operators compute them as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 16) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into ``num_partitions`` range queries."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Insert the rows of ``df`` into ``table``; the caller has already removed stored keys."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=dict(properties or {}))
