"""Small helpers of the training-data operators: tables in the shared folder and document keys."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.session import ensure_checkpoint_dir

# A document without an id sorts before every other one.
NO_ID = -(2**63)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name, not used before, inside the folder that all machines share."""
    base = ensure_checkpoint_dir(spark, os.path.join(tempfile.gettempdir(), "rostermill-checkpoints"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later uses neither recompute it nor
    depend on the executors that made it."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each row (null text: empty), and ``text_key``.

    Ids may repeat with different texts, so rows are told apart by both; ``id`` is never null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).select(
        "*", F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_key"))


def int_setting(spark: SparkSession, key: str, least: int = 1) -> int:
    return max(least, int(spark.conf.get(key)))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` to the group that ``key`` names; a group may hold any share of all rows.

    ``size`` counts a group's rows. Fewer than 1000 groups can hold over a thousandth of all rows each:
    those are broadcast, so their rows stay where they are, and only the others' rows are shuffled.
    """
    limit = rows.count() / 1000
    large = F.broadcast(groups.where(F.col(size) > limit))
    others = rows.join(large, key, "left_anti").join(groups.where(F.col(size) <= limit), key, "left")
    return rows.join(large, key).unionByName(others)
