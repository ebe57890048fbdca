"""The level ladder: level codes and their ordinal rank.

Codes compare stripped and upper-cased. Ranks are read as whole numbers (``12.0`` is 12). The ladder
is a fixed-size dimension, so it is validated, reduced to one row per code and broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rostermill.functions.text import strip, whole_number
from rostermill.operators.common import bounded_broadcast


class LadderConflict(ValueError):
    """Two ladder rows share a code but carry different ranks."""


def normalised(ladder: DataFrame) -> DataFrame:
    code = F.upper(strip("level"))
    return ladder.select("level", "lvs_value", F.when(code != "", code).alias("code"),
                         whole_number("lvs_value").alias("rank"))


def conflicts(ladder: DataFrame) -> DataFrame:
    """Codes whose rows disagree on the rank (a null rank differs from a number)."""
    n = normalised(ladder)
    return (n.groupBy("code")
            .agg(F.count_distinct(F.coalesce(F.col("rank").cast("string"), F.lit("<null>"))).alias("ranks"))
            .where(F.col("ranks") > 1))


def lookup_table(ladder: DataFrame, validate: bool = True) -> DataFrame:
    """``(code, lvs)``, one row per code; fails on conflicting duplicates when ``validate``."""
    if validate:
        bad = conflicts(ladder).limit(5).collect()
        if bad:
            raise LadderConflict(f"ladder codes with different ranks: {[r['code'] for r in bad]}")
    table = (normalised(ladder).where(F.col("code").isNotNull())
             .groupBy("code").agg(F.min("rank").alias("lvs")))
    return bounded_broadcast(table)


def attach_rank(rows: DataFrame, level_col: str, ladder: DataFrame, out: str = "lvs") -> DataFrame:
    """Left join of rows to the ladder on the normalised code; unknown codes give null."""
    table = lookup_table(ladder)
    code = F.upper(strip(level_col))
    keyed = rows.withColumn("__code", code)
    return (keyed.join(table.withColumnRenamed("code", "__code").withColumnRenamed("lvs", out), "__code", "left")
            .drop("__code"))


def ladder_validation(ladder: DataFrame) -> DataFrame:
    """One row per ladder row with its first problem: duplicate_code, bad_rank, shared_rank, or null."""
    n = normalised(ladder).withColumn("subject", F.substring("code", 1, 1))
    by_code = Window.partitionBy("code")
    by_rank = Window.partitionBy("subject", "rank")
    n = (n.withColumn("code_rows", F.count(F.lit(1)).over(by_code))
         .withColumn("rank_codes", F.size(F.collect_set("code").over(by_rank))))
    problem = (F.when(F.col("code_rows") > 1, F.lit("duplicate_code"))
               .when(F.col("rank").isNull(), F.lit("bad_rank"))
               .when(F.col("rank_codes") > 1, F.lit("shared_rank")))
    return n.select("level", "lvs_value", problem.alias("problem"))
