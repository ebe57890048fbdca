"""Small shared helpers: null-safe keys, bounded broadcasts and distributed ranking."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rostermill.session import ensure_checkpoint_dir

# Dimension tables above this many rows are joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Meant for dimension tables (centres, ladder, name fixes, per-file layouts); larger inputs are
    marked for a shuffle join instead, so the planner never broadcasts on a size estimate alone.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("shuffle_merge")


def kept_with(df: DataFrame, key, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()``, or what it gave before for this ``df`` and ``key``. The result is kept with ``df`` and goes with it."""
    kept = df.__dict__.setdefault("_kept_results", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores (one small file).

    Large inputs are already split by the scan and pass through untouched; only an input smaller
    than one task per core pays a round-robin shuffle so per-row work uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has no null-safe equal in ``right``.

    Null-safe equality still plans as a hash or sort-merge join. ``right`` is reduced to its
    distinct keys first, so duplicates there cost nothing.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, "left_anti")


def global_rank(df: DataFrame, order: list[Column], name: str = "ord") -> DataFrame:
    """Attach a 1-based position in a total order without moving all rows to one partition.

    The rows are range-partitioned and sorted, written to the checkpoint folder (so both passes see
    the same rows), counted per partition, and offset by the sizes of earlier partitions. Only one
    count per partition reaches the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, "/tmp/rostermill-checkpoints")
    sorted_df = (df.orderBy(*order)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mid", F.monotonically_increasing_id()))
    sorted_df = materialize(sorted_df)
    sizes = sorted_df.groupBy("__pid").count().collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["__pid"]):
        offsets.append((row["__pid"], running))
        running += row["count"]
    off = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __off long")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (sorted_df.join(F.broadcast(off), "__pid")
            .withColumn(name, (F.col("__off") + local + 1).cast("long"))
            .drop("__pid", "__mid", "__off"))


def split_lag(df: DataFrame, keys: list[str], order: list[Column], value: Column, name: str) -> DataFrame:
    """``lag(value)`` over ``keys`` in ``order``, safe when one key holds a large share of the rows.

    A plain window puts every row of a key in one task. Here the rows are range-partitioned on
    ``keys + order`` (so a hot key spreads over many partitions), ``lag`` runs inside each
    (partition, key) chunk, and the first row of a chunk takes the last value of the same key's
    nearest earlier chunk, found on a small table with one row per (partition, key). The chunks are
    checkpointed so partition numbers stay fixed between the two uses.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
              .sortWithinPartitions(*[F.col(k) for k in keys], *order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .withColumn("__v", value))
    w = Window.partitionBy("__pid", *keys).orderBy("__mid")
    chunked = (ranged.withColumn(name, F.lag("__v").over(w))
               .withColumn("__first", F.row_number().over(w) == 1))
    # Both uses below must see the same partition numbers, so the chunks are written once.
    ensure_checkpoint_dir(df.sparkSession, "/tmp/rostermill-checkpoints")
    chunked = materialize(chunked)
    ends = chunked.groupBy("__pid", *keys).agg(F.max_by("__v", "__mid").alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__pid")
    carried = (ends.withColumn("__carry", F.lag("__last").over(earlier)).withColumn("__turn", F.row_number().over(earlier))
               .where(F.col("__turn") > 1)
               .select(F.col("__pid").alias("__a_pid"), "__carry", *[F.col(k).alias(f"__a_{k}") for k in keys]))
    # In sorted ranges only the first key of a partition can continue an earlier chunk: at most ``n`` rows.
    on = reduce(lambda x, y: x & y, [chunked[k].eqNullSafe(carried[f"__a_{k}"]) for k in keys]
                + [chunked["__pid"] == carried["__a_pid"]])
    out = chunked.join(F.broadcast(carried), on, "left")
    out = out.withColumn(name, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col(name)))
    return out.drop("__pid", "__mid", "__v", "__first", "__carry", "__a_pid", *[f"__a_{k}" for k in keys])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder once and return it read back, lineage cut.

    A reliable checkpoint computes its input twice (one job to run it, one to write it) unless the
    input is persisted, so it is persisted for the duration of the write.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession, "/tmp/rostermill-checkpoints")
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
