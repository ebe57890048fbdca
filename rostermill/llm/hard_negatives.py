"""Hard negatives by inner product, found with R-trees over tiles of the vectors.

Spark range-partitions the vectors by label and first component into tiles of bounded size. In a task, a
tile is packed into an R-tree: each label's rows are sorted into slabs along the first component, then
along the second inside a slab, and neighbours share a leaf. The smallest and largest value of every component
bound the inner products that a box can hold. A search opens the box with the highest bound first, and leaves out
boxes outside its score windows and those that can't reach the results it has. Queries come in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rostermill.llm.shared import int_setting, saved

TILE_ROWS, BLOCK_ROWS, LEAF_ROWS, FANOUT = 1 << 16, 1 << 16, 128, 8
FOUND = "anchor_id long, slot int, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, size, first, v``: each component times ``scale``, rounded down. Rows with a null or empty vector, a null
    id or label, or a null or non-finite component are left out, as are vectors whose scores could exceed 46 bits."""
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, label, vector in zip(batch["vec_id"], batch["label"], batch["embedding"], strict=True):
                v = np.floor(np.asarray(vector, float) * scale)
                if len(v) and np.isfinite(v).all() and np.abs(v).max() * math.sqrt(len(v)) < 2**23:
                    out.append((vec_id, label, len(v), v[0], v.tobytes()))
            yield pd.DataFrame(out, columns=["vec_id", "label", "size", "first", "v"])

    rows = vectors.where("vec_id is not null and label is not null and embedding is not null")
    return rows.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").mapInPandas(
        convert, "vec_id long, label string, size int, first double, v binary")


class RTree:
    """A tile's vectors in packed boxes, searched by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order, leaves = [], []
        for label in np.unique(labels):
            rows = np.flatnonzero(labels == label)
            rows = rows[np.argsort(vectors[rows, 0], kind="stable")]
            slabs = math.ceil(math.sqrt(math.ceil(len(rows) / LEAF_ROWS)))
            for slab in np.array_split(rows, slabs):
                slab = slab[np.argsort(vectors[slab, min(1, vectors.shape[1] - 1)], kind="stable")]
                for at in range(0, len(slab), LEAF_ROWS):
                    leaves.append((len(order), len(order) + len(slab[at:at + LEAF_ROWS]), label))
                    order.extend(slab[at:at + LEAF_ROWS])
        self.ids, self.vectors = ids[order], vectors[order]
        self.labels = [label for _, _, label in leaves]
        self.spans = [(a, b) for a, b, _ in leaves]
        low = np.stack([self.vectors[a:b].min(axis=0) for a, b in self.spans])
        high = np.stack([self.vectors[a:b].max(axis=0) for a, b in self.spans])
        # From the leaves up to the root; a node's children lie side by side one level down.
        self.levels = [(low, high)]
        while len(low) > 1:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))

    def bounds(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The smallest and largest inner product that each box of each level can hold, for every query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def search(self, query: np.ndarray, bounds: list, wanted: Callable, own_id: int, windows: list[tuple[float, float]], k: int) -> list[list]:
        """For each window of scores the ``k`` best ``(score, -id)``, best first; ``wanted`` tells which labels count."""
        best: list[list] = [[] for _ in windows]

        def useful(low: float, high: float) -> bool:
            # Equal scores may still win by a smaller id.
            return any(low <= to and high >= (max(since, found[0][0]) if len(found) == k else since)
                       for (since, to), found in zip(windows, best, strict=True))

        top = len(self.levels) - 1
        queue = [(-bounds[top][1][0], top, 0)]
        while queue:
            high, level, node = heapq.heappop(queue)
            if not useful(bounds[level][0][node], -high):
                continue
            if level:
                low, high = bounds[level - 1]
                for child in range(node * FANOUT, min((node + 1) * FANOUT, len(low))):
                    if useful(low[child], high[child]):
                        heapq.heappush(queue, (-high[child], level - 1, child))
            elif wanted(self.labels[node]):
                a, b = self.spans[node]
                scores = self.vectors[a:b] @ query
                for (since, to), found in zip(windows, best, strict=True):
                    least = max(since, found[0][0]) if len(found) == k else since
                    for at in np.flatnonzero((scores >= least) & (scores <= to)):
                        entry = (scores[at], -self.ids[a + at])
                        if -entry[1] == own_id:
                            continue
                        if len(found) < k:
                            heapq.heappush(found, entry)
                        elif entry > found[0]:
                            heapq.heapreplace(found, entry)
        return [sorted(found, reverse=True) for found in best]


def searched(tiles: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of all tiles for each window ``(since, to)`` of each anchor: ``anchor_id, slot, vec_id, score``.

    Only rows of the anchor's label count, or only those of other labels. Every block of anchors meets every tile
    that may hold wanted rows; both have a bounded number of rows.
    """
    blocks = max(1, -(-anchors.count() // BLOCK_ROWS))
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    # One row for each tile and vector size, so one for thousands of vectors.
    held = tiles.groupBy(F.col("tile").alias("in_tile"), F.col("size").alias("held_size")).agg(F.min("label").alias("one"), F.max("label").alias("two"))
    fits = F.col("label").between(F.col("one"), F.col("two")) if same_label else (F.col("one") != F.col("label")) | (F.col("two") != F.col("label"))
    sent = anchors.join(F.broadcast(held), (F.col("size") == F.col("held_size")) & fits)
    sent = sent.select(F.col("in_tile").alias("tile"), "size", "block", "vec_id", "label", "v", "windows")
    rows = tiles.select("tile", "size", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "label", "v")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            matrix = lambda part: np.stack([np.frombuffer(v) for v in part["v"]])
            tree = RTree(left["vec_id"].to_numpy(), left["label"].to_numpy(), matrix(left))
            for at in range(0, len(right), 1024):
                part = right.iloc[at:at + 1024]
                queries = matrix(part)
                bounds = tree.bounds(queries)
                for n, (anchor, label, windows) in enumerate(zip(part["vec_id"], part["label"], part["windows"], strict=True)):
                    spans = [(w["since"], w["to"]) for w in windows]
                    own = [(low[n], high[n]) for low, high in bounds]
                    found = tree.search(queries[n], own, lambda held: (held == label) == same_label, anchor, spans, k)
                    out += [(anchor, slot, -minus, int(score)) for slot, best in enumerate(found) for score, minus in best]
        return pd.DataFrame(out, columns=["anchor_id", "slot", "vec_id", "score"])

    keys = ["tile", "size", "block"]
    found = rows.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mined(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vec_id, label, embedding``.

    Scores are inner products of the vectors times ``scale``, rounded down. An anchor's positives are its
    best ``positives`` other rows of the same label. For each of them the best ``negatives`` rows of other
    labels follow whose score is ``least`` to ``most`` % of the positive's; ties go to the smaller vec_id. An anchor without
    positives, or a positive without negatives, gives no rows. Vectors of different sizes never meet. Rows that take no part
    are listed at ``whole_vectors``; of rows that repeat an id, each counts. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    # Of equal vectors with one label only those with the smallest ids can be among the best.
    equal = Window.partitionBy("label", "v").orderBy("vec_id")
    chosen = saved(whole_vectors(vectors, scale), "whole-vectors")
    rows = chosen.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= max(positives + 1, negatives)).drop("nth")
    count = max(int_setting(spark, "spark.sql.shuffle.partitions"), -(-chosen.count() // TILE_ROWS))
    tiles = saved(rows.repartitionByRange(count, "size", "label", "first", "vec_id").withColumn("tile", F.spark_partition_id()), "vector-tiles")
    anchors = chosen.where(is_anchor)
    everything = F.array(F.struct(F.lit(-math.inf).alias("since"), F.lit(math.inf).alias("to")))
    near = searched(tiles, anchors.withColumn("windows", everything), True, positives).select(
        "anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = saved(near, "positives")
    # Scores are whole numbers, so the window's ends are rounded inwards.
    window = F.struct("nth", F.ceil(F.col("positive_score") * least / 100).cast("double").alias("since"),
                      F.floor(F.col("positive_score") * most / 100).cast("double").alias("to"))
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    far = searched(tiles, anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), False, negatives)
    return far.withColumn("nth", F.col("slot") + 1).join(near, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
