"""Exact search for near-duplicate embeddings by comparing tiles along principal components.

Unit vectors with cosine t or more lie within sqrt(2 - 2t) of each other, so on the first two principal
components a partner is in the same or the next cell of that width. Cells are cut into tiles of bounded
size. Two tiles are multiplied a few components at a time, strongest first; what remains can add at most the
product of the vectors' remaining norms, so rows that can't reach t any more drop out early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.components import components
from rostermill.llm.shared import NO_ID, saved

CELL = ["label", "size", "c1", "c2"]
STEP = 16


def unit(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; none if it is null, empty, zero or not finite."""
    if vector is None or not len(vector):
        return None
    v = np.asarray(vector, float)
    top = np.abs(v).max()
    if not np.isfinite(top) or not top:
        return None
    v = v / top
    return v / math.sqrt(float(v @ v))


def axes(vectors: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """Principal components for each vector size, strongest first, from the vectors whose hash is lowest.
    Any orthogonal axes give the same links; good ones save work."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).collect()
    by_size: dict[int, list[np.ndarray]] = {}
    for row in rows:
        if (v := unit(row[0])) is not None:
            by_size.setdefault(len(v), []).append(v)
    return {n: np.linalg.eigh(np.stack(v).T @ np.stack(v))[1][:, ::-1].copy() for n, v in by_size.items()}


def close(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` that may have partners, and which of them reach the cosine ``least``."""
    rows, cols = np.arange(len(a)), np.arange(len(b))
    rest = lambda x: np.sqrt(np.maximum(0, np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]))
    rest_a, rest_b = rest(a), rest(b)
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], STEP):
        total += a[rows, at:at + STEP] @ b[cols, at:at + STEP].T
        if at + STEP < a.shape[1]:
            may = total + np.outer(rest_a[rows, at + STEP], rest_b[cols, at + STEP]) >= least - 1e-9
            up, across = may.any(axis=1), may.any(axis=0)
            rows, cols, total = rows[up], cols[across], total[up][:, across]
            if not len(rows):
                break
    return rows, cols, total >= least


def near_duplicates(vectors: DataFrame, least: float = 0.93, tile: int = 1024, sample: int = 10_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and not null, their sizes are equal and their cosine is at least
    ``least``. ``n_links`` counts the other rows linked directly; the component is the smallest vec_id that
    links reach. Null, empty, zero and non-finite vectors link with nothing. Equal rows link with each
    other; a null vec_id counts as the smallest and its component is null. At most ``sample`` vectors, a
    bounded number, choose the axes; all are compared.
    """
    turn, width = axes(vectors, sample), math.sqrt(2 - 2 * least) + 1e-9

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, vector, label in zip(batch["vec_id"].tolist(), batch["embedding"], batch["label"].tolist(), strict=True):
                v = None if label is None else unit(vector)
                if v is None:
                    out.append((vec_id, None, 0, 0, 0, None))
                    continue
                v = v @ turn[len(v)] if len(v) in turn else v
                second = v[1] if len(v) > 1 else 0.0
                out.append((vec_id, label, len(v), math.floor(v[0] / width), math.floor(second / width), v.tobytes()))
            yield pd.DataFrame(out, columns=["vec_id", *CELL, "v"])

    rows = saved(vectors.select(F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), "embedding", F.col("label").cast("string").alias("label")).mapInPandas(
        place, "vec_id long, label string, size int, c1 int, c2 int, v binary").withColumn("h", F.xxhash64("label", "v")), "placed-vectors")
    # Equal vectors are one, with a count.
    distinct = rows.where("v is not null").groupBy(*CELL, "h", "v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    counts = distinct.groupBy(*CELL).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    tiled = saved(distinct.join(counts, CELL).withColumn("tile", F.pmod(F.xxhash64("h"), F.col("tiles")).cast("int")), "vector-tiles")
    cells = tiled.select(*CELL, "tiles").distinct()
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    near = cells.select("*", F.explode(steps).alias("s")).select(
        "label", "size", F.col("c1").alias("a1"), F.col("c2").alias("a2"), F.col("tiles").alias("a_tiles"),
        (F.col("c1") + F.col("s.i")).alias("c1"), (F.col("c2") + F.col("s.j")).alias("c2"))
    pairs = (near.join(cells, CELL).withColumn("a_tile", F.explode(F.sequence(F.lit(0), F.col("a_tiles") - 1)))
             .withColumn("b_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .where("a1 < c1 or a2 != c2 or a_tile <= b_tile")
             .withColumn("pair", F.concat_ws("/", "label", "size", "a1", "a2", "a_tile", "c1", "c2", "b_tile")))
    pairs = pairs.withColumn("itself", F.expr("a1 = c1 and a2 = c2 and a_tile = b_tile"))
    vector = ["rep", "h", "copies", "v"]
    one = pairs.select("pair", "itself", "label", "size", F.col("a1").alias("c1"), F.col("a2").alias("c2"), F.col("a_tile").alias("tile"), F.lit(0).alias("side"))
    # A tile compared with itself comes once.
    two = pairs.where("not itself").select("pair", "itself", *CELL, F.col("b_tile").alias("tile"), F.lit(1).alias("side"))
    sides = tiled.join(one.unionByName(two), [*CELL, "tile"]).select("pair", "itself", "side", *vector)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        alone = group["itself"].iloc[0]
        if not len(left) or not alone and not len(right):
            return pd.DataFrame({"rep": [], "h": [], "n": [], "low": []}, dtype="int64")
        right = left if alone else right
        matrix = lambda part: np.stack([np.frombuffer(v) for v in part["v"]])
        rows, cols, linked = close(matrix(left), matrix(right), least)
        if alone:
            linked &= rows[:, None] != cols[None, :]
        left, right = left.iloc[rows], right.iloc[cols]
        # The smallest id that links within this pair of tiles reach, so that no link is lost.
        low_a, low_b = left["rep"].to_numpy().copy(), right["rep"].to_numpy().copy()
        far = np.iinfo(np.int64).max
        up, across = np.nonzero(linked)
        while len(up):
            before = low_a.copy(), low_b.copy()
            np.minimum.at(low_a, up, low_b[across])
            np.minimum.at(low_b, across, low_a[up])
            if alone:
                both = np.full(len(group), far)
                np.minimum.at(both, rows, low_a)
                np.minimum.at(both, cols, low_b)
                low_a, low_b = both[rows], both[cols]
            if (before[0] == low_a).all() and (before[1] == low_b).all():
                break
        out = [pd.DataFrame({"rep": left["rep"], "h": left["h"], "n": linked @ right["copies"].to_numpy(), "low": low_a})]
        if not alone:
            out.append(pd.DataFrame({"rep": right["rep"], "h": right["h"], "n": left["copies"].to_numpy() @ linked, "low": low_b}))
        out = pd.concat(out)
        return out[out["n"] > 0]

    links = saved(sides.groupBy("pair").applyInPandas(compare, "rep long, h long, n long, low long"), "vector-links")
    groups = components(links.select("rep", "low"))
    found = (distinct.select("h", "rep", "copies").join(links.groupBy("rep", "h").agg(F.sum("n").alias("n")), ["rep", "h"], "left")
             .join(groups, F.col("rep") == F.col("node"), "left")
             .select(F.col("h").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")))
    own = F.when(F.col("v").isNotNull(), F.col("h"))
    out = rows.join(found, own == F.col("same"), "left").select(
        F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.nullif(F.coalesce("component", "vec_id"), F.lit(NO_ID)).alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
