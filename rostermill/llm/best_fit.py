"""Packing of documents into sequences of a fixed capacity by bulk best fit.

Lengths are small integers, so documents of one length, and sequences with one gap, are alike. Documents
are range-sorted by length, longest first, which gives each its rank. Then every round takes the next
length, sweeps to its successor among the gaps (the smallest gap that it fits), lets ranks decide
which document gets which of the equal gaps, and updates the gaps. The rounds work on counts for each
length and gap; their number and the size of their table depend on the capacity, not on the rows.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import NO_ID, saved
from rostermill.llm.tokens import piece_bytes, tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of whole texts, each text closed by ``end_id``. Only texts of more than ``capacity``
    ids are cut. A null text is empty: one piece that holds the end id."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, end = tokenizer(vocabulary), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = [(doc_id, k, start, len(ids) // 4, zlib.crc32(ids))
                    for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True)
                    for k, (start, ids) in enumerate(piece_bytes(coder.encode(text) + end, capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Beside a null, pandas would round large ids.
    pieces = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(cut, PIECES)
    return pieces.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def plan_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Rows (first, sequence, offset, length, each): the pieces from rank ``first`` up to the next row's go to
    sequences from ``sequence`` on, ``each`` to a sequence, the first of them at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs (first sequence, how many)
    order: list[int] = []  # the gaps that exist, ascending
    plan, rank, opened = [], 0, 0

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(order, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(order, length)
            if at < len(order):
                gap = order[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            else:
                gap, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, left // each)
            taken = full * each
            plan.append((rank, first, capacity - gap, length, each))
            add(gap - each * length, first, full)
            if full < count and left > taken:  # the last sequence takes what is left
                add(gap - (left - taken) * length, first + full, 1)
                full, taken = full + 1, left
            add(gap, first + full, count - full)
            rank, left = rank + taken, left - taken
    return np.array(plan or np.zeros((0, 5)), np.int64)


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. ``order`` names columns that tell pieces of equal
    length apart; rows that are equal there are packed in any order. Other columns pass through.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")
    ranked = saved(pieces.select(row).orderBy(F.desc("row.length"), *[F.col(f"row.`{c}`") for c in order])
                   .withColumn("part", F.spark_partition_id())
                   .withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "ranked-pieces")
    parts = {r["part"]: r["count"] for r in ranked.groupBy("part").count().collect()}
    counts = {r["length"]: r["count"] for r in ranked.groupBy(F.col("row.length").alias("length")).count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    before = np.zeros(max(parts, default=0) + 2, np.int64)
    for part, count in parts.items():
        before[part + 1] = count
    before = np.cumsum(before)
    plan = plan_rounds(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(part: pd.Series, at: pd.Series) -> pd.DataFrame:
        rank = before[part.to_numpy()] + at.to_numpy()
        first, sequence, offset, length, each = plan[np.searchsorted(plan[:, 0], rank, "right") - 1].T
        turn, inner = np.divmod(rank - first, each)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + inner * length})

    return ranked.withColumn("place", place("part", "at")).select("row.*", "place.*")


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Pieces of whole documents with the sequence and the offset that hold each."""
    # Sorting looks at its input twice; the texts are encoded once.
    return pack(saved(cut_pieces(docs, vocabulary, capacity), "token-pieces"), capacity, ["doc_id", "piece", "ids_crc32"])
