"""How document filters overlap: what each one removes in every order of application.

The ids that fail a filter are kept as sorted posting lists, one for each part, id range and filter. What a
filter removes after others is the difference between its list and the union of theirs. Lists of one range
are merged in one task, and sizes of all ranges are added up, so a part may hold any share of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import NO_ID, int_setting, saved

# Ids in one posting list, at most (but for rows that sampling places unevenly).
RANGE_ROWS = 1 << 20
UPPER, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def failures(text: str | None) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, has many capitals, or holds a symbol of code or markup.

    Words are runs without ASCII white space. A null text is empty, which is short and nothing else.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, UPPER))
    return (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text),
            len(data.translate(None, SYMBOLS)) < len(data))


def document_failures(docs: DataFrame) -> DataFrame:
    """``part, id, A, B, C, D, E`` of every row of ``doc_id, text, source``: which filters its text fails.

    A: under 50 words. B: distinct words under 65 % of all. C: capitals A-Z over 5 % of the characters. D: any of
    ``#$%&*|``. E: a smaller doc_id has the identical text. The part is the source; null counts as empty,
    and a null doc_id as the smallest id.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([failures(t) for t in batch["text"]], columns=list("ABCD"), dtype=bool)
            digests = [hashlib.sha256((t or "").encode("utf-8", "surrogatepass")).digest() for t in batch["text"]]
            yield pd.concat([batch[["part", "id"]].reset_index(drop=True), found, pd.Series(digests, name="digest", dtype=object)], axis=1)

    rows = docs.select(F.coalesce("source", F.lit("")).alias("part"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    rows = saved(rows.mapInPandas(check, "part string, id long, A boolean, B boolean, C boolean, D boolean, digest binary"), "filter-failures")
    # Only the first document of each text passes E. Joining on its id too spreads the copies over all tasks.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return rows.join(first, ["digest", "id"], "left").select(
        "part", "id", *"ABCD", F.col("first").isNull().alias("E"))


def posting_lists(rows: DataFrame, lists: list[str]) -> DataFrame:
    """``part, range, list, ids``: the sorted ids of the rows of ``part, id, ...`` for which the column ``list`` is
    true, and under the name ``all`` every id. Rows that share part and id count as one document."""
    rows = saved(rows, "listed-rows")
    parts = max(int_setting(rows.sparkSession, "spark.sql.shuffle.partitions"), -(-rows.count() // RANGE_ROWS))
    ranged = rows.repartitionByRange(parts, "part", "id").withColumn("range", F.spark_partition_id())
    names = F.array(F.lit("all"), *[F.when(F.col(c), F.lit(c)) for c in lists])
    entries = ranged.select("part", "range", "id", F.explode(F.array_compact(names)).alias("list"))
    return entries.groupBy("part", "range", "list").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def among(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``others``; each search goes on from the last one's place."""
    if not len(others):
        return np.zeros(len(ids), bool)
    at = np.searchsorted(others, ids)
    return others[np.minimum(at, len(others) - 1)] == ids


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sorted ids of either list: those of the shorter one that are missing go to their places in the longer."""
    long, short = (a, b) if len(a) >= len(b) else (b, a)
    new = short[~among(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def overlaps(lists: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """Sizes for each part, filter and set of filters applied before it (bits of ``before``, in filter order).

    ``fails`` and ``removed`` count the documents failing the filter, and those that no earlier one took; ``kept``
    what is left afterwards, and ``lost_<mark>`` the removed ones on the list of that mark.
    """
    columns = ["kept", "fails", "removed", *[f"lost_{m}" for m in marks]]

    def sizes(group: pd.DataFrame) -> pd.DataFrame:
        ids = dict(zip(group["list"], map(np.asarray, group["ids"]), strict=True))
        fails = [ids.get(f, np.zeros(0, np.int64)) for f in filters]
        taken, out = {0: np.zeros(0, np.int64)}, []
        for n in range(1, len(filters) + 1):
            for chosen in combinations(range(len(filters)), n):
                bits = sum(1 << k for k in chosen)
                taken[bits] = union(taken[bits & (bits - 1)], fails[chosen[0]])
        for before, gone in taken.items():
            for k, name in enumerate(filters):
                if not before >> k & 1:
                    removed = fails[k][~among(fails[k], gone)]
                    lost = [int(among(removed, ids.get(m, np.zeros(0, np.int64))).sum()) for m in marks]
                    out.append((group["part"].iloc[0], name, before, len(ids["all"]) - len(gone) - len(removed), len(fails[k]), len(removed), *lost))
        return pd.DataFrame(out, columns=["part", "filter", "before", *columns])

    schema = "part string, filter string, before int, " + ", ".join(f"{c} long" for c in columns)
    found = lists.groupBy("part", "range").applyInPandas(sizes, schema)
    return found.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in columns])


def every_order(sizes: DataFrame, filters: list[str]) -> DataFrame:
    """``sizes`` for each order of all filters and each step in it, with ``redundant`` (failing the filter, gone before),
    ``unique_fails`` (failing no other filter) and ``shapley`` (what the filter removes, summed over all orders)."""
    n, others = len(filters), (1 << len(filters)) - 1
    bit = {f: 1 << k for k, f in enumerate(filters)}
    steps = [("".join(order), k + 1, f, sum(bit[g] for g in order[:k])) for order in permutations(filters) for k, f in enumerate(order)]
    steps = sizes.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before int")
    # A set of k filters comes before one filter, and the rest behind it, in k! (n - 1 - k)! orders.
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1)
    alone = F.lit(others) - F.element_at(F.create_map(*[F.lit(x) for kv in bit.items() for x in kv]), F.col("filter"))
    whole = sizes.groupBy("part", "filter").agg(F.sum(F.col("removed") * orders).cast("long").alias("shapley"),
                                                F.sum(F.when(F.col("before") == alone, F.col("removed"))).alias("unique_fails"))
    return (sizes.join(F.broadcast(steps), ["filter", "before"]).join(whole, ["part", "filter"])
            .withColumn("redundant", F.col("fails") - F.col("removed")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, filter_order, step`` with the counts of ``overlaps`` and ``every_order`` for the filters of ``document_failures``.

    ``labels`` (``doc_id, quality, toxic``) mark good and toxic documents; ids that repeat there have every mark of theirs,
    null ids and marks count as none. No documents give no rows.
    """
    filters = list("ABCDE")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = document_failures(docs).join(marks, "id", "left")
    lists = saved(posting_lists(rows, [*filters, "good", "toxic"]), "posting-lists")
    return every_order(saved(overlaps(lists, filters, ["good", "toxic"]), "filter-overlaps"), filters)
