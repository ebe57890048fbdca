"""Exact Jaccard join of word-shingle sets with a matrix of shingles and groups of similar documents.

A set of n shingles and a partner at threshold t share a shingle among the first n - ceil(t n) + 1 of each, in
any order common to all; rare shingles come first in it. These shingles make up the matrix. It is dealt by
shingle in packed arrays, and only shingles that several sets hold become rows. First each document is
compared with one document under each of its shingles, which joins nearly all families of copies into groups.
Then a row of the matrix lists only the groups that share a shingle. Where it lists many, sketches of the whole
sets rule out most pairs at once. Only documents of different groups whose shared shingles and sizes allow the
threshold are opened and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.components import components
from rostermill.llm.hashing import mixed, shingles
from rostermill.llm.shared import NO_ID, saved
from rostermill.operators.common import bounded_broadcast

WORDS = 5
# Texts whose shingles are held at a time.
TEXTS = 500
# Entries of the matrix that a task packs at a time, and that one part of the matrix holds.
ENTRIES = 1 << 19
# Bits of a sketch are the parities of a set's shingles in 256 classes: two sketches never differ in more bits
# than their sets in shingles.
SKETCH = ["sketch0", "sketch1", "sketch2", "sketch3"]
# Sets under one shingle from which on they are compared by sketch.
CROWD = 16
# A set in one part of the matrix: its key, size, share of rare shingles (of 255) and number of entries there.
HOLDER = np.dtype([("set_id", "<i8"), ("n", "<u4"), ("rare", "u1"), ("entries", "<u4")])


def _row_id() -> Column:
    """The key of a document: ids may repeat with different texts or be null, so it is made of both."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(NO_ID)), "text")


def _set_id(s: np.ndarray) -> int:
    """The key of a set of shingles: equal sets are one."""
    return int(mixed(s ^ np.uint64(77)).sum().astype(np.int64))


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of four 64-bit numbers for each set."""
    bits = np.zeros((len(sets), 64 * len(SKETCH)), np.uint8)
    for row, s in zip(bits, sets, strict=True):
        row[:] = np.bincount((mixed(s) >> np.uint64(56)).astype(np.int64), minlength=len(row)) & 1
    return np.packbits(bits, axis=1).view(np.int64)


def profiles(docs: DataFrame, words: int, often: int = 500) -> DataFrame:
    """Key, id, size, set and sketch of every document; and, as rows without a row number, shingles that one in
    ``often`` documents of a batch hold, and two at least, with their count."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                sets = [shingles(text.as_py(), words) for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["row_id"], part["id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_id(s) for s in sets], pa.int64()), *map(pa.array, _sketches(sets).T)], names)
                # Of these texts, only shingles that two of them hold are counted on.
                new, times = np.unique(np.concatenate(sets), return_counts=True)
                found, place = np.unique(np.concatenate([found, new[times > 1]]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, times[times > 1]]), len(found)).astype(np.int64)
            top = counts >= max(2, len(batch) // often)
            none = pa.nulls(int(top.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(counts[top]), pa.array(found[top].view(np.int64)),
                                              *[none] * len(SKETCH)], names)

    names = ["row_id", "id", "n", "set_id", *SKETCH]
    return docs.mapInArrow(measure, ", ".join(f"{name} long" for name in names))


def _packed(holders: list[tuple], found: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row for each part of the matrix: the sets with entries there, and the low halves of these shingles."""
    s = np.concatenate(found)
    part = ((s >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])[order]
    part, low, known = part[order], s.astype("<u4")[order], np.array(holders, HOLDER)
    first = np.flatnonzero(np.diff(part, prepend=-1) | np.diff(owner, prepend=-1))
    rows = known[owner[first]]
    rows["entries"] = np.diff(first, append=len(part))
    here, at = np.unique(part, return_index=True)
    ends = np.append(at[1:], len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(here), pa.array([rows[a:b].tobytes() for a, b in zip(np.searchsorted(first, at), np.searchsorted(first, ends), strict=True)]),
         pa.array([low[a:b].tobytes() for a, b in zip(at, ends, strict=True)])], ["part", "holders", "shingles"])


def matrix(docs: DataFrame, words: int, percent: int, frequent: np.ndarray, parts: int) -> DataFrame:
    """``shingle, set_id, n, rare`` of the shingles that any partner must share one of, if several sets hold them.

    A shingle is told by its part and 32 bits. Two that fall together are counted as shared, never as one less.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.argsort(frequent, kind="stable")
        known = frequent[place]
        holders, found, size = {}, [], 0
        for batch in batches:
            for text in batch["text"]:
                s = shingles(text.as_py(), words)
                n, set_id, common = len(s), _set_id(s), 0
                if not n or set_id in holders:
                    continue
                if len(known):
                    k = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    often = known[k] == s
                    common = int(often.sum())
                    s = s[np.argsort(np.where(often, place[k] + 1, 0), kind="stable")]
                found.append(s[:n - -(-percent * n // 100) + 1].copy())
                holders[set_id] = (set_id, n, 255 - 255 * common // n, 0)
                size += len(found[-1])
                if size >= ENTRIES:
                    yield _packed(list(holders.values()), found, parts)
                    holders, found, size = {}, [], 0
        if found:
            yield _packed(list(holders.values()), found, parts)

    def several(part: pd.DataFrame) -> pd.DataFrame:
        holders = np.concatenate([np.frombuffer(x, HOLDER) for x in part["holders"]])
        s = np.concatenate([np.frombuffer(x, "<u4") for x in part["shingles"]])
        # Several tasks may have met equal sets: the entries of one stay.
        once = np.zeros(len(holders), bool)
        once[np.unique(holders["set_id"], return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(holders), dtype=np.int32), holders["entries"])
        s, owner = s[once[owner]], owner[once[owner]]
        order = np.argsort(s, kind="stable")
        s, owner = s[order], owner[order]
        equal = s[1:] == s[:-1]
        more = np.append(equal, False) | np.append(False, equal)
        s, rows = s[more].astype(np.int64), holders[owner[more]]
        return pd.DataFrame({"shingle": s | int(part["part"].iloc[0]) << 32, "set_id": rows["set_id"],
                             "n": rows["n"].astype(np.int64), "rare": rows["rare"].astype(np.int32)})

    packed = docs.select("text").mapInArrow(emit, "part int, holders binary, shingles binary")
    return packed.groupBy("part").applyInPandas(several, "shingle long, set_id long, n long, rare int")


def pairs_of_groups(rows: DataFrame, sets: DataFrame, percent: int, crowd: int = CROWD) -> DataFrame:
    """``a, b, n, m``, once for each shingle they share, of the sets of different groups that may reach the threshold.

    ``rows`` are ``shingle, set_id, n, group, held``, where ``held`` counts the sets under the shingle; ``sets`` has the
    sketches. Under a shingle of more than ``crowd`` sets, pairs whose sketches differ in more bits than linked
    sets can differ in shingles are left out.
    """
    def joined(rows: DataFrame) -> DataFrame:
        other = rows.select("shingle", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "shingle"])
        return rows.join(other, "shingle").where("set_id > other_set_id and group != other_group")

    many = joined(rows.where(F.col("held") > crowd).join(sets.select("set_id", *SKETCH), "set_id"))
    apart = " + ".join(f"bit_count({c} ^ other_{c})" for c in SKETCH)
    many = many.where(f"{apart} <= n + other_n - 2 * ceil({percent} * (n + other_n) / {100 + percent}D)")
    few = joined(rows.where(F.col("held") <= crowd))
    found = ["set_id as a", "other_set_id as b", "n", "other_n as m"]
    return few.selectExpr(*found).unionByName(many.selectExpr(*found))


def linked_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that reach the threshold, compared in full; ``texts`` has one text of each set."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, y = None, None
        for batch in batches:
            keep = []
            for b, first, second in zip(batch["b"].to_pylist(), batch["x"], batch["y"], strict=True):
                if b != last:  # pairs come in order of b
                    last, y = b, shingles(second.as_py(), words)
                x = shingles(first.as_py(), words)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("set_id").alias("a"), F.col("text").alias("x"))
    second = texts.select(F.col("set_id").alias("b"), F.col("text").alias("y"))
    return (pairs.join(first.hint("shuffle_merge"), "a").join(second.hint("shuffle_merge"), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def members(docs: DataFrame, words: int, percent: int, order_limit: int) -> DataFrame:
    """``row_id, id, n, first`` of every row: its key, its id, the size of its set, and ``id, row_id`` of the
    document that comes first in its group, null for an empty set."""
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text", _row_id().alias("row_id"))
    made = saved(profiles(docs, words), "set-profiles")
    sizes = made.where("row_id is not null")
    frequent = np.array([r["set_id"] for r in made.where("row_id is null").groupBy("set_id").agg(F.sum("n").alias("n"))
                        .orderBy(F.desc("n"), "set_id").limit(order_limit).collect()][::-1], np.int64).view(np.uint64)
    # Equal sets are one: its first document stands for all.
    same = saved(sizes.where("n > 0").groupBy("set_id").agg(F.min(F.struct("id", "row_id")).alias("first"), F.max("n").alias("n"),
                                                                  *[F.max(c).alias(c) for c in SKETCH]), "distinct-sets")
    entries = same.agg(F.sum(F.expr(f"n - ceil({percent} * n / 100D) + 1"))).first()[0] or 0
    shared = saved(matrix(docs, words, percent, frequent, int(entries) // ENTRIES + 1), "shared-shingles")

    # c shared shingles of the matrix bound what two sets share: c + what follows the longer one's part of it.
    after = f"greatest(ceil({percent} * n / 100D), ceil({percent} * m / 100D)) - 1"
    qualifies = F.expr(f"c + {after} >= ceil({percent} * (n + m) / {100 + percent}D) and 100 * least(n, m) >= {percent} * greatest(n, m)")

    def opened(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs.groupBy("a", "b", "n", "m").agg(F.count("*").alias("c")).where(qualifies).select("a", "b"), "candidate-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = bounded_broadcast(saved(wanted.join(same, "set_id").select("set_id", "first.row_id"), "wanted-sets"))
        texts = docs.join(wanted, "row_id").select("set_id", "text")
        return saved(linked_pairs(pairs, saved(texts.dropDuplicates(["set_id"]), "opened-texts"), words, percent), "links")

    # The document with the fewest rare shingles is most like the others under a shingle.
    lead = shared.groupBy("shingle").agg(F.min(F.struct("rare", "set_id", "n")).alias("lead"))
    links = opened(shared.join(lead, "shingle").where("set_id != lead.set_id").select(
        F.col("set_id").alias("a"), F.col("lead.set_id").alias("b"), "n", F.col("lead.n").alias("m")))
    groups = components(links)

    # Rows of the matrix that several groups share; documents without a group are groups of their own.
    member = shared.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "shingle", "set_id", "n", F.coalesce("component", "set_id").alias("group"))
    spans = member.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                          F.count("*").alias("held")).where("low < high")
    rows = saved(member.join(spans.select("shingle", "held"), "shingle"), "open-groups")
    groups = components(links.unionByName(opened(pairs_of_groups(rows, same, percent))))

    sets = saved(same.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "set_id").alias("group"), F.col("first").alias("own")), "set-groups")
    leads = saved(sets.groupBy("group").agg(F.min("own").alias("first"), F.count("*").alias("size")).where("size > 1"), "group-leads")
    final = sets.join(bounded_broadcast(leads), "group", "left").select("set_id", F.coalesce("first", "own").alias("first"))
    return sizes.join(final, "set_id", "left").select("row_id", "id", "n", "first")


def grouped(docs: DataFrame, words: int = WORDS, percent: int = 75, order_limit: int = 200_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of the two; the component is the
    smallest doc_id that links reach. Texts of fewer words are one shingle. Null and empty texts have none
    and link with nothing. Rows are told apart by id and text; a null doc_id counts as the smallest, and its
    component is null. ``order_limit`` bounds how many frequent shingles have a place of their own in the
    common order, which decides the speed alone.
    """
    return members(docs, words, percent, order_limit).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("first.id", "id"), F.lit(NO_ID)).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = 75, order_limit: int = 200_000) -> DataFrame:
    """One document of each group, with all columns as they were: that with the smallest doc_id.

    A null doc_id counts as the smallest. Different texts under one id are different documents; of equal
    rows one stays. Null and empty texts link with nothing, so all of them stay.
    """
    found = saved(members(docs, words, percent, order_limit).where("n > 0"), "near-copies")
    key = "document_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    keyed = docs.withColumn(key, _row_id())
    extra = found.where("row_id != first.row_id").select(F.col("row_id").alias(key)).distinct()
    kept = keyed.join(extra, key, "left_anti")
    twice = saved(found.where("row_id = first.row_id").groupBy(F.col("row_id").alias(key)).count()
                  .where("count > 1").select(key), "equal-rows")
    if not twice.isEmpty():
        equal = kept.join(twice, key, "left_semi").dropDuplicates([key])
        kept = kept.join(twice, key, "left_anti").unionByName(equal)
    return kept.select(docs.columns)
