"""Exact copies, filter overlaps and hard negatives against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from rostermill.llm import exact_copies, filter_audit, hard_negatives

SENTENCES = ["Ein Satz. ", "word word word! ", "Ünïcode 語 text\n", "no end here ", "", "A CAPITAL idea? ", "100 % & more. "]


def made_texts(n: int) -> list[tuple]:
    rng = random.Random(4)
    texts = ["".join(rng.choices(SENTENCES, k=rng.choice([0, 1, 30, 400]))) for _ in range(n // 2)]
    texts += [None, "", "x" * 20_000, "x" * 20_001]
    return [(k, rng.choice(texts)) for k in range(n)] + [(None, texts[0]), (None, "only here"), (n, texts[1]), (n, texts[1])]


def test_chunks_join_to_the_text_and_stay_short(spark):
    table = spark.createDataFrame(made_texts(60), "doc_id long, text string").where("text is not null")
    parts = F.col("parts")
    out = table.select("text", exact_copies.chunks(F.col("text")).alias("parts")).select(
        (F.array_join(parts, "") == F.col("text")).alias("same"), F.array_max(F.transform(parts, F.char_length)).alias("most")).collect()
    assert all(r.same and (r.most or 0) <= 8001 for r in out)


def test_copies_share_chunks_behind_an_insertion(spark):
    rng = random.Random(5)
    body = " ".join("w" * rng.randrange(1, 9) + rng.choice(["", "", "", "."]) for _ in range(9000))
    both = spark.createDataFrame([(body,), (f"Inserted words. {body}",)], "text string").select(exact_copies.chunks(F.col("text"))).collect()
    a, b = (set(r[0]) for r in both)
    assert len(a & b) > 0.7 * len(a)


def test_exact_copies_equal_brute_force(spark):
    rows = made_texts(60)
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, recipe int")
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    top = {t: max(ids, key=lambda i: -1 if i is None else i) for t, ids in groups.items()}
    out = exact_copies.exact_copies(table).collect()
    assert sorted(map(str, ((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out))) == sorted(map(str, (
        (i, top[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)))
    kept = [(r.doc_id, r.text_sha256) for r in out if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in out if r.kept)
    left = exact_copies.without_copies(table)
    assert left.columns == table.columns and sorted(r.text or "" for r in left.collect()) == sorted(groups)
    assert exact_copies.exact_copies(table.limit(0)).count() == exact_copies.without_copies(table.limit(0)).count() == 0


def test_chunks_that_share_an_identifier_are_named_anew(spark):
    table = spark.createDataFrame([(1, "one text"), (2, "two text"), (3, "two text")], "doc_id long, text string")

    def colliding(chunk, seed):
        return exact_copies.identifier(chunk, seed) if seed > 1 else exact_copies.identifier(F.length(chunk).cast("string"), seed)

    assert exact_copies.verified_seed(table, colliding) == 2
    assert {r.doc_id: r.keep_id for r in exact_copies.exact_copies(table, colliding).collect()} == {1: 1, 2: 3, 3: 3}


def brute_audit(docs: list[tuple], good: set, toxic: set) -> dict:
    seen, parts = set(), {}
    for doc_id, text, source in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        parts.setdefault(source or "", []).append((doc_id, {f for f, x in zip("ABCDE", fails, strict=True) if x}))
    out = {}
    for part, rows in parts.items():
        removed = {}
        for order in permutations("ABCDE"):
            for k, f in enumerate(order):
                before = set(order[:k])
                gone = {i for i, fails in rows if f in fails and not fails & before}
                removed[order, k] = len(gone)
                out[part, "".join(order), k + 1] = (
                    sum(not fails & {f, *before} for _, fails in rows), len(gone), sum(f in fails and bool(fails & before) for _, fails in rows),
                    sum(fails == {f} for _, fails in rows), len(gone & good), len(gone & toxic))
        for (p, order, step), row in out.items():
            if p == part:
                out[p, order, step] = (*row, sum(removed[o, o.index(order[step - 1])] for o in permutations("ABCDE")))
    return out


def test_filter_overlaps_equal_brute_force(spark, monkeypatch):
    # Short ranges, so that each part's lists lie in many of them.
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", 7)
    rng = random.Random(6)
    docs = [(k, text, rng.choice(["a", "a", "a", "b", "", None])) for k, text in made_texts(120)[:120]]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 120, 2)]
    table = spark.createDataFrame([(*d, True) for d in docs], "doc_id long, text string, source string, A boolean")
    marks = spark.createDataFrame([*labels, (None, 1, 1)], "doc_id long, quality int, toxic int")
    wanted = brute_audit(docs, {k for k, q, _ in labels if q}, {k for k, _, t in labels if t})
    names = ["kept", "removed", "redundant", "unique_fails", "lost_good", "lost_toxic", "shapley"]
    out = {(r.part, r.filter_order, r.step): tuple(r[n] for n in names) for r in filter_audit.audit(table, marks).collect()}
    assert out == wanted
    assert filter_audit.audit(table.limit(0), marks).count() == 0


def test_sorted_lists_merge():
    rng = np.random.default_rng(3)
    for n, m in [(0, 0), (0, 5), (5, 0), (40, 3), (30, 30)]:
        a, b = (np.unique(rng.integers(0, 60, k)) for k in (n, m))
        assert filter_audit.union(a, b).tolist() == sorted({*a.tolist(), *b.tolist()})
        assert filter_audit.among(a, b).tolist() == [x in b for x in a]


def test_mined_negatives_equal_brute_force(spark, monkeypatch):
    # Small tiles, blocks and leaves, so that searches cross all of their borders.
    for name, rows in [("TILE_ROWS", 50), ("BLOCK_ROWS", 7), ("LEAF_ROWS", 4), ("FANOUT", 2)]:
        monkeypatch.setattr(hard_negatives, name, rows)
    rng = np.random.default_rng(8)
    vectors = [(k, int(rng.integers(0, 3)), (rng.normal(size=6) + 1).round(1).tolist()) for k in range(300)]
    vectors += [(k, 1, [1.5] * 6) for k in range(300, 340)]  # equal vectors: ties go to the smaller id
    odd = [(900, None, [1.0] * 6), (910, 1, None), (920, 1, [1.0, None] * 3), (930, 1, [float("nan")] * 6), (None, 1, [1.0] * 6),
           (940, 1, []), (950, 1, [1e300] * 6), (960, 1, [0.0] * 6), (970, 2, [1.0] * 3)]
    table = spark.createDataFrame([(*v, 0) for v in vectors + odd], "vec_id long, label int, embedding array<double>, tile int")
    ids, labels = np.array([v[0] for v in vectors] + [960]), np.array([v[1] for v in vectors] + [1])
    whole = np.floor(256 * np.array([v[2] for v in vectors] + [[0.0] * 6])).astype(np.int64)
    wanted = set()
    for k in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[k]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:5]:
            fits = [j for j in order if labels[j] != labels[k] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            wanted |= {(ids[k], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(fits)}
    out = hard_negatives.mined(table, F.col("vec_id") % 10 == 0).collect()
    assert len(out) == len(wanted) and {tuple(r) for r in out} == wanted
    assert hard_negatives.mined(table.limit(0), F.lit(True)).count() == 0
