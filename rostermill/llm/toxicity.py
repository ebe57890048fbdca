"""Toxic passages as maximum-scoring segments of word log-odds, judged by extreme-value statistics.

Words score the log-odds of toxic against other documents, under a Dirichlet prior with the words'
overall frequencies. One linear scan finds all maximal segments of positive score. In clean text the best
score of n words follows an extreme-value distribution, so a segment counts by how much it exceeds what n
words reach by chance; a logistic curve turns a document's sum into the chance of its label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import held_out, saved

_words = re.compile(r"[^\W\d_]+").findall
MARGIN = 0.25  # what a word without a weight costs, so that lone weights don't join over long gaps


def features(word: str) -> set[str]:
    """The word and its stems of four and six letters, which inflected forms share."""
    return {f"{word}$", word[:4], word[:6]}


def segments(weights: list[tuple[int, float]], n: int) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score) of ``n`` words, in linear time.

    ``weights`` has the place and weight of the words that have one; each other word costs ``MARGIN``.
    """
    # First word, end, sum before, sum after, and the nearest earlier segment with a smaller sum before.
    found: list[tuple[int, int, float, float, int]] = []
    total, done = 0.0, 0
    for place, weight in weights:
        total -= MARGIN * (place - done)
        before, total, done = total, total + weight, place + 1
        if weight <= 0:
            continue
        first, low, k = place, before, len(found) - 1
        while k >= 0 and found[k][2] >= low:
            k = found[k][4]
        while k >= 0 and found[k][3] < total:
            first, _, low, _, earlier = found[k]
            del found[k:]
            k = earlier
        found.append((first, done, low, total, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class Model:
    """Feature weights, the decay of chance scores, and the curve from excess to probability."""

    weights: dict[str, tuple[float, float]] = field(default_factory=dict)  # feature: log-odds, z-score
    decay: float = 1.0
    slope: float = 0.0
    base: float = -20.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def weight(self, word: str) -> float:
        if (found := self.known.get(word)) is None:
            if len(self.known) > 300_000:
                self.known.clear()
            have = [self.weights[f] for f in features(word) if f in self.weights]
            found = self.known[word] = max(have, key=lambda x: abs(x[1]))[0] if have else 0.0
        return found

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Significant segments with their excess over chance, and the count of words."""
        words = _words((text or "").lower())
        scored = [(k, w) for k, w in enumerate(map(self.weight, words)) if w]
        chance = math.log(len(words) + 1)
        return [(a, b, x) for a, b, s in segments(scored, len(words)) if (x := self.decay * s - chance) > 0], len(words)

    def probability(self, excess: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.base + self.slope * excess))))


def _decay(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive root x of sum(share * exp(x * weight)) = 1, for scores with a negative mean."""
    low, high = 0.0, 1.0
    value = lambda x: float((share * np.exp(np.minimum(x * weights, 500))).sum())
    if not (weights > 0).any() or (weights * share).sum() >= 0:
        return 1.0
    while value(high) < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1 else (low, middle)
    return high


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, min_z: float = 3.0, min_odds: float = 1.5) -> Model:
    """Learn from at most ``max_documents`` labelled documents outside the held-out fold.

    The sample is the same in every run: those whose ids hash lowest. Copies of a text count once, so a text
    that was copied often doesn't make its words look toxic. Ids with several labels count by the highest.
    Words get a weight if their log-odds are at least ``min_odds`` and ``min_z`` standard errors from 0:
    long documents hold more of every word, and that alone must not count. Without labelled rows, or with one label only, the model has no weights and scores the base rate.
    """
    label = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    label = (label.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(label), "doc_id")
                   .groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")),
                   "labelled-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                own = {f for word in set(_words((text or "").lower())) for f in features(word)}
                seen.update((f, int(toxic)) for f in own)
            yield pd.DataFrame([(f, y, n) for (f, y), n in seen.items()], columns=["feature", "toxic", "n"])

    each = sample.mapInPandas(count, "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("yes"),
        F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.col("n"))).alias("no"))
    words = F.avg(F.size(F.split("text", " "))).alias("words")
    sizes = {r["toxic"]: (r["n"], r["words"]) for r in sample.groupBy("toxic").agg(F.count("*").alias("n"), words).collect()}
    toxic, other = sizes.get(1, (0,))[0], sum(v[0] for k, v in sizes.items() if k != 1)
    if not toxic or not other:
        return Model(base=20.0 if toxic else -20.0)
    # Documents with the feature against those without, with a prior worth ten documents of the overall rate.
    prior = 10 * (F.col("yes") + F.col("no")) / (toxic + other)
    yes, no = F.col("yes") + prior, F.col("no") + prior
    odds = F.log(yes / (toxic + 10 - yes)) - F.log(no / (other + 10 - no))
    found = (each.select("feature", odds.alias("odds"), (odds / F.sqrt(1 / yes + 1 / no)).alias("z"),
                         (F.col("no") / other).alias("share"))
             .where((F.abs("z") >= min_z) & (F.abs("odds") >= min_odds)).toPandas())
    model = Model({f: (o, z) for f, o, z in zip(found["feature"], found["odds"], found["z"], strict=True)})
    # From the share of clean documents with a feature to its share of their words.
    share = found["share"].to_numpy() / max(words for k, (_, words) in sizes.items() if k != 1)
    share = share / max(1.0, 2 * share.sum())
    model.decay = _decay(np.append(found["odds"].to_numpy(), -MARGIN), np.append(share, 1 - share.sum()))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            excess = [sum(x for *_, x in model.passages(text)[0]) for text in batch["text"]]
            yield pd.DataFrame({"excess": excess, "toxic": batch["toxic"]})

    points = sample.mapInPandas(measure, "excess double, toxic int").toPandas()
    x, y = np.minimum(points["excess"].to_numpy(), 20.0), (points["toxic"].to_numpy() == 1).astype(float)
    rows, line = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(50):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-rows @ line))
        line = line + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), rows.T @ (y - p) - 0.01 * line)
    model.base, model.slope = float(line[0]), max(0.0, float(line[1]))
    return model


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, passages`` of each row, from its whole text alone.

    ``passages`` lists the significant segments as (first word, end, excess). Null texts are empty; an
    empty text scores as one without a toxic passage.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.passages(text)[0] for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "score": [model.probability(min(20.0, sum(x for *_, x in f))) for f in found],
                "passages": [[{"first": a, "end": b, "excess": x} for a, b, x in f] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, score double, passages array<struct<first: int, end: int, excess: double>>")


def not_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores under ``threshold``; all columns as they were."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(min(20.0, sum(x for *_, x in model.passages(t)[0]))) for t in texts], dtype=float)

    return docs.where(score("text") < threshold)
