"""Scores of documents by a masked language model: how well both sides of each word predict it.

A small network sees the two words before and the two after a masked one. Its output is a softmax in two
steps, over classes and over the words of a class, so log-probabilities are exact at little cost. The
vocabulary and the network grow with the corpus: frequent words have a number of their own in the network,
rarer ones share numbers and have their own part of the probability by their counts. Word counts and training cover every document: tasks train on their own part, masking a share of all
words, and weighted means of their parameters start the next round.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.hashing import word_hashes
from rostermill.llm.shared import saved

MIN_DOCS = 3  # words of fewer documents count as unknown
OFTEN = 500  # words of so many documents have a number of their own
LEAST_SIDE = 64  # classes, and words in each, of the smallest network
OFFSETS = (-2, -1, 1, 2)
DEPTH, HIDDEN = 16, 32
PART = 1 << 14  # values in a row that travels between tasks


def summed(docs: DataFrame, measure: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of one array of fixed size from each.

    The arrays travel in slices, and each slice is added up row by row as it arrives, so neither a task nor
    Spark's driver holds more than a few of them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = measure(batches)
        parts = [whole[at:at + PART] for at in range(0, len(whole), PART)]
        yield pd.DataFrame({"part": np.arange(len(parts)), "data": [p.astype(np.float32).tobytes() for p in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch["part"].tolist(), batch["data"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(data, np.float32).astype(float)
        yield pd.DataFrame({"part": list(sums), "data": [x.tobytes() for x in sums.values()]})

    rows = docs.mapInPandas(cut, "part int, data binary").repartition("part").mapInPandas(add, "part int, data binary").collect()
    return np.concatenate([np.frombuffer(r["data"]) for r in sorted(rows, key=lambda r: r["part"])] or [np.zeros(0)])


class Vocabulary(NamedTuple):
    """Hashes of all known words in order, then one place for all unknown words.

    ``ids`` are numbers in the network, which has ``side`` classes of ``side`` words; ``share`` is the
    log-probability of a word among those of its number.
    """

    words: np.ndarray
    ids: np.ndarray
    share: np.ndarray
    side: int

    def places(self, text: str | None) -> np.ndarray:
        h = word_hashes(text)
        at = np.searchsorted(self.words, h)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == h[known]
        return np.where(known, at, len(self.words))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, docs, n`` of every distinct word: its hash, how many documents hold it, and how often it occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4000):
                texts = [word_hashes(t) for t in batch["text"][at:at + 4000]]
                words, n = np.unique(np.concatenate(texts), return_counts=True)
                held = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)[1]
                yield pd.DataFrame({"word": words.view(np.int64), "docs": held, "n": n})

    return docs.select("text").mapInPandas(count, "word long, docs long, n long").groupBy("word").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Every word that at least ``MIN_DOCS`` documents hold, the most frequent with numbers of their own."""
    counts = saved(word_counts(docs), "word-counts")
    known = counts.where(F.col("docs") >= MIN_DOCS).toArrow()
    words, held, n = (known.column(k).to_numpy() for k in ("word", "docs", "n"))
    words = words.view(np.uint64)
    # An eighth of the numbers is shared, the last one by unknown words.
    side = max(LEAST_SIDE, math.ceil(math.sqrt((held >= OFTEN).sum() * 8 / 7)))
    shared = side * side // 8
    own = side * side - shared
    order = np.lexsort((words, -n))
    ids = np.zeros(len(words) + 1, np.int32)
    rank = np.arange(len(words))
    ids[order] = np.where(rank < own, rank, own + (rank - own) * (shared - 1) // max(1, len(words) - own))
    ids[-1] = side * side - 1
    share = np.zeros(len(ids), np.float32)
    share[:-1] = np.log(n / np.bincount(ids[:-1], n, side * side)[ids[:-1]])
    share[-1] = -math.log(max(1, counts.where(F.col("docs") < MIN_DOCS).count()))
    by_hash = np.argsort(words)
    return Vocabulary(words[by_hash], np.append(ids[by_hash], ids[-1]), np.append(share[by_hash], share[-1]), side)


class Network:
    """The window network; parameters lie in one flat array so that they can be averaged."""

    def __init__(self, side: int, flat: np.ndarray | None = None):
        self.side = side
        shapes = {"words": (side * side + 1, DEPTH), "mix": (len(OFFSETS) * DEPTH, HIDDEN), "shift": (HIDDEN,), "classes": (side, HIDDEN),
                  "class_base": (side,), "inner": (side * side, HIDDEN), "inner_base": (side * side,)}
        sizes = np.cumsum([0] + [int(np.prod(s)) for s in shapes.values()])
        if flat is None:
            flat = np.random.default_rng(11).normal(0, 0.1, sizes[-1])
            flat[sizes[3]:] = 0
        self.flat = flat.astype(np.float32)
        self.p = {name: self.flat[a:b].reshape(shape) for (name, shape), a, b in zip(shapes.items(), sizes[:-1], sizes[1:], strict=True)}

    def inputs(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context numbers, inputs and hidden values of the words at the places ``at``."""
        near = at[:, None] + np.array(OFFSETS)
        around = np.where((near >= 0) & (near < len(ids)), ids[np.clip(near, 0, len(ids) - 1)], self.side * self.side)
        x = self.p["words"][around].reshape(len(at), -1)
        return around, x, np.tanh(x @ self.p["mix"] + self.p["shift"])

    def classes(self, goal: np.ndarray) -> Iterator[tuple[int, int, slice]]:
        """First and last place of each class among sorted numbers, and the numbers the class has."""
        edges = np.searchsorted(goal, np.arange(self.side + 1) * self.side).tolist()
        for c, (a, b) in enumerate(pairwise(edges)):
            if a < b:
                yield a, b, slice(c * self.side, (c + 1) * self.side)

    def log_probabilities(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log-probability of each word at ``at``, whose numbers are in ascending order."""
        p, goal = self.p, ids[at]
        h = self.inputs(ids, at)[-1]
        kind = goal // self.side
        logp = np.einsum("ij,ij->i", h, p["classes"][kind] + p["inner"][goal]) + p["class_base"][kind] + p["inner_base"][goal]
        logp -= _log_sums(h @ p["classes"].T + p["class_base"])
        for a, b, span in self.classes(goal):
            logp[a:b] -= _log_sums(h[a:b] @ p["inner"][span].T + p["inner_base"][span])
        return logp

    def step(self, ids: np.ndarray, at: np.ndarray, memory: Network, rate: float = 0.05) -> None:
        """One step of gradient descent with rates that fall with the gradients seen (``memory``).

        Only the rows of words and classes that occur in the step have a gradient, so only those are changed.
        """
        p, n, goal = self.p, len(at), ids[at]
        order = np.argsort(goal, kind="stable")
        at, goal = at[order], goal[order]
        around, x, h = self.inputs(ids, at)

        def descend(name: str, rows: np.ndarray | slice, grad: np.ndarray) -> None:
            grad /= n
            seen = memory.p[name][rows] + grad * grad
            memory.p[name][rows] = seen
            np.sqrt(seen, out=seen)
            seen += 1e-6
            grad *= rate
            grad /= seen
            p[name][rows] -= grad

        def errors(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
            e, total, _ = _exps(logits)
            e /= total[:, None]
            e[np.arange(len(e)), right] -= 1
            return e

        every = slice(None)
        error = errors(h @ p["classes"].T + p["class_base"], goal // self.side)
        back = error @ p["classes"]
        descend("classes", every, error.T @ h)
        descend("class_base", every, error.sum(0))
        for a, b, span in self.classes(goal):
            error = errors(h[a:b] @ p["inner"][span].T + p["inner_base"][span], goal[a:b] - span.start)
            back[a:b] += error @ p["inner"][span]
            descend("inner", span, error.T @ h[a:b])
            descend("inner_base", span, error.sum(0))
        back *= 1 - h * h
        near = (back @ p["mix"].T).reshape(-1, DEPTH)
        descend("mix", every, x.T @ back)
        descend("shift", every, back.sum(0))
        flat = around.ravel()
        order = np.argsort(flat, kind="stable")
        words, first = np.unique(flat[order], return_index=True)
        descend("words", words, np.add.reduceat(near[order], first))


def _exps(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """The exps of ``x`` less a value for each row, their sum in each row, and that value: 0 while all sums fit."""
    ones = np.ones(x.shape[1], x.dtype)
    with np.errstate(over="ignore"):
        e = np.exp(x)
        total = e @ ones
    if total.min(initial=1) > 1e-20 and total.max(initial=1) < 1e30:
        return e, total, 0.0
    top = x.max(axis=1)
    e = np.exp(x - top[:, None])
    return e, e @ ones, top


def _log_sums(x: np.ndarray) -> np.ndarray:
    _, total, top = _exps(x)
    return np.log(total) + top


def numbered(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``doc_id`` of every row and its whole text as the network reads it.

    ``ids`` are the numbers of its words as 32-bit integers, ``share`` is the sum of the words' own parts of the
    probability, and ``seed`` is a checksum of the text.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at:at + 1000]
                places = [known.places(t) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").array, "ids": [known.ids[p].tobytes() for p in places],
                    "share": [known.share[p].sum(dtype=float) for p in places],
                    "seed": [zlib.crc32((t or "").encode("utf-8", "surrogatepass")) for t in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(number, "doc_id long, ids binary, share double, seed long")


def fit(texts: DataFrame, side: int, mask: float = 0.15, rounds: int = 2, batch_words: int = 2048) -> np.ndarray:
    """Network parameters learnt from every one of the ``numbered`` texts.

    ``mask`` is the share of all words that each round predicts. Documents decide by their text which words
    those are, so a repeated task repeats its result. Without any word the network stays as it began.
    """
    start = Network(side).flat
    # Each task sends a whole network, so there are as many tasks as cores, however many parts the texts have.
    texts = texts.select("ids", "seed").coalesce(texts.sparkSession.sparkContext.defaultParallelism)

    for turn in range(rounds):
        def learn(batches: Iterator[pd.DataFrame], start: np.ndarray = start, turn: int = turn) -> np.ndarray:
            net, memory, seen = Network(side, start.copy()), Network(side, np.zeros_like(start)), 0
            waiting, places, size = [], [], 0

            def step() -> None:
                nonlocal waiting, places, size, seen
                ids, at = np.concatenate(waiting), np.concatenate(places)
                for k in range(0, len(at), batch_words):
                    net.step(ids, at[k:k + batch_words], memory)
                seen, waiting, places, size = seen + len(at), [], [], 0

            base = 0
            gap = np.full(max(OFFSETS), side * side, np.int32)  # between documents
            for batch in batches:
                for data, seed in zip(batch["ids"], batch["seed"].tolist(), strict=True):
                    ids = np.frombuffer(data, np.int32)
                    chosen = np.flatnonzero(np.random.default_rng([turn, seed]).random(len(ids)) < mask)
                    waiting += [ids, gap]
                    places.append(chosen + base)
                    base += len(ids) + len(gap)
                    size += len(chosen)
                    if size >= batch_words:
                        step()
                        base = 0
            if size:
                step()
            return np.append(net.flat * np.float32(seen), np.float32(seen))

        total = summed(texts, learn)
        if len(total) and total[-1]:
            start = (total[:-1] / total[-1]).astype(np.float32)
    return start


def likelihoods(texts: DataFrame, side: int, parameters: np.ndarray, span: int = 8192) -> DataFrame:
    """``scored`` for texts that are ``numbered`` already."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = Network(side, parameters)
        nothing = side * side
        gap = np.full(max(OFFSETS), nothing, np.int32)
        for batch in batches:
            texts, at = [np.frombuffer(data, np.int32) for data in batch["ids"]], 0
            sizes, sums = np.array([len(t) for t in texts]), batch["share"].to_numpy(copy=True)
            while at < len(texts):  # short texts go through the network together
                end, size = at + 1, sizes[at]
                while end < len(texts) and size + sizes[end] <= span:
                    size += sizes[end]
                    end += 1
                ids = np.concatenate([x for t in texts[at:end] for x in (t, gap)])
                owner = np.repeat(np.arange(at, end), sizes[at:end] + len(gap))
                real = np.flatnonzero(ids < nothing)
                for k in range(0, len(real), span):
                    part = real[k:k + span]
                    part = part[np.argsort(ids[part], kind="stable")]
                    sums += np.bincount(owner[part], net.log_probabilities(ids, part), len(texts))
                at = end
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": sizes, "log_likelihood": sums,
                                "per_word": [s / n if n else None for s, n in zip(sums, sizes, strict=True)]})

    return texts.select("doc_id", "ids", "share").mapInPandas(score, "doc_id long, n_words long, log_likelihood double, per_word double")


def train(docs: DataFrame, mask: float = 0.15, rounds: int = 2, batch_words: int = 2048) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and network parameters learnt from every document; see ``fit``."""
    known = vocabulary(docs)
    return known, fit(saved(numbered(docs, known), "numbered-texts"), known.side, mask, rounds, batch_words)


def scored(docs: DataFrame, known: Vocabulary, parameters: np.ndarray) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` of every row, over each word of its whole text.

    ``log_likelihood`` is the sum of the words' log-probabilities given both sides. Null and empty texts have
    no word, a sum of 0 and no mean.
    """
    return likelihoods(numbered(docs, known), known.side, parameters)


def scored_by_own_model(docs: DataFrame) -> DataFrame:
    """``scored`` by a model trained on these same documents, whose words are looked up once for both."""
    known = vocabulary(docs)
    texts = saved(numbered(docs, known), "numbered-texts")
    return likelihoods(texts, known.side, fit(texts, known.side))
