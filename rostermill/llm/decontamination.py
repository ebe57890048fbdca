"""Search for benchmark passages in documents, small edits included, by q-gram counts and alignment.

A passage of m characters with at most k edits shares at least m + 1 - q - k q of its character
q-grams with the original, all on diagonals (place in the text less place in the item) at most k apart.
So shared q-grams are counted in diagonal bands that overlap by half; only bands with enough of them
are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import NO_ID

Q = 10
MATCHES = "doc_id long, item_id long, start long, length long, edits int"
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.uint64(pow(_BASE, k, 2**64)) for k in (1, 2, 4)]
_CHUNK = 1 << 20


def normal(text: str | None) -> str:
    """Lower case, with one space for each run of white space. Places of matches refer to this text."""
    return " ".join((text or "").lower().split())


def gram_hashes(text: str) -> np.ndarray:
    """A hash of every run of ten characters, by doubling."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(7)
    if len(h) < Q:
        return h[:0]
    two = h[:-1] * _POWERS[0] + h[1:]
    four = two[:-2] * _POWERS[1] + two[2:]
    eight = four[:-4] * _POWERS[2] + four[4:]
    ten = eight[:-2] * _POWERS[1] + two[8:]
    return (ten ^ (ten >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Items:
    """The q-gram index of a block of benchmark items."""

    def __init__(self, rows: list[tuple[int, str]], edit_rate: float):
        self.ids, self.texts = [r[0] for r in rows], [normal(r[1]) for r in rows]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((sizes * edit_rate).astype(np.int64), np.maximum(0, (sizes - Q) // Q))
        # Added to diagonals, so that bands count from 1 up.
        self.longest = int(sizes.max(initial=0) + self.edits.max(initial=0)) + 1
        self.least = np.maximum(1, sizes + 1 - Q - self.edits * Q)
        grams = [gram_hashes(t) for t in self.texts]
        hashes = np.concatenate(grams or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        self.item, self.place = item[order], place[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Shared q-grams, some at a time: place in the text, item, place in the item."""
        for at in range(0, len(text), _CHUNK):
            h = gram_hashes(text[at:at + _CHUNK + Q - 1])
            near = np.flatnonzero(self.seen[(h >> np.uint64(44)).astype(np.int64)])
            k = np.minimum(np.searchsorted(self.hashes, h[near]), len(self.hashes) - 1)
            same = self.hashes[k] == h[near]
            where, k = near[same] + at, k[same]
            # In repetitive texts one q-gram can have very many places in the items.
            total = np.cumsum(self.count[k])
            cuts = np.searchsorted(total, np.arange(_CHUNK, total[-1] if len(total) else 0, _CHUNK))
            for w, g in zip(np.split(where, cuts), np.split(k, cuts), strict=True):
                times = self.count[g]
                each = np.repeat(self.first[g], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                yield np.repeat(w, times), self.item[each], self.place[each]

    def regions(self, text: str) -> list[tuple[int, int, int]]:
        """Item, and first and last diagonal, of every band that may hold a match."""
        if not len(self.hashes) or len(text) < Q:
            return []
        keys, counts, longest = np.zeros(0, np.int64), np.zeros(0, np.int64), self.longest
        for where, item, place in self.hits(text):
            band = (where - place + longest) // (self.edits[item] + 1)
            new, times = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_counts=True)
            if len(keys):
                new, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
                times = np.bincount(at, np.concatenate([counts, times]), len(new)).astype(np.int64)
            keys, counts = new, times
        keys = keys[counts >= self.least[keys >> 40]]
        out = []
        for key in keys.tolist():
            i, width = key >> 40, int(self.edits[key >> 40]) + 1
            low = (key & (1 << 40) - 1) * width - longest
            if out and out[-1][0] == i and low <= out[-1][2] + 1:
                out[-1] = (i, out[-1][1], low + 2 * width - 1)
            else:
                out.append((i, low, low + 2 * width - 1))
        return out


def aligned(item: str, text: str, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """The place, length and edits of the best match of ``item`` on diagonals ``low`` to ``high``,
    widened by the edits; none if it takes more than ``edits``."""
    low, high = low - edits, high + edits
    exact = text.find(item, max(0, low), max(0, high) + len(item))
    if exact >= 0:
        return exact, len(item), 0
    chars = np.full(high - low + 1 + len(item), -1, np.int64)
    part = text[max(0, low):max(0, low + len(chars))]
    chars[max(0, -low):max(0, -low) + len(part)] = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
    goal = np.frombuffer(item.encode("utf-32-le", "surrogatepass"), np.uint32)
    n, slot = high - low + 1, np.arange(high - low + 1)
    # Cell d of row i: item[:i] against text that ends at low + i + d; begun holds where it starts.
    far, begun = np.int64(1 << 30), slot + low
    # No match begins before the text or ends behind it.
    cost = np.where(begun < 0, far, 0)
    for i, c in enumerate(goal):
        skip = np.append(cost[1:] + 1, far)
        new = cost + (chars[i:i + n] != c)
        up = skip < new
        new = np.where(up, skip, new)
        start = np.where(up, np.append(begun[1:], 0), begun)
        # Extra characters of the text: the least of the cells to the left, one edit a step.
        slope = (new - slot) * n + slot
        best = np.minimum.accumulate(slope) % n
        cost, begun = new[best] + slot - best, start[best]
    cost = np.where(slot + low + len(goal) > len(text), far, cost)
    d = int(np.argmin(cost))
    begin, end = int(begun[d]), low + len(goal) + d
    if cost[d] > edits:
        return None
    return begin, end - begin, int(cost[d])


def matches(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08, block_chars: int = 4_000_000) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id, start, length, edits``.

    A match takes at most ``edit_rate`` edits a character, fewer in items so short that q-grams can't
    vouch for it. An item is reported once for each place. Null texts are empty; empty items and those of
    under ten characters match nothing. The items are searched block by block, each block of
    ``block_chars`` characters in one pass over the documents, so any number of them fits in memory.
    """
    blocks, block, chars = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if block and chars + len(row["text"] or "") > block_chars:
            blocks.append(block)
            block, chars = [], 0
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"] or "")
    blocks.append(block)

    def search(rows: list[tuple[int, str]]) -> DataFrame:
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items = Items(rows, edit_rate)
            for batch in batches:
                out = []
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    text, own = normal(text), set()
                    for i, low, high in items.regions(text):
                        if match := aligned(items.texts[i], text, low, high, int(items.edits[i])):
                            own.add((doc_id, items.ids[i], *match))
                    out += sorted(own, key=str)
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "start", "length", "edits"]).astype({"item_id": "Int64"})

        # Beside a null, pandas would round large ids.
        rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(find, MATCHES)
        return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

    found = search(blocks[0])
    for rows in blocks[1:]:
        found = found.unionAll(search(rows))
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """The documents that hold no benchmark item; all columns as they were."""
    leaks = matches(docs, benchmark, edit_rate).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak"]), "left_anti")
