"""Removal of passages that repeat across a corpus, found as equal runs of sentences and parts of them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.hashing import BASE, INVERSE, mixed, powers, word_hashes
from rostermill.llm.shared import keyed_documents, saved
from rostermill.operators.common import bounded_broadcast

# A sentence also starts at a capital after a lower-case word: pasted passages begin in mid-sentence.
# Only the start of a run of white space is tried, so long runs take linear time.
_BREAK = re.compile(r"\s(?<!\s\s)(?:(?<=[.!?]\s)\s*|(?<=\n)\s*|\s*\n\s*|(?<=[^\W\d_A-Z]\s)\s*(?=[^\W\d_a-zß-öø-ÿ]))")


_REACH = 8  # of so many words in a row at least one starts a piece; a power of two
_NEVER = np.uint64(2**64 - 1)


def pieces(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each piece of a text starts, the number of its first word, and the hashes of all words.

    Pieces are sentences, and long sentences are split further: of each ``_REACH`` words in a row the best place
    for a cut starts a piece. That is a sentence start, else a word after a comma, else the word with the
    smallest hash. So cuts depend on nearby words alone, and a passage of 50 words holds several whole pieces
    that are the same wherever it stands, also in mid-sentence. One word said over and over isn't cut apart.
    """
    flat = word_hashes(text)
    n = len(flat)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), flat
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))  # as the hashes split words
    places = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    opens = np.zeros(len(letters) + 1, bool)
    opens[[gap.end() for gap in _BREAK.finditer(text)]] = True
    opens = opens[places]
    before = letters[places[1:] - 2]
    order = (flat >> np.uint64(2)) | np.uint64(2 << 62)
    order[1:][(before == 44) | (before == 59) | (before == 58)] -= np.uint64(1 << 62)
    order[1:][flat[1:] == flat[:-1]] = _NEVER
    order[opens] = 0
    if n >= _REACH:
        # A word is the smallest of some window if the largest minimum of the windows around it is its own.
        low, step = order, 1
        while step < _REACH:
            low, step = np.minimum(low[:-step], low[step:]), 2 * step
        high, step = np.concatenate((np.zeros(_REACH - 1, np.uint64), low, np.zeros(_REACH - 1, np.uint64))), 1
        while step < _REACH:
            high, step = np.maximum(high[:-step], high[step:]), 2 * step
        opens |= (high == order) & (order < _NEVER)
    opens[0] = True
    first = np.flatnonzero(opens)
    return places[first], first, flat


def runs(text: str, min_words: int, min_sentences: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First piece, end and hash of the shortest runs that are long enough, from each piece on and up to each."""
    _, starts, flat = pieces(text)
    n, ends = len(starts), np.append(starts, len(flat))
    at = np.arange(n + 1)
    last = np.maximum(np.searchsorted(ends, ends + min_words), at + min_sentences)
    first = np.minimum(np.searchsorted(ends, ends - min_words, "right") - 1, at - min_sentences)
    more = (first >= 0) & (last[np.maximum(first, 0)] != at)
    first, last = np.concatenate((at[last <= n], first[more])), np.concatenate((last[last <= n], at[more]))
    # A hash of a run is a polynomial of its words, from sums over the text.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(flat * powers(BASE, len(flat)))))
    a, b = ends[first], ends[last]
    return first, last, mixed((sums[b] - sums[a]) * powers(INVERSE, len(flat) + 1)[a]) + (b - a).astype(np.uint64)


def repeated_passages(docs: DataFrame, min_words: int = 16, min_sentences: int = 2) -> DataFrame:
    """The runs to remove: ``id, text_key, first, last, origin`` (first piece, end, id of the first holder).

    Runs are hashed from every piece on and up to every piece: at least ``min_sentences`` consecutive pieces
    (see ``pieces``) of ``min_words`` words together. Of equal runs the one in the smallest doc_id, and there
    the earliest, stays. Case of A-Z and white space don't matter. Equal rows count as one document.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [runs(text, min_words, min_sentences) for text in part["text"]]
                times = [len(f[0]) for f in found]
                first, last, h = (np.concatenate([f[k] for f in found]) for k in range(3))
                size = np.repeat(np.arange(len(part)), times)
                yield pd.DataFrame({"id": part["id"].to_numpy()[size], "text_key": part["text_key"].to_numpy()[size],
                                    "first": first, "last": last, "run": h.view(np.int64)})

    every = keyed_documents(docs).select("id", "text_key", "text").mapInPandas(hashed, "id long, text_key long, first int, last int, run long")
    # Most runs occur once. Their hashes alone show that, so the texts are hashed twice and only repeated runs are kept.
    again = saved(every.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    spans, place = saved(every.join(again, "run"), "sentence-runs"), F.struct("id", "text_key", "first")
    return (spans.join(spans.groupBy("run").agg(F.min(place).alias("keep")), "run").where(place > F.col("keep"))
            .select("id", "text_key", "first", "last", F.col("keep.id").alias("origin")))


def without_repeated_passages(docs: DataFrame, min_words: int = 16, min_sentences: int = 2) -> DataFrame:
    """The documents that lose sentences: ``doc_id, n_sentences, n_removed, first_doc_ids, text``.

    ``first_doc_ids`` lists the documents that keep the passages; ``text`` is what stays here. Each
    piece of a long sentence counts as a sentence. Documents
    that aren't returned stay as they are. Null and empty texts have no sentence.
    """
    removed = saved(repeated_passages(docs, min_words, min_sentences).groupBy("id", "text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"), F.array_sort(F.collect_set("origin")).alias("origins")), "removed-runs")
    # Only texts that lose something travel to the runs.
    changed = keyed_documents(docs).join(bounded_broadcast(removed.select("id", "text_key")), ["id", "text_key"], "left_semi")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["runs"], strict=True):
                places, _, _ = pieces(text)
                gone = np.zeros(len(places) + 1, np.int64)
                for span in spans:
                    gone[span["first"]] += 1
                    gone[span["last"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                starts = [0, *places[1:].tolist(), len(text)]
                rows.append((len(places), int(gone.sum()),
                             "".join(text[starts[k]:starts[k + 1]] for k in np.flatnonzero(~gone)).strip()))
            n, k, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_sentences": n, "n_removed": k,
                                "first_doc_ids": batch["origins"], "text": kept})

    return changed.join(removed, ["id", "text_key"]).select("doc_id", "text", "runs", "origins").mapInPandas(
        cut, "doc_id long, n_sentences int, n_removed int, first_doc_ids array<long>, text string")
