"""Token-id files: word-aligned packing of varying counts of ids, read back block by block.

A file holds blocks of up to 1024 ids. In each 64-bit word the top four bits select how many ids of
which width fill the other sixty; larger values are stored as 0 in the words and follow them as
escapes (position, value). Layout, all little-endian::

    blocks        words, then escapes, of each block
    block index   three unsigned 32-bit numbers a block: ids, words, escapes
    documents     doc_id (signed 64 bits), ids (64 bits) and whether doc_id is null (8 bits) of each
    trailer       counts of blocks and documents (64 bits each), then the magic bytes
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import NO_ID
from rostermill.llm.tokens import tokenizer

MAGIC = b"IDS8b001"
BLOCK = 1024
GROUP = 512  # blocks coded at once
# Selector k: how many ids of how many bits share a word.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
           (3, 20), (2, 30), (1, 60)]
MANIFEST = "file string, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def runs(fits: np.ndarray, count: int) -> np.ndarray:
    """Where ``count`` true values in a row begin, for each row, by doubling the length looked at."""
    seen = 1
    while seen < count:
        step = min(seen, count - seen)
        fits, seen = fits[:, :-step] & fits[:, step:], seen + step
    return fits


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode ids, in blocks of 1024, and return the bytes and a row (ids, words, escapes) a block."""
    ids = ids.astype(np.uint64)
    n = -(-len(ids) // BLOCK)
    grid = np.zeros((n, BLOCK + 60), np.uint64)
    sizes = np.full(n, BLOCK)
    sizes[-1:] = len(ids) - BLOCK * (n - 1)
    grid[:, :BLOCK].flat[:len(ids)] = ids
    large = grid >> np.uint64(60) > 0
    escapes = [(np.flatnonzero(large[b]), grid[b, large[b]]) if large[b].any() else None for b in range(n)]
    grid[large] = 0
    # For every position, the first layout whose next ids all fit.
    pick = np.full((n, BLOCK), len(LAYOUTS) - 1, np.int8)
    need = np.frexp(grid.astype(float))[1].astype(np.uint8)  # bits of each id
    for k in range(len(LAYOUTS) - 2, -1, -1):
        count, bits = LAYOUTS[k]
        np.copyto(pick, k, where=runs(need <= bits, count)[:, :BLOCK])
    # All blocks step from word to word together.
    counts = np.array([c for c, _ in LAYOUTS])
    rows, place, word_row, word_at = np.arange(n), np.zeros(n, np.int64), [], []
    while len(rows):
        word_row.append(rows)
        word_at.append(place[rows])
        place[rows] += counts[pick[rows, place[rows]]]
        rows = rows[place[rows] < sizes[rows]]
    row, start = np.concatenate(word_row), np.concatenate(word_at)
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    chosen, words = pick[row, start], np.zeros(len(row), np.uint64)
    for k, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(chosen == k)
        word = np.full(len(mine), k << 60, np.uint64)
        for j in range(count):
            word |= grid[row[mine], start[mine] + j] << np.uint64(bits * j)
        words[mine] = word
    n_words = np.bincount(row, minlength=n)
    ends, parts = np.cumsum(n_words), []
    if any(escapes):
        for b in range(n):
            parts.append(words[ends[b] - n_words[b]:ends[b]])
            if escapes[b]:
                parts.append(np.stack([escapes[b][0].astype(np.uint64), escapes[b][1]], 1).ravel())
        words = np.concatenate(parts)
    index = np.stack([sizes, n_words, [len(e[0]) if e else 0 for e in escapes]], 1)
    return words.astype("<u8").tobytes(), index.astype("<u4")


def unpack_blocks(data: bytes, index: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks; ``index`` has their rows (ids, words, escapes)."""
    words, index = np.frombuffer(data, "<u8"), index.astype(np.int64)
    n, spans = len(index), index[:, 1] + 2 * index[:, 2]
    first = np.cumsum(spans) - spans
    row = np.repeat(np.arange(n), index[:, 1])
    inner = np.arange(len(row)) - np.repeat(np.cumsum(index[:, 1]) - index[:, 1], index[:, 1])
    coded = words[first[row] + inner]
    chosen = (coded >> np.uint64(60)).astype(np.int8)
    counts = np.array([c for c, _ in LAYOUTS])[chosen]
    before = np.cumsum(counts) - counts
    start = before - before[np.searchsorted(row, np.arange(n))][row]
    grid = np.zeros((n, BLOCK + 60), np.uint64)
    for k, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(chosen == k)
        for j in range(count):
            grid[row[mine], start[mine] + j] = coded[mine] >> np.uint64(bits * j) & np.uint64((1 << bits) - 1)
    for b in np.flatnonzero(index[:, 2]):
        pairs = words[first[b] + index[b, 1]:first[b] + spans[b]].reshape(-1, 2)
        grid[b, pairs[:, 0].astype(np.int64)] = pairs[:, 1]
    return grid[np.arange(BLOCK + 60) < index[:, :1]]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_file(path: str, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write one file, under another name until it is whole. Returns its documents and ids."""
    system, final = _open(path)
    context = TaskContext.get()
    partial = f"{final}.{context.taskAttemptId() if context else 0}.partial"
    index, table, waiting, size = [], [], [], 0
    with system.open_output_stream(partial) as out:
        def flush(last: bool) -> None:
            nonlocal waiting, size
            ids = np.concatenate(waiting) if waiting else np.zeros(0, np.uint64)
            whole = len(ids) if last else len(ids) - len(ids) % BLOCK
            for at in range(0, whole, GROUP * BLOCK):
                data, rows = pack_blocks(ids[at:min(whole, at + GROUP * BLOCK)])
                out.write(data)
                index.append(rows)
            waiting, size = [ids[whole:]], len(ids) - whole

        for doc_id, ids in documents:
            table.append((doc_id, len(ids), doc_id == NO_ID))
            waiting.append(ids)
            size += len(ids)
            if size >= GROUP * BLOCK:
                flush(False)
        flush(True)
        blocks = np.concatenate(index) if index else np.zeros((0, 3), "<u4")
        out.write(blocks.tobytes())
        for k, kind in enumerate(("<i8", "<i8", "u1")):
            out.write(np.array([row[k] for row in table], kind).tobytes())
        out.write(struct.pack("<QQ", len(blocks), len(table)) + MAGIC)
    system.move(partial, final)
    return len(table), sum(row[1] for row in table)


def read_file(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """Id (``NO_ID`` for a null one) and token ids of the documents of one file in order, decoding some blocks at a time."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        end = file.size()
        tail = file.read_at(24, end - 24)
        if tail[16:] != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        n_blocks, n_docs = struct.unpack("<QQ", tail[:16])
        footer = file.read_at(12 * n_blocks + 17 * n_docs, end - 24 - 12 * n_blocks - 17 * n_docs)
        index = np.frombuffer(footer, "<u4", 3 * n_blocks).reshape(-1, 3)
        doc_ids = np.frombuffer(footer, "<i8", n_docs, 12 * n_blocks)
        sizes = np.frombuffer(footer, "<i8", n_docs, 12 * n_blocks + 8 * n_docs)
        null = np.frombuffer(footer, "u1", n_docs, 12 * n_blocks + 16 * n_docs)
        have, total, block, offset = [], 0, 0, 0
        for doc_id, size, missing in zip(doc_ids.tolist(), sizes.tolist(), null.tolist(), strict=True):
            while total < size:
                rows = index[block:block + GROUP].astype(np.int64)
                length = 8 * int((rows[:, 1] + 2 * rows[:, 2]).sum())
                have.append(unpack_blocks(file.read_at(length, offset), rows))
                total, block, offset = total + len(have[-1]), block + GROUP, offset + length
            ids = have[0] if len(have) == 1 else np.concatenate(have or [np.zeros(0, np.uint64)])
            yield NO_ID if missing else doc_id, ids[:size]
            have, total = [ids[size:]], total - size


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts and write their ids, each closed by ``end_id``, in ascending doc_id order.

    Files hold consecutive ranges of doc_id, so no task sees more than its range. Null texts are empty,
    null ids come first; documents with equal ids are ordered by text. Returns a row (file, documents,
    tokens) for each file, in order.
    """
    spark = docs.sparkSession
    # Beside a null, pandas would round large ids.
    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    fs_base = folder if "://" in folder else f"file://{folder}"
    system, name = _open(fs_base)
    system.create_dir(name)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, end = tokenizer(vocabulary), struct.pack("<I", end_id)
        path = f"{fs_base}/part-{TaskContext.get().partitionId():08d}.ids"
        documents = ((i, np.frombuffer(coder.encode(text) + end, "<u4"))
                     for batch in batches for i, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True))
        n_docs, n_tokens = write_file(path, documents)
        yield pd.DataFrame({"file": [path], "documents": [n_docs], "tokens": [n_tokens]})

    # One row a file: the only thing that the driver sees.
    files = ordered.mapInPandas(write, MANIFEST).toPandas().sort_values("file")
    return spark.createDataFrame(files, MANIFEST)


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files back: each document's id, place among all ids, count of ids and their CRC-32.

    The CRC is that of the ids as little-endian unsigned 32-bit numbers. ``read_file`` gives the ids.
    """
    rows = files.toPandas().sort_values("file")
    rows["start"] = rows["tokens"].cumsum() - rows["tokens"]
    placed = files.sparkSession.createDataFrame(rows[["file", "start"]], "file string, start long")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["start"], strict=True):
                out = []
                for doc_id, ids in read_file(path):
                    out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(out) == 10_000:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
                yield pd.DataFrame(out, columns=columns)

    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]
    documents = placed.repartitionByRange(max(1, len(rows)), "file").mapInPandas(read, DOCUMENTS)
    return documents.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def encoded_documents(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Write the token files of ``docs`` to ``folder`` and describe each document as read from them."""
    return read_token_files(write_token_files(docs, vocabulary, folder))
