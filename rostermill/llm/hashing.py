"""Hashes of words and word shingles of whole texts, computed on arrays instead of word by word."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(20240607).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_CHUNK = 1 << 18
_known: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    known = _known.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _CHUNK + 1), base, np.uint64)
        steps[0] = 1
        known = _known[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word, in order. A word is a run without ASCII white space; A-Z count
    as a-z. The text is cut at white space into chunks, so memory stays bounded."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    out, at = [], 0
    while at < len(data):
        size = _CHUNK
        while True:
            part = data[at:at + size]
            space = _SPACE[part]
            if at + size >= len(data):
                break
            last = np.flatnonzero(space[-4096:] if size == _CHUNK else space)
            if len(last):
                cut = (len(part) - min(4096, len(part)) if size == _CHUNK else 0) + last[-1] + 1
                part, space = part[:cut], space[:cut]
                break
            size *= 2
        at += len(part)
        edge = np.diff(np.concatenate(([1], space.view(np.int8), [1])))
        first, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if len(first):
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * powers(BASE, len(part)))))
            out.append(mixed((sums[end] - sums[first]) * powers(INVERSE, len(part))[first]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    w = word_hashes(text)
    if not len(w):
        return w
    n = min(words, len(w))
    total = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        total = mixed(total + w[k:len(w) - n + 1 + k])
    return np.unique(total)
