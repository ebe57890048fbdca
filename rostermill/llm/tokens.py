"""Token ids of many texts by the tokenizers library, encoding each distinct word once."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

# Byte-level vocabularies split a text before each white space that starts a word, so words with
# their leading space can be encoded on their own.
_UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s+").findall
# White space to Python but not to the library's patterns: such texts are encoded whole.
_ODD = re.compile("[\x1c-\x1f]").search
# Words that every pattern keeps in one piece, and the mark after them. The model can encode these
# without the library's slower normalising and splitting.
_PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-įĲ-ɏ]+)([.,]?)").fullmatch
# Byte-level vocabularies write bytes that aren't visible Latin-1 characters as U+0100 and up.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_HIDDEN)}
_loaded: dict[str, WordwiseTokenizer] = {}


def _visible(word: str) -> str:
    """The word's UTF-8 bytes as a byte-level vocabulary writes them."""
    return word.encode().decode("latin-1").translate(_BYTE_LETTERS)


class WordwiseTokenizer:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids, equal to encoding them whole."""

    def __init__(self, path: str, max_words: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.max_words = max_words
        # Two generations: words used since the last change, and those before. Rare words drop out.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        # Vocabularies that drop white space give a word the same ids with and without it.
        self.units = str.split if self._ids([" a"]) == self._ids(["a"]) else _UNITS
        self.lower = self._ids(["AÉ"]) == self._ids(["aé"])
        self.marks = {"": b"", ",": self._ids([","])[0], ".": self._ids(["."])[0]}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in found)]

    def _word(self, word: str, mark: str) -> bytes:
        if mark and (found := self.known.get(word)) is not None:
            return found + self.marks[mark]
        word = word.lower() if self.lower else word
        ids = [x.id for x in self.model.tokenize(word if word.isascii() and word[0] != " " else _visible(word))]
        return struct.pack(f"<{len(ids)}I", *ids) + self.marks[mark]

    def _learn(self, units: list[str]) -> None:
        """Encode words not met before."""
        rest = []
        for unit in units:
            if found := self.before.get(unit):
                self.known[unit] = found
            elif plain := _PLAIN(unit):
                self.known[unit] = self._word(*plain.groups())
            else:
                rest.append(unit)
        for start in range(0, len(rest), 50_000):
            part = rest[start:start + 50_000]
            self.known.update(zip(part, self._ids(part), strict=True))

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if _ODD(text):
            return self._ids([text])[0]
        units = self.units(text)
        if new := list(set(units).difference(self.known)):
            if len(self.known) + len(new) > self.max_words:
                self.before, self.known, new = self.known, {}, list(set(units))
            self._learn(new)
        return b"".join(map(self.known.__getitem__, units))


def tokenizer(path: str) -> WordwiseTokenizer:
    """The tokenizer of a vocabulary file, loaded once for each Python worker."""
    if path not in _loaded:
        _loaded[path] = WordwiseTokenizer(path)
    return _loaded[path]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or, by default, the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def piece_bytes(ids: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Consecutive pieces of at most ``length`` ids with the position of their first id."""
    for start in range(0, len(ids), 4 * length):
        yield start // 4, ids[start:start + 4 * length]
