"""Subword ids of texts, put together from the ids of their space-separated parts.

Subword tokenizers never merge across the start of a space-separated part, so a
text's ids are its parts' ids in a row.  Most parts repeat, and each Python
worker keeps the ids of those it has met, as packed little-endian unsigned
32-bit integers.  The cache is emptied when it is full; that costs time only.
"""

from __future__ import annotations

import unicodedata
from array import array

#: Parts kept in one cache; about 200 bytes each.
MAX_PARTS = 250_000


class PartIds(dict):
    """Part of a text -> its packed ids, computed by ``encode`` when first asked for."""

    def __init__(self, encode, most: int = MAX_PARTS):
        super().__init__()
        self.encode = encode
        self.most = most

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(self) >= self.most:
            self.clear()
        if len(part) <= 100:
            self[part] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordBpe:
    """A lower-casing BPE tokenizer with word ends, from its JSON definition.

    White space only separates words here, so any space is a safe place to cut.
    The library itself encodes texts that may hold special tokens.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model.tokenize
        self.split = regex.compile(self.PATTERN).findall
        self.words = PartIds(lambda word: packed([t.id for t in self.merges(_printable(word))]), 2 * MAX_PARTS)
        self.parts = PartIds(self._part)

    def _part(self, part: str) -> bytes:
        if "Σ" in part or not unicodedata.is_normalized("NFC", part):
            part = self.tokenizer.normalizer.normalize_str(part)
        part = part.lower()
        if part.isascii() and part.isalpha():
            return self.words[part]
        return b"".join(map(self.words.__getitem__, self.split(part)))

    def encode(self, text: str) -> bytes:
        if "<|" in text:
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.parts.__getitem__, text.split(" ")))

    def forget(self) -> None:
        """Free the memory of both caches."""
        self.words.clear()
        self.parts.clear()


def _byte_characters() -> dict[int, int]:
    """Byte -> printable character, as byte-level vocabularies write bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + n for n, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


def _printable(text: str) -> str:
    if text.isascii() and text.isprintable():
        return text
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)
