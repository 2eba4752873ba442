"""Words of many texts at once, as arrays.

A batch of texts is lowered and read as one run of UTF-8 bytes. A word is a
run of word bytes: ASCII letters, digits if wanted, and every byte beyond
ASCII. Words get 64-bit hashes from a running sum over the bytes, so that no
Python object is made for any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            _powers[i] = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    raw: np.ndarray     #: the lowered texts' bytes
    start: np.ndarray   #: first byte of each word
    end: np.ndarray     #: byte after each word
    hash: np.ndarray    #: 64-bit hash of each word
    first: np.ndarray   #: index of each text's first word, and the number of words at the end

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())


def words_of(texts: pa.Array, digits: bool = True) -> Words:
    """The words of an array of texts without nulls."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    table = np.zeros(256, bool)
    table[ord("a"):ord("z") + 1] = table[128:] = True
    table[ord("0"):ord("9") + 1] = digits
    inside = np.concatenate([[False], table[raw], [False]])
    # A text's first byte never continues the word before it.
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (fresh[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (fresh[1:] | ~inside[2:])) + 1
    power, inverse = _powers_to(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[raw] * power[:len(raw)], dtype=np.uint64)])
    return Words(raw, start, end, mix((sums[end] - sums[start]) * inverse[start]), np.searchsorted(start, offsets))


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every word the number of its distinct form, and one place of each form."""
    import pandas as pd

    number, forms = pd.factorize(words.hash)
    place = np.zeros(len(forms), np.int64)
    place[number[::-1]] = np.arange(len(number))[::-1]
    return number, place


def spread_forms(words: Words, place: np.ndarray, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words at ``place``, each after ``lead`` zeros and before
    one; with them, where each word's stretch begins."""
    sizes = words.end[place] - words.start[place]
    begin = np.concatenate([[0], np.cumsum(sizes + lead + 1)])
    out = np.zeros(begin[-1], np.uint8)
    shift = np.repeat(words.start[place] - begin[:-1] - lead, sizes)
    at = np.arange(len(shift)) + np.repeat(np.arange(len(sizes)) * (lead + 1) + lead, sizes)
    out[at] = words.raw[at + shift]
    return out, begin
