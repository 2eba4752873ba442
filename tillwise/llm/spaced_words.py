"""Words between white space, as arrays of hashes.

A word is a run of characters other than the space and the five ASCII controls
from tab to carriage return. Texts are read as UTF-8 bytes, a bounded piece at
a time, so that a very long text needs little more room than its words do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillwise.llm.words import mix

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: list[np.ndarray] = []


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the step and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = [np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
                      for base in (_STEP, np.uint64(pow(int(_STEP), -1, 2**64)))]
    return _powers


def _piece_hashes(raw: np.ndarray, breaks: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes and first bytes; no word reaches across one of ``breaks``."""
    inside = ~_IS_SPACE[raw]
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[breaks] = True
    start = np.flatnonzero(inside & (fresh[:-1] | np.concatenate([[True], ~inside[:-1]])))
    end = np.flatnonzero(inside & (fresh[1:] | np.concatenate([~inside[1:], [True]]))) + 1
    power, inverse = _powers_to(len(raw) + 1)
    values = _BYTE_VALUES[_LOWER[raw] if lower else raw] * power[:len(raw)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)), start


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of an array of texts without nulls, and the
    place of each text's first word, followed by the number of words.

    With ``lower``, the letters A to Z count as small ones.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(raw):
        stop = min(at + PIECE_BYTES, len(raw))
        while stop < len(raw) and not _IS_SPACE[raw[stop]]:
            # End the piece at the next white space, looked for in steps.
            ahead = np.flatnonzero(_IS_SPACE[raw[stop:stop + 4096]])
            stop = min(stop + (int(ahead[0]) if len(ahead) else 4096), len(raw))
        found, start = _piece_hashes(raw[at:stop], offsets[(offsets >= at) & (offsets <= stop)] - at, lower)
        hashes.append(found)
        starts.append(start + at)
        at = stop
    start = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(start, offsets)


def pieces(text: bytes) -> Iterator[bytes]:
    """A UTF-8 text in bounded pieces that begin and end between words."""
    at = 0
    while at < len(text):
        stop = at + PIECE_BYTES
        while stop < len(text) and not _IS_SPACE[text[stop]]:
            gap = WHITE_SPACE.search(text, stop)
            stop = gap.start() if gap else len(text)
        yield text[at:stop]
        at = stop
