"""Find passages that repeat themselves back to back, and cut them to one period.

A run is a stretch of consecutive words in which words one period apart are
equal, which holds its smallest period at least three times, is at least 24
words long and cannot be extended by a word.

Every run holds a Lyndon root: a period that is smaller than all of its
rotations, in one of the two orders of the alphabet. From each word on, the
longest Lyndon word reaches to the next smaller suffix. It is a candidate, and
is extended as far as its period lasts: forward by the longest common prefix of
the suffixes at its two ends, backward by that in the reversed words. Suffix
trees of the words and of their reversal give both in constant time.

A run of three periods and 24 words shows each of its stretches of eight words
twice. Parts of a text whose stretches are all unlike any other of that text
hold no run, so no tree is built for them; trees cover the remaining parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.spaced_words import pieces, word_hashes
from tillwise.llm.suffix_tree import CommonPrefixes
from tillwise.llm.text_batches import map_texts
from tillwise.llm.words import mix

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: A run of L words and period p repeats each of its stretches of L - 2 * p words, a third of it at least.
STRETCH = LEAST_WORDS // LEAST_PERIODS


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For every place the next one of smaller rank, or the number of places."""
    out, open_places = np.full(len(rank), len(rank)), []
    for i, x in enumerate(rank):
        while open_places and rank[open_places[-1]] > x:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a sequence of numbered
    words, by start and period."""
    n = len(words)
    words = np.unique(words, return_inverse=True)[1] + 1
    ahead = CommonPrefixes(words)
    rank = ahead.rank[:n]
    at = np.tile(np.arange(n), 2)
    after = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    at, after = at[after < n], after[after < n]
    period = after - at
    forward = ahead.lengths(at, after)
    # The first root of a run begins within its first period, so this much must follow.
    likely = forward + 2 * period > np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    at, after, period, forward = (x[likely] for x in (at, after, period, forward))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    back = CommonPrefixes(words[::-1]).lengths(n - at, n - after)
    runs = np.stack([at - back, after + forward - (at - back), period], axis=1)
    runs = np.unique(runs, axis=0)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_parts(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows ``(begin, end)`` of the parts of a batch of texts in which runs can
    lie, given the words' hashes and where each text's words begin."""
    count = len(word) - STRETCH + 1
    if count <= 0:
        return np.zeros((0, 2), np.int64)
    stretch = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))[:count]
    for i in range(STRETCH):
        stretch = mix(stretch * np.uint64(0x2545F4914F6CDD1D) + word[i:i + count])
    ordered = np.sort(stretch)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros((0, 2), np.int64)
    repeated = twice[np.minimum(np.searchsorted(twice, stretch), len(twice) - 1)] == stretch
    for i in range(1, STRETCH):
        # Stretches do not reach into the next text.
        ends = first[1:] - i
        repeated[ends[(ends >= 0) & (ends < count)]] = False
    edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))).reshape(-1, 2)
    edge[:, 1] += STRETCH - 1
    return edge[edge[:, 1] - edge[:, 0] >= LEAST_WORDS]


def _kept_words(text: bytes, runs: np.ndarray, words: int) -> bytes:
    """The words of a text joined by one space, without those that repeat a run's first period."""
    if not len(runs):
        return b" ".join(b" ".join(x.split()) for x in pieces(text) if not x.isspace())
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept, at, out = np.cumsum(steps)[:-1] == 0, 0, []
    for piece in pieces(text):
        own = piece.split()
        out += [x for x, keep in zip(own, kept[at:at + len(own)].tolist()) if keep]
        at += len(own)
    return b" ".join(out)


def collapse_runs(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every document, with ``runs`` (start, length and
    period in words, numbered from 0, by start and period) and ``collapsed``:
    the text's words joined by single spaces, each run cut to its first period.

    Words are what stands between white space, letter case included. Null texts
    and texts without words have no runs and collapse to an empty text. Every
    row is handled by itself, so that ids may be null or repeat. Of the carried
    columns, those named ``runs`` or ``collapsed`` are left out.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def make():
        def collapse(texts: pa.Array) -> list[pa.Array]:
            word, first = word_hashes(texts)
            found: dict[int, list[np.ndarray]] = {}
            for begin, end in repeating_parts(word, first):
                text = int(np.searchsorted(first, begin, "right")) - 1
                runs = find_runs(word[begin:end])
                if len(runs):
                    found.setdefault(text, []).append(runs + [begin - first[text], 0, 0])
            runs_of = [np.concatenate(found[i]) if i in found else np.zeros((0, 3), np.int64) for i in range(len(texts))]
            flat = np.concatenate([np.zeros((0, 3), np.int64), *runs_of])
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in runs_of])]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(kind.value_type))
            collapsed = [_kept_words(text.as_py(), runs_of[i], int(first[i + 1] - first[i]))
                         for i, text in enumerate(texts.cast(pa.large_binary()))]
            return [pa.ListArray.from_arrays(pa.array(offsets), structs), pa.array(collapsed, pa.binary()).cast(pa.string())]

        return collapse

    return map_texts(docs, make, "runs array<struct<start: long, length: long, period: long>>, collapsed string", carry)
