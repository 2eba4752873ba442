"""Byte-pair encoding of whole texts, split where no token can reach across.

Two neighbouring bytes that never stand side by side inside any vocabulary
token mark a certain cut: no merge can join them. White space is such a
boundary throughout, as are some pairs inside words. The fragments between
cuts are encoded independently of each other, many at once, and their ids are
put together again. Fragments repeat far more often than texts, so each worker
remembers the ids of the pieces it has met, from one task to the next.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: ASCII white space. The tokenizer's own pattern handles any other kind.
ASCII_PIECE = re.compile(r"[^ \t\n\r\f\v]+")
#: Python splits at these characters; tokenizer patterns take them for symbols.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Pieces without these characters are in normal form but for letter case.
UNUSUAL = "[^!-~\u00c0-\u012f\u0131-\u024f]"
#: Pieces that a worker remembers unless told otherwise; when there are more, it starts afresh.
REMEMBERED = 300_000
#: Bytes of text to encode at once: many, because new pieces are merged together.
BATCH_BYTES = 3 << 20
#: Symbols in a fragment that is merged together with others; the library takes longer ones.
LONGEST = 64
NEVER = np.iinfo(np.int32).max


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: printable Latin-1 characters stand for themselves, the other
    bytes take the code points from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def checked_spec(path: str) -> dict:
    """The tokenizer file's content; refuses tokenizers whose tokens could
    reach over white space or whose steps are other than NFC, white-space
    folding, lower case, a split pattern and byte-level BPE with word ends."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    added, model = spec["added_tokens"], spec["model"]
    if (normal != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in steps] != ["Split", "ByteLevel"]
            or not steps[0]["invert"] or steps[0]["behavior"] != "Removed"
            or model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>"
            or any(t["lstrip"] or t["rstrip"] for t in added)
            or any(c.isspace() for t in [*(t["content"] for t in added), *model["vocab"]] for c in t)):
        raise ValueError(f"{path}: not a word-level BPE tokenizer that drops white space")
    return spec


class FragmentMerger:
    """Applies the merges of a vocabulary to many fragments at once."""

    def __init__(self, model: dict) -> None:
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[symbols[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[symbols[b] + end] for b in range(256)], np.int64)
        self.base = len(vocab) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs] + [np.iinfo(np.int64).max], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        byte_of = {c: b for b, c in symbols.items()}
        self.together = np.zeros((256, 256), bool)
        for token in vocab:
            raw = [byte_of[c] for c in token.removesuffix(end)]
            self.together[raw[:-1], raw[1:]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, NEVER where there is none."""
        key = left * self.base + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NEVER)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Rows of ids, padded with -1, after all merges. In every round each
        row merges its first pair of lowest rank, as the reference order asks."""
        ids = ids.copy()
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        active = np.arange(len(ids))
        while ranks.shape[1]:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            going = best < NEVER
            if not going.all():
                active, ranks, at, best = active[going], ranks[going], at[going], best[going]
            if not len(active):
                break
            rows, width = np.arange(len(active)), ids.shape[1]
            old = ids[active]
            take = np.arange(width)[None, :] + (np.arange(width)[None, :] > at[:, None])
            new = np.take_along_axis(np.pad(old, ((0, 0), (0, 1)), constant_values=-1), take, axis=1)
            new[rows, at] = self.merged[best]
            ids[active] = new
            padded = np.pad(ranks, ((0, 0), (0, 1)), constant_values=NEVER)
            ranks = np.take_along_axis(padded, take[:, :-1], axis=1)
            ranks[rows, at] = NEVER
            more = at < width - 1
            ranks[rows[more], at[more]] = self.rank(new[rows[more], at[more]], new[rows[more], at[more] + 1])
            left = at > 0
            ranks[rows[left], at[left] - 1] = self.rank(new[rows[left], at[left] - 1], new[rows[left], at[left]])
        return ids

    def encode(self, words: list[bytes], encode_long) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        word_end = np.zeros(len(raw), bool)
        word_end[ends - 1] = True
        cut = word_end.copy()
        cut[:-1] |= ~self.together[raw[:-1], raw[1:]]
        stops = np.flatnonzero(cut) + 1
        starts = np.concatenate([[0], stops[:-1]])
        sizes = stops - starts
        symbols = np.where(word_end, self.final[raw], self.inner[raw])

        found: list[bytes] = [b""] * len(starts)
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] <= LONGEST]
        for block in np.array_split(order, len(order) // 8192 + 1):
            if len(block):
                grid = starts[block][:, None] + np.arange(sizes[block].max())[None, :]
                inside = grid < stops[block][:, None]
                merged = self.merge(np.where(inside, symbols[np.minimum(grid, len(raw) - 1)], -1))
                counts = (merged >= 0).sum(axis=1)
                flat = merged[merged >= 0].astype("<u4").tobytes()
                at = np.concatenate([[0], np.cumsum(counts) * 4]).tolist()
                for i, f in enumerate(block.tolist()):
                    found[f] = flat[at[i]:at[i + 1]]
        for f in np.flatnonzero(sizes > LONGEST).tolist():
            found[f] = encode_long(raw[starts[f]:stops[f]].tobytes(), bool(word_end[stops[f] - 1]))
        if len(found) == len(words):
            return found
        first = np.searchsorted(starts, ends - lengths).tolist() + [len(found)]
        return [b"".join(found[a:b]) for a, b in zip(first, first[1:])]


class TextEncoder:
    """Ids of whole texts, equal to the tokenizers library's without added special tokens."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        spec = checked_spec(path)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = regex.compile("\n|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"])
        self.unusual = re.compile(f"{UNUSUAL}|{special}" if special else UNUSUAL)
        self.merger = FragmentMerger(spec["model"])
        self.symbols = byte_symbols()
        self.known: dict[str, bytes] = {}
        self.model_spec = spec["model"]

    @cached_property
    def _inner_model(self) -> BPE:
        """The same merges without word ends, for long fragments inside a word."""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in self.model_spec["merges"]]
        return BPE(self.model_spec["vocab"], merges)

    def _encode_long(self, fragment: bytes, ends_word: bool) -> bytes:
        text = fragment.decode("latin-1").translate(self.symbols)
        model = self.library.model if ends_word else self._inner_model
        return np.array([t.id for t in model.tokenize(text)], "<u4").tobytes()

    def pieces(self, text: str) -> list[str]:
        """The text cut at white space."""
        return ASCII_PIECE.findall(text) if any(c in text for c in SEPARATORS) else text.split()

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of the pieces not met before."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = list(pieces)
        for piece in filter(self.unusual.search, new):
            self.known[piece] = np.array(self.library.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        plain = [p for p in new if p not in self.known]
        # Line breaks part the pieces in one long string, which is lowered and split at once.
        letters = [p for p in plain if p.isalpha()]
        mixed = [p for p in plain if not p.isalpha()]
        lowered = "\n".join(letters).lower().split("\n") if letters else []
        parts = self.words.findall("\n".join([*mixed, ""]).lower())
        words = [w for w in dict.fromkeys(chain(lowered, parts)) if w != "\n"]
        ids = dict(zip(words, self.merger.encode([w.encode() for w in words], self._encode_long))) if words else {}
        self.known.update(zip(letters, map(ids.__getitem__, lowered)))
        piece, after = [], iter(mixed)
        for part in parts:
            if part == "\n":
                self.known[next(after)] = b"".join(piece)
                piece = []
            else:
                piece.append(ids[part])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        self.learn(set(chain.from_iterable(cut)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=1)
def encoder_of(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path, remembered)
