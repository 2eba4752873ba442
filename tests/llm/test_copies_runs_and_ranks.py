"""Near copies by MinHash, runs of repeated words and ranked search, on small invented rows."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillwise.llm import minhash_copies, periodic_runs, ranked_search, spaced_words
from tillwise.llm.suffix_tree import CommonPrefixes

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _components(sets):
    """Smallest row linked to each row, by comparing all pairs."""
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def _altered(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    texts = [None, "", " \t\n", "one", "ONE", "É one", "é one", "a b", "A  b\n", "a b", "\x1fa b"]
    for _ in range(10):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 120))]
        texts += [_altered(rng, words, rng.randrange(0, 4)) for _ in range(rng.randrange(1, 6))]
    # A star: copies near their original, but less so to each other.
    original = [f"s{i}" for i in range(150)]
    texts += [_altered(rng, original, rng.randrange(4, 10)) for _ in range(60)] + [" ".join(original)]
    sets = []
    for text in texts:
        w = _spaced((text or "").translate(ASCII_LOWER))
        sets.append(set(zip(w, w[1:])) or {tuple(w)} - {()})
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_key string, bucket int")
    for block in (1024, 7):
        monkeypatch.setattr(minhash_copies, "BLOCK", block)
        found = {r.doc_id: r for r in minhash_copies.near_copies(docs).collect()}
        assert [found[i].component_id for i in range(len(texts))] == _components(sets)
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_copies_with_odd_ids(spark):
    docs = spark.createDataFrame([(None, "x y z"), (5, "x y z"), (5, "x y z"), (3, "x y z"), (5, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in minhash_copies.near_copies(docs).collect())
    assert rows == [(0, 2, None, False), (3, 2, 3, True), (5, 0, 5, True), (5, 2, 3, False), (5, 2, 3, False)]
    assert minhash_copies.near_copies(docs.limit(0)).count() == 0


def test_words_of_long_texts_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["é a\x0bbb  ", "", "long" * 3000 + " end", "A a", "\x85x"])
    whole = spaced_words.word_hashes(texts)
    monkeypatch.setattr(spaced_words, "PIECE_BYTES", 3)
    cut = spaced_words.word_hashes(texts)
    assert whole[1].tolist() == cut[1].tolist() == [0, 3, 3, 5, 7, 8] and (whole[0] == cut[0]).all()
    assert len(set(whole[0].tolist())) == 7
    low = spaced_words.word_hashes(texts, lower=True)[0]
    assert low[5] == low[6]
    assert b" ".join(b" ".join(x.split()) for x in spaced_words.pieces(b" ab  c\nlonger ")) .split() == [b"ab", b"c", b"longer"]


def _plain_runs(w):
    found = []
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i < len(w) - p:
            j = i
            while j < len(w) - p and w[j] == w[j + p]:
                j += 1
            size = j + p - i
            if size >= max(24, 3 * p) and not any((i, size, q) in found for q in range(1, p)):
                found.append((i, size, p))
            i = j + 1
    return sorted(found)


def _periodic(rng):
    w = []
    for _ in range(rng.randrange(1, 5)):
        letters = rng.choice([1, 2, 3, 40])
        base = [rng.randrange(letters) for _ in range(rng.randrange(1, 15))]
        w += (base * 90)[:rng.randrange(90)] + [rng.randrange(letters) for _ in range(rng.randrange(12))]
    return w


def test_common_prefixes():
    rng = random.Random(3)
    for _ in range(60):
        w = _periodic(rng) + [0, 1]
        shared = CommonPrefixes(np.array(w) + 1)
        pairs = np.array([rng.sample(range(len(w)), 2) for _ in range(40)])
        for (a, b), n in zip(pairs.tolist(), shared.lengths(pairs[:, 0], pairs[:, 1])):
            assert w[a:a + n] == w[b:b + n] and w[a + n:a + n + 1] != w[b + n:b + n + 1]
        assert np.argsort(shared.rank[:len(w)]).tolist() == sorted(range(len(w)), key=lambda i: w[i:])


def test_runs_match_a_plain_search(spark):
    rng = random.Random(5)
    words = [_periodic(rng) for _ in range(150)]
    texts = [" ".join(f"w{x}" for x in w) for w in words] + [None, "", " \n", "one  word"]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        w = _spaced(text)
        want = _plain_runs(w)
        assert [tuple(r) for r in found[i or None].runs] == want
        dropped = {k for start, size, period in want for k in range(start + period, start + size)}
        assert found[i or None].collapsed == " ".join(x for k, x in enumerate(w) if k not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def _plain_ranking(docs, items, k=20):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    counts = [(i, c) for i, c in ((i, Counter(terms(t))) for i, t in docs) if i is not None and c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in terms(text)), i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1))


def test_ranking_matches_a_plain_computation(spark, monkeypatch):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["the", "The", "É9", "x-y", "tie"]) if rng.random() < 0.5 else f"t{rng.randrange(300)}" for _ in range(n))
    docs = [(i, prose(rng.randrange(80))) for i in range(400)] + [(400 + i, "same tie words") for i in range(40)]
    docs += [(None, "tie"), (900, None), (901, ""), (902, "...")]
    items = [(i, prose(30)) for i in range(30)] + [(30, "tie"), (31, None), (32, "!"), (33, "unknownterm"), (None, "same tie")]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    wanted = spark.createDataFrame(items + items[:1], "item_id long, text string")
    want = sorted(_plain_ranking(docs, items), key=repr)
    for tile, sheet, exact in ((4096, 1024, 2**53), (9, 8, 2**34)):
        monkeypatch.setattr(ranked_search, "TILE_TERMS", tile)
        monkeypatch.setattr(ranked_search, "SHEET_ITEMS", sheet)
        monkeypatch.setattr(ranked_search, "EXACT", exact)
        assert sorted(map(tuple, ranked_search.rank_documents(frame, wanted).collect()), key=repr) == want
    assert ranked_search.rank_documents(frame.limit(0), wanted).count() == 0
    assert ranked_search.rank_documents(frame, wanted.limit(0)).count() == 0


def test_tiles_of_terms_stay_exact():
    heavy = np.array([5, 2**34, 7, 2**32, 2**32, 2**32, 1])
    edges = ranked_search.tile_edges(heavy)
    assert edges[0] == 0 and edges[-1] == len(heavy)
    for a, b in zip(edges, edges[1:]):
        assert b - a == 1 or heavy[a:b].sum() * ranked_search.FULL_IMPACT < 2**53


@pytest.mark.parametrize("size", [1, 4, 10**6])
def test_terms_of_long_texts_do_not_depend_on_pieces(monkeypatch, size):
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", size)
    text = "Ab ab,É9 longerthanapiece.ab" + "x" * 5000 + " ab"
    assert ranked_search.count_terms(text.encode()) == Counter(
        {b"ab": 3, "É9".encode(): 1, b"longerthanapiece": 1, b"ab" + b"x" * 5000: 1})
