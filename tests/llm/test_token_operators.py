"""Tokens, token files and digests against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillwise.llm import token_codec, token_counts, token_files
from tillwise.llm.word_pieces import TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts: odd white space, special tokens, other scripts, very long words, repeats.
TEXTS = [None, "", "  \n", "Hello World, it's 12!", "Hello World, it's 12!", "a\x1cb\x85c\xa0d <|endoftext|>x",
         "İstanbul ΣΑΣ é é ñandú ²½", "日本語" * 60, "z" * 900 + " " + "qzxjk" * 50, "one two  three\t" * 900, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(PATH)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_round_trip_matches_the_library(docs, expected):
    library = Tokenizer.from_file(PATH)
    rows = token_codec.decode_ids(token_codec.encode_texts(docs, PATH, ("doc_id", "ids")), PATH).collect()
    assert {r.doc_id: r.ids for r in rows} == expected
    assert all(r.decoded == library.decode(expected[r.doc_id], skip_special_tokens=False) for r in rows)
    at_once = token_codec.encode_texts(docs, PATH, decode=True).collect()
    assert {(r.doc_id, r.decoded) for r in at_once} == {(r.doc_id, r.decoded) for r in rows}


@pytest.mark.parametrize("chunk,overlap", [(1 << 15, 512), (64, 16), (7, 2)])
def test_spliced_counts_match_the_library(docs, expected, chunk, overlap):
    rows = token_counts.count_tokens(docs, PATH, chunk, overlap, limit=100).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(x) for i, x in expected.items()}
    assert all(r.over_limit == (r.n_tokens > 100) and r.n_bytes == len((TEXTS[r.doc_id] or "").encode()) for r in rows)


def test_token_files_hold_all_documents_in_order(docs, expected, scratch):
    parts = token_files.write_token_files(docs.repartition(3), PATH, f"{scratch}/files", end_id=2)
    rows = {r.doc_id: r for r in token_files.read_token_files(parts, f"{scratch}/files").collect()}
    start = 0
    for i in sorted(expected):
        ids = np.array([*expected[i], 2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(docs, scratch):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, PATH).count() == 0
    assert token_codec.encode_texts(none, PATH).count() == 0
    parts = token_files.write_token_files(none, PATH, f"{scratch}/files", end_id=2)
    assert token_files.read_token_files(parts, f"{scratch}/files").count() == 0


def test_folders_that_cannot_be_mapped_are_refused():
    with pytest.raises(ValueError):
        token_files.local_folder("hdfs://store/files")


def test_token_files_keep_large_ids_beside_null_ones(spark, scratch):
    big = 2**60 + 1
    rows = spark.createDataFrame([(None, "a"), (big, "b c"), (big, "b c"), (3, None)], "doc_id long, text string").coalesce(1)
    found = token_files.read_token_files(token_files.write_token_files(rows, PATH, f"{scratch}/files", end_id=2), f"{scratch}/files")
    assert sorted(((r.start, r.doc_id) for r in found.collect())) == [(0, None), (2, 3), (3, big), (6, big)]


def test_long_words_match_the_library():
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(40))
    library = Tokenizer.from_file(PATH)
    ids = np.frombuffer(TextEncoder(PATH).encode([text])[0], "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
