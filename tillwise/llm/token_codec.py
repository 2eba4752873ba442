"""Encode whole texts to token ids and decode ids to text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.llm.text_batches import map_texts
from tillwise.llm.word_pieces import BATCH_BYTES, checked_spec, encoder_of


@lru_cache(maxsize=1)
def token_texts(tokenizer_path: str) -> pa.Array:
    """The text of every token, in the order of their ids."""
    spec = checked_spec(tokenizer_path)
    if spec.get("decoder"):
        raise ValueError(f"{tokenizer_path}: decoders other than joining by spaces are not supported")
    token_of = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([token_of.get(i) for i in range(max(token_of) + 1)], pa.string())


def joined_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The text that each list of ids stands for; null for null lists."""
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))]), pa.int32()),
        tokens.take(ids.flatten()))
    return pc.if_else(pc.is_valid(ids), pc.binary_join(lists, " "), None)


def encode_texts(docs: DataFrame, tokenizer_path: str, carry: tuple[str, ...] = ("doc_id",),
                 decode: bool = False) -> DataFrame:
    """The columns ``carry`` and ``ids``, an array of the text's token ids.

    With ``decode`` there is also ``decoded``, the text that ``decode_ids`` gives
    for these ids: one pass through Python needs half the workers of two.

    Ids equal those of the tokenizers library without added special tokens,
    truncation and padding; a special token's string inside a text is that
    token. A null, empty or blank text has no ids. ``tokenizer_path`` must be
    readable by every executor.
    """
    def make():
        encoder = encoder_of(tokenizer_path)

        def encode(texts: pa.Array) -> list[pa.Array]:
            found = encoder.encode(texts.to_pylist())
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
            ids = np.frombuffer(b"".join(found), "<i4")
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            return [lists, joined_tokens(lists, token_texts(tokenizer_path))] if decode else [lists]

        return encode

    results = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(docs, make, results, carry, batch_bytes=BATCH_BYTES)


def decode_ids(rows: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """All columns of ``rows`` and the text that its ids stand for.

    As the library does for a tokenizer file without a decoder, tokens are
    joined by single spaces and special tokens are kept. Null ids give a null
    text, no ids an empty one. An id outside the vocabulary is an error.
    """
    rows = rows.select(*[c for c in rows.columns if c != text_col])
    place = rows.columns.index(ids_col)
    schema = StructType([*rows.schema.fields, StructField(text_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(tokenizer_path)
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                text = joined_tokens(batch.column(place), tokens)
                yield pa.RecordBatch.from_arrays([*batch.columns, text], schema=None, names=schema.names)

    return rows.mapInArrow(run, schema)
