"""Count the tokens of whole texts, huge ones in overlapping chunks.

A huge text is cut into chunks that overlap, so that many tasks can encode one
document. Each chunk notes where, inside its overlaps, its encoding starts a
piece after white space, and how many tokens come before. White space is a
proven boundary of the tokenizer: where two neighbouring chunks both start a
piece at the same offset, their encodings agree from there on, and the counts
are spliced at that place. If two chunks share no such place (a very long run
without white space), their texts are cut again with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.text_batches import map_texts
from tillwise.llm.word_pieces import ASCII_PIECE, BATCH_BYTES, encoder_of
from tillwise.session import checkpoint_root

PLACE = [("text_key", pa.string()), ("chunk", pa.int32()), ("start", pa.int64()), ("tail_from", pa.int64())]
CHUNKS = pa.schema([*PLACE, ("chunk_text", pa.string())])
BOUNDARIES = pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())]))
SEAMS = pa.schema([*PLACE, ("n_tokens", pa.int64()), ("head", BOUNDARIES), ("tail", BOUNDARIES)])


def _chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """``texts`` (text_key, text) cut into chunks of ``chunk_chars`` characters and the overlap that follows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                for i, start in enumerate(range(0, len(text), chunk_chars)):
                    end = start + chunk_chars
                    yield pa.RecordBatch.from_pylist([{
                        "text_key": key, "chunk": i, "start": start, "tail_from": end,
                        "chunk_text": text[start:end + overlap]}],
                        schema=CHUNKS)

    return texts.select("text_key", "text").mapInArrow(cut, from_arrow_schema(CHUNKS))


def _encode_chunks(chunks: DataFrame, tokenizer_path: str, overlap: int) -> DataFrame:
    """Token count and possible seams of every chunk, without its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_path)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                start, text = row["start"], row.pop("chunk_text")
                pieces = [(start + m.start(), m.group()) for m in ASCII_PIECE.finditer(text)]
                encoder.learn({p for _, p in pieces})
                row["head"], row["tail"], total = [], [], 0
                for at, piece in pieces:
                    # The first piece of a later chunk may be the rest of a longer one.
                    if row["chunk"] and start < at < start + overlap:
                        row["head"].append({"at": at, "before": total})
                    elif row["tail_from"] < at:
                        row["tail"].append({"at": at, "before": total})
                    total += len(encoder.known[piece]) // 4
                row["n_tokens"] = total
            yield pa.RecordBatch.from_pylist(rows, schema=SEAMS)

    return chunks.mapInArrow(run, from_arrow_schema(SEAMS))


def _splice(encoded: DataFrame) -> DataFrame:
    """``(text_key, n_tokens)``; the count is null where a seam has no common boundary."""
    encoded = encoded.dropDuplicates(["text_key", "chunk"])  # copies of a text
    along = Window.partitionBy("text_key").orderBy("chunk")
    seams = encoded.withColumn("next_head", F.lead("head").over(along)).withColumn(
        "last", F.lead("chunk").over(along).isNull())
    offsets = lambda side: F.transform(side, lambda boundary: boundary["at"])
    seams = seams.withColumn("seam", F.array_min(F.array_intersect(offsets("tail"), offsets("next_head"))))
    before = lambda side: F.get(F.filter(side, lambda boundary: boundary["at"] == F.col("seam")), 0)["before"]
    kept = F.when(F.col("last"), F.col("n_tokens")).otherwise(before("tail") - before("next_head"))
    return seams.groupBy("text_key").agg(F.when(F.count(kept) == F.count("*"), F.sum(kept)).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk_chars: int = 1 << 15, overlap: int = 1 << 9,
                 limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``, whether there are more than ``limit`` tokens.

    Counts equal those of the tokenizers library without added special tokens,
    truncation and padding. A null text counts as an empty one: 0 tokens.
    Repeated rows are each returned.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    huge = F.char_length("text") > chunk_chars

    def make():
        encoder = encoder_of(tokenizer_path)
        return lambda texts: [pa.array([len(ids) // 4 for ids in encoder.encode(texts.to_pylist())], pa.int64())]

    fitting = map_texts(rows.filter(~huge), make, "n_tokens long", ("doc_id", "n_bytes"), batch_bytes=BATCH_BYTES)
    keyed = rows.filter(huge).withColumn("text_key", F.sha2("text", 256))
    waiting, counted = keyed, None
    checkpoint_root(docs.sparkSession)
    while True:
        chunks = _chunks(waiting, chunk_chars, overlap).repartition("text_key", "chunk")
        found = _splice(_encode_chunks(chunks, tokenizer_path, overlap)).checkpoint()
        counted = found if counted is None else counted.union(found)
        open_seams = found.filter("n_tokens IS NULL")
        if open_seams.isEmpty():
            break
        waiting = keyed.join(open_seams.select("text_key"), "text_key", "left_semi")
        chunk_chars, overlap = 8 * chunk_chars, 8 * overlap
    spliced = (keyed.select("doc_id", "n_bytes", "text_key")
               .join(counted.filter("n_tokens IS NOT NULL"), "text_key").select("doc_id", "n_bytes", "n_tokens"))
    return fitting.union(spliced).withColumn("over_limit", F.col("n_tokens") > limit)
