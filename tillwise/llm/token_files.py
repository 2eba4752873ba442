"""Write token ids as flat binary files and read documents back by offset.

The format is that of memory-mapped training loaders: ``ids-NNNNN.bin`` holds
the ids of consecutive documents as little-endian unsigned integers, without
any framing, and ``offsets-NNNNN.bin`` holds one little-endian 64-bit integer
per document boundary. Offsets count ids over the whole corpus: each part is
written with offsets from 0, and the prefix sum of the parts' lengths, kept in
the table of parts, is the base that is added to them.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.text_batches import bound_arrow_batches, bounded_slices
from tillwise.llm.word_pieces import BATCH_BYTES, encoder_of
from tillwise.session import checkpoint_root


#: Pieces that a worker remembers; writing files leaves it room for many.
REMEMBERED = 1_000_000
#: Stands for a null id in the files.
NO_ID = np.iinfo(np.int64).min


def local_folder(path: str) -> str:
    """The path of a shared folder as the file system shows it. Memory mapping
    needs files, so folders that only Spark's readers can open are refused."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{path}: token files need a folder mounted on every executor")
    return url.path


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_type: str = "<u2") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending
    order of ``doc_id`` to ``folder``, which must be new or empty and mounted
    on every executor.

    Returns the table of parts, one row per pair of files: ``part``, ``docs``,
    ``ids`` and ``base``, the number of ids in all parts before. A null text is
    written as its end id alone. Documents with a null id come first; ids may
    repeat. Token ids that ``id_type`` cannot hold are an error.
    A task that runs again replaces its files with equal ones.
    """
    folder = local_folder(folder)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(tokenizer_path, REMEMBERED), TaskContext.get().partitionId()
        most = np.iinfo(id_type).max
        names = [os.path.join(folder, f"{kind}-{part:05d}.bin") for kind in ("ids", "offsets", "docs")]
        drafts = [f"{name}.{uuid.uuid4().hex}" for name in names]
        os.makedirs(folder, exist_ok=True)
        written = count = 0
        ids_file, offsets_file, docs_file = (open(draft, "wb") for draft in drafts)
        with ids_file, offsets_file, docs_file:
            offsets_file.write(np.int64(0).astype("<i8").tobytes())
            for whole in batches:
                for batch, texts in bounded_slices(whole, whole.column(1), BATCH_BYTES):
                    end = np.uint32(end_id).astype("<u4").tobytes()
                    found = [ids + end for ids in encoder.encode(texts.to_pylist())]
                    ids = np.frombuffer(b"".join(found), "<u4")
                    if ids.max(initial=0) > most:
                        raise ValueError(f"an id exceeds {id_type}")
                    ids_file.write(ids.astype(id_type).tobytes())
                    ends = written + np.cumsum([len(x) // 4 for x in found], dtype="<i8")
                    offsets_file.write(ends.tobytes())
                    docs_file.write(pc.fill_null(batch.column(0), NO_ID).to_numpy().astype("<i8").tobytes())
                    written, count = int(ends[-1]), count + len(found)
        for draft, name in zip(drafts, names):
            os.replace(draft, name)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "docs": pa.array([count], pa.int64()),
                                          "ids": pa.array([written], pa.int64())})

    checkpoint_root(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    parts = rows.mapInArrow(write, "part int, docs long, ids long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)).cast("long"))


def read_token_files(parts: DataFrame, folder: str, id_type: str = "<u2") -> DataFrame:
    """One row per document, read from the memory-mapped files: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    over its ids as little-endian unsigned 32-bit integers."""
    folder = local_folder(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if not row["docs"]:
                    continue
                name = lambda kind: os.path.join(folder, f"{kind}-{row['part']:05d}.bin")
                ids = np.memmap(name("ids"), id_type, "r")
                offsets, doc_ids = np.memmap(name("offsets"), "<i8", "r"), np.memmap(name("docs"), "<i8", "r")
                for first in range(0, row["docs"], 8192):
                    at = np.asarray(offsets[first:first + 8193])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own := np.asarray(doc_ids[first:first + 8192]), mask=own == NO_ID), "start": row["base"] + at[:-1],
                        "n_tokens": np.diff(at),
                        "ids_crc32": np.array([zlib.crc32(ids[a:b].astype("<u4").tobytes())
                                               for a, b in zip(at[:-1], at[1:])], np.int64)})

    # A stated number of partitions stays as it is, however small the table of parts.
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = parts.select("part", "docs", "base").repartition(tasks, "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
