"""Run a function over the texts of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

#: Bytes of text that a function gets at once; a longer text comes alone.
BATCH_BYTES = 1 << 20


def bound_arrow_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand rows at a time, unless the session asks
    for fewer: Spark's default of ten thousand holds too much text at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= 1000:
        spark.conf.set(setting, "1000")


def bounded_slices(batch: pa.RecordBatch, texts: pa.Array,
                   limit: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch where its texts add up to ``limit`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, make: Callable[[], Callable[[pa.Array], list]], results: str,
              carry: tuple[str, ...] = ("doc_id",), text_col: str = "text", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The columns ``carry`` of every row, followed by ``results`` (a DDL string).

    ``make`` is called once per task and returns a function from an Arrow array
    of texts, null texts given as empty ones, to one sequence per result
    column. Of the carried columns, those named like a result are left out.
    """
    bound_arrow_batches(docs.sparkSession)
    added: StructType = _parse_datatype_string(results)
    kept = [c for c in carry if c not in added.names]
    rows = docs.select(*[F.col(c) for c in kept], F.col(text_col).cast("string").alias("text to map"))
    schema = StructType([f for f in rows.schema.fields if f.name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for whole in batches:
            texts = pc.fill_null(whole.column(len(kept)), "")
            for batch, part in bounded_slices(whole, texts, batch_bytes):
                columns = [batch.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    columns + [x if isinstance(x, pa.Array) else pa.array(x) for x in apply(part)],
                    names=kept + added.names)

    return rows.mapInArrow(run, schema)
