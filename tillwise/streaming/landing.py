"""Reading landed order files as a stream.

Landed lines arrive as files (Parquet with the raw line schema, one or more
landed exports per file). The stream source tracks which files it has
offered in its checkpoint; handlers process each micro-batch with ordinary
batch operators and record their outputs in a ``CommitLog``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.tables import RAW_LINE_SCHEMA


def landed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines from files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landed_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream of the paths of files under ``path``, for readers that need whole files."""
    fields = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.format("binaryFile").schema(fields).load(path).select("path")


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop.

    The checkpoint keeps the source's progress, so a later run resumes after the
    last completed micro-batch.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
