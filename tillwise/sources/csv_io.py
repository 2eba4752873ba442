"""Headed CSV output and typed read-back.

Text is written as is: leading and trailing spaces are kept, fields holding
the delimiter, a quote or a line break are quoted with inner quotes doubled,
dates are ``yyyy-MM-dd`` and timestamps keep microseconds and their offset.
Reading back uses a declared schema, never inference.
"""

from __future__ import annotations

import csv
import io
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.tables import RAW_LINE_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


#: A file whose fields may hold line breaks is read by one task; so many order lines are some 85 MB.
RECORDS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = (),
              records_per_file: int = RECORDS_PER_FILE, compression: str = "none") -> None:
    """Write ``df`` as headed CSV files under ``path``, with a folder for each value of ``partition_by``.

    A file holds at most ``records_per_file`` records (0: any number) and is packed
    with ``compression``, such as ``gzip``, if one is named."""
    (df.write.mode(mode).partitionBy(*partition_by).options(**_COMMON)
     .option("maxRecordsPerFile", records_per_file).option("compression", compression)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").option("escapeQuotes", "true")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV under ``path`` with a declared schema, binding columns by header name."""
    return (spark.read.options(**_COMMON).schema(schema)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


# Header names of a landed order export and the column each binds to.
EXPORT_HEADERS = {
    "Row ID": "row_id", "Order ID": "order_id", "Order Date": "order_date", "Ship Date": "ship_date",
    "Ship Mode": "ship_mode", "Customer ID": "customer_id", "Customer Name": "customer_name",
    "Segment": "segment", "Country": "country", "City": "city", "State": "state",
    "Postal Code": "postal_code", "Region": "region", "Product ID": "product_id",
    "Category": "category", "Sub-Category": "sub_category", "Product Name": "product_name",
    "Sales": "sales",
}


#: Files whose first records are read at the same time.
HEADER_THREADS = 32


def first_record(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The fields of a CSV file's first record; no more of the file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines, record = jvm.java.io.BufferedReader(text), ""
        while (line := lines.readLine()) is not None:
            record += line
            if record.count('"') % 2 == 0:  # else a quoted name goes on in the next line
                break
            record += "\n"
        return tuple(next(csv.reader(io.StringIO(record.removeprefix("\ufeff"), newline="")), ()))
    finally:
        stream.close()


def exact_path(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def header_index(spark: SparkSession, paths: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``paths`` by their first records."""
    found: dict[tuple[str, ...], list[str]] = {}
    listed = spark.read.format("binaryFile").load(paths).select("path").toLocalIterator()
    files = list(dict.fromkeys(r["path"] for r in listed))
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        for file, names in zip(files, pool.map(lambda f: first_record(spark, f), files)):
            found.setdefault(names, []).append(file)
    return found


def _lines_under(spark: SparkSession, names: tuple[str, ...], paths: str | list[str]) -> DataFrame:
    """The raw order lines of files that all begin with the record ``names``."""
    text = (spark.read.schema(T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max(1, len(names)))]))
            .option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("maxColumns", str(max(20480, len(names) + 1))).option("emptyValue", "").csv(paths))
    exported = {column: name for name, column in EXPORT_HEADERS.items()}
    held = {f.name: next((i for i, n in enumerate(names) if n in (f.name, exported.get(f.name))), None)
            for f in RAW_LINE_SCHEMA.fields}
    # Spark gives the file's name as in a URL, where a plus sign stands for itself.
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    of_file = {"file_name": file_name, "landed_at": F.col("_metadata.file_modification_time")}
    # A header in the middle of a file, as where exports were joined. Two fields tell it;
    # with a condition over all of them, Spark's planning time doubles with each field.
    repeated = [F.col(f"_c{i}").eqNullSafe(names[i]) for i in held.values() if i is not None][:2]
    if repeated:
        text = text.filter(~reduce(Column.__and__, repeated))
    return text.select(*[
        (F.col(f"_c{held[f.name]}").try_cast(f.dataType) if held[f.name] is not None
         else of_file.get(f.name, F.lit(None)).cast(f.dataType)).alias(f.name) for f in RAW_LINE_SCHEMA.fields])


def read_landed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed CSV exports as raw order lines, every field read as text.

    Columns bind by header name (export headers or the raw column names), in
    any order and number; ``file_name`` comes from the file each line was read
    from and ``landed_at`` from that file's modification time, unless the export
    has such columns. Only the first record of each file is read to learn its
    header. Files with the same header are then scanned together, and only for
    the columns that order lines have. Doubled quotes inside quoted fields are
    unescaped; missing-value tokens stay text until ``scan_raw_lines`` maps them to null.
    """
    by_header = header_index(spark, paths)
    if not by_header:
        return spark.createDataFrame([], RAW_LINE_SCHEMA)
    # Files of one kind are read by the path that was given, however many they are. A list may name a file twice.
    groups = [(names, paths if len(by_header) == 1 and isinstance(paths, str) else [exact_path(f) for f in files]) for names, files in by_header.items()]
    return reduce(DataFrame.unionByName, [_lines_under(spark, *group) for group in groups])
