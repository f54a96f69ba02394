"""Meter history CSV exports.

Exports come from different tools, so their columns may come in any order
and carry extra columns.  Spark's CSV reader takes one header for all files,
so the fields are read by position, in one scan of all files, and each line
finds its columns through a small table of what the header of its file says.
For that the driver reads the first line of each file, and nothing more of it.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.config import prepare_session
from vatio.schema import HISTORY_COLUMNS

REQUIRED_HEADER = ["fecha", "casa_id"]


class HistoryFormatError(ValueError):
    """A history export cannot be loaded."""


def _split_header(line: str) -> list[str]:
    return next(csv.reader([line.lstrip("\ufeff").rstrip("\r")]), [""])


def _exports(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")


def file_headers(spark: SparkSession, root: str) -> list[tuple[str, str, str | None]]:
    """Each ``*.csv`` file below ``root``: its address, its path relative to ``root``
    and its first line, null for an empty file.  Only the start of each file is read,
    many at a time."""
    java, settings = spark._jvm, spark._jsc.hadoopConfiguration()
    top = java.org.apache.hadoop.fs.Path(root)
    folder = top.getFileSystem(settings).makeQualified(top).toString().rstrip("/") + "/"

    def first_line(file: str) -> tuple[str, str, str | None]:
        path = java.org.apache.hadoop.fs.Path(java.java.net.URI(file))
        name = path.toString()
        reader = java.java.io.BufferedReader(java.java.io.InputStreamReader(path.getFileSystem(settings).open(path), "UTF-8"))
        try:
            return file, name.removeprefix(folder) if name.startswith(folder) else "", reader.readLine()
        finally:
            reader.close()

    with ThreadPoolExecutor(32) as pool:
        return list(pool.map(first_line, _exports(spark).text(root).inputFiles()))


def _address(path: Column) -> Column:
    """Addresses of local files start with one slash or with three."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def read_history_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``*.csv`` file below ``root`` with its header.

    Returns the seven known columns as text, exactly as written (an empty
    field gives null), and ``source_file``, the file's path relative to
    ``root``.  Raises :class:`HistoryFormatError` when a file lacks
    ``fecha`` or ``casa_id``.
    """
    prepare_session(spark)
    headers = file_headers(spark, root)
    if not headers:
        raise HistoryFormatError(f"no CSV files below {root}")
    files, width = [], 0
    for file, source_file, header in headers:
        if header is None:
            raise HistoryFormatError(f"{file} has no header line")
        names = _split_header(header)
        missing = [c for c in REQUIRED_HEADER if c not in names]
        if missing:
            raise HistoryFormatError(f"{file} lacks column(s) {', '.join(missing)}")
        files.append((file, source_file, [names.index(c) if c in names else None for c in HISTORY_COLUMNS]))
        width = max(width, len(names))
    # One column more than any file has is declared and never read: Spark then picks the
    # fields by position, and takes no line of a narrower file for a broken one.
    lines = (
        _exports(spark)
        .schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width + 1)]))
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        # A quote inside a quoted field is doubled; backslashes are plain text.
        .option("escape", '"')
        .csv(root)
    )
    used = sorted({i for _, _, places in files for i in places if i is not None})
    rank = {i: n for n, i in enumerate(used)}
    layouts = spark.createDataFrame(
        [(file, source_file, [rank.get(i) for i in places]) for file, source_file, places in files],
        "file string, source_file string, places array<int>",
    ).withColumn("file", _address(F.col("file")))
    fields = lines.select(_address(F.col("_metadata.file_path")).alias("file"), F.array(*[f"c{i}" for i in used]).alias("fields"))
    unknown = F.raise_error(F.concat(F.lit("no header was read from "), F.col("file")))
    laid = fields.join(F.broadcast(layouts), "file", "left").withColumn("places", F.coalesce("places", unknown))
    columns = [F.get("fields", F.col("places")[n]).alias(c) for n, c in enumerate(HISTORY_COLUMNS)]
    return laid.select(*columns, "source_file")
