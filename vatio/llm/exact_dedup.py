"""Exact deduplication through an extendible-hash index kept on shared files.

Two texts are equal when they match after all ASCII white space is deleted.  The
index has one entry for each different text, keyed by a 64-bit hash:

* the directory, addressed by the leading bits of a hash, starts with one bucket and
  doubles as long as a bucket holds more than its share of keys;
* copies are first combined within each input partition, so a huge group of copies
  costs one row a partition, and then sent to the task that owns their bucket;
* the owner chains rows with the same hash and compares their bytes, so that equal
  texts become one entry and texts that merely share a hash stay apart.

Documents then find their text's entry through the directory: the row that stays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm.tables import corpus_table, materialize

BUCKET_ENTRIES = 512


def normalized(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    out = F.coalesce(text.cast("string"), F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def text_copies(docs: DataFrame) -> DataFrame:
    """The texts of each partition of ``docs``, once each: ``key``, ``bare``, ``held``
    (rows with it) and which of them stays.

    The row with the most code points in its original text stays, then the
    smallest ``doc_id``; a null ``doc_id`` comes last.
    """
    length = F.char_length(F.coalesce(F.col("text").cast("string"), F.lit("")))
    id_value = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).cast("decimal(19,0)")
    preference = length.cast("decimal(12,0)") * F.lit("100000000000000000000").cast("decimal(21,0)") - id_value
    rows = docs.select("doc_id", normalized(F.col("text")).alias("bare"), preference.alias("preference"), F.spark_partition_id().alias("part"))
    return rows.groupBy("part", F.xxhash64("bare").alias("key"), "bare").agg(
        F.max_by("doc_id", "preference").alias("keep_id"), F.max("preference").alias("preference"), F.count(F.lit(1)).alias("held")
    )


def bucket_directory(keys: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """The bucket of each directory cell, and how many leading bits of a key name it.

    All depths up to the final one are judged at once: a bucket is split, and
    the directory doubled, while the keys below its prefix exceed
    ``bucket_entries``.  A bucket is named by its prefix with a leading one bit.
    """
    depth = max(1, math.ceil(math.log2(max(1, keys.count()) / bucket_entries)) + 3)
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("cell")).count()
    prefixes = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")).withColumn(
        "bucket", F.expr(f"shiftright(cell, {depth} - bits) + shiftleft(1L, bits)")
    )
    fitting = prefixes.groupBy("bucket").agg(F.sum("count").alias("held")).where(
        (F.col("held") <= bucket_entries) | (F.col("bucket") >= 2**depth)
    )
    return prefixes.join(fitting, "bucket").groupBy("cell").agg(F.min("bucket").alias("bucket")), depth


@dataclass
class TextIndex:
    """Entries by bucket, and the directory that leads there."""

    entries: DataFrame
    directory: DataFrame
    depth: int

    def route(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``bucket`` of their ``key``."""
        return rows.withColumn("cell", F.shiftrightunsigned("key", 64 - self.depth)).join(self.directory, "cell").drop("cell")


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> TextIndex:
    """Write the index of ``docs`` to the shared folder.  Its entries have ``bucket``,
    ``key``, ``text_sha256``, ``keep_id`` and ``group_size``."""
    keys = materialize(docs.select(F.xxhash64(normalized(F.col("text"))).alias("key")).distinct(), "text-keys")
    directory, depth = bucket_directory(keys, bucket_entries)
    index = TextIndex(docs, materialize(directory, "text-directory"), depth)
    # Each bucket has one owner, where rows of the same key and bytes meet.
    owned = index.route(text_copies(docs).drop("part")).repartition("bucket")
    chained = owned.groupBy("bucket", "key", "bare").agg(F.max_by("keep_id", "preference").alias("keep_id"), F.sum("held").alias("group_size"))
    entries = chained.select("bucket", "key", F.sha2("bare", 256).alias("text_sha256"), "keep_id", "group_size")
    index.entries = materialize(entries.sortWithinPartitions("bucket", "key"), "text-index")
    return index


def group_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Which row stays for every row of ``docs``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row for each input row.  Empty and null texts form one
    group.  Rows that repeat a ``doc_id`` and text are one document and get the
    same answer.  An empty table gives no rows; other columns are ignored.
    """
    index = build_index(docs, bucket_entries)
    bare = normalized(F.col("text"))
    return (
        index.route(docs.select("doc_id", F.xxhash64(bare).alias("key"), F.sha2(bare, 256).alias("text_sha256")))
        .join(index.entries, ["bucket", "key", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns unchanged."""
    index = build_index(docs, bucket_entries)
    bare = normalized(F.col("text"))
    no_id = F.lit(-(2**63))
    keys = ["key", "text_sha256", "owner"]
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.xxhash64(bare).alias("key"),
        F.sha2(bare, 256).alias("text_sha256"),
        F.coalesce("doc_id", no_id).alias("owner"),
    )
    stays = index.entries.select("key", "text_sha256", F.coalesce("keep_id", no_id).alias("owner"))
    first = Window.partitionBy(*keys).orderBy(F.char_length("row.text").desc_nulls_last())
    return rows.join(stays, keys).withColumn("place", F.row_number().over(first)).where("place = 1").select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents and the row that stays of each."""
    return group_copies(corpus_table(spark, tables_dir, "documents"))
