"""A uniform shuffle of rows into shards of exact size.

Every partition first learns how many of its rows go to each shard.  This
communication matrix follows the multivariate hypergeometric law, as if all rows
had been shuffled as one deck.  Each partition then puts its rows in random
order, deals them out by its counts, and every shard is put in random order
again.  Only the matrix, a few numbers for each partition, is drawn on the
driver; the rows never leave Spark's own operators.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.config import new_run_dir
from vatio.llm.tables import corpus_table, materialize

SHARDS = 40
SEED = 29
MATRIX_ROWS = 4_096


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most.

    Every row first picks a shard at random, which gives multinomial counts.
    Then rows drawn at random from the shards that got too many fill up the
    others.  No row is favoured in either step and the sizes are fixed, so all
    ways to deal the rows are equally likely: the hypergeometric law, without
    its sampler's limit on the number of rows.
    """
    draw = np.random.default_rng(seed)
    counts = np.array([draw.multinomial(n, np.full(shards, 1 / shards)) for n in rows], np.int64).reshape(len(rows), shards)
    size = np.full(shards, sum(rows) // shards)
    size[: sum(rows) % shards] += 1
    moved = []
    for shard in range(shards):
        held = counts[:, shard].sum()
        surplus = max(0, held - size[shard])
        places = np.zeros(0, np.int64)
        while len(places) < surplus:
            places = np.unique(np.concatenate([places, draw.integers(0, held, surplus - len(places))]))
        senders = np.searchsorted(np.cumsum(counts[:, shard]), places, side="right")
        np.subtract.at(counts[:, shard], senders, 1)
        moved.append(senders)
    moved = draw.permutation(np.concatenate(moved)) if moved else []
    takers = np.repeat(np.arange(shards), size - counts.sum(axis=0))
    np.add.at(counts, (moved, takers), 1)
    return counts


def matrix_table(spark: SparkSession, parts: list[int], counts: np.ndarray) -> DataFrame:
    """The matrix as a table: for each partition (``part``) the last place that each
    shard takes (``ends``).  It is written a few thousand rows at a time, so no
    plan grows with the number of partitions."""
    path, schema = new_run_dir(spark, "shard-matrix"), "part int, ends array<long>"
    for at in range(0, max(1, len(parts)), MATRIX_ROWS):
        ends = np.cumsum(counts[at : at + MATRIX_ROWS], axis=1).tolist()
        rows = json.dumps([{"part": part, "ends": e} for part, e in zip(parts[at : at + MATRIX_ROWS], ends, strict=True)])
        rows = spark.range(1).select(F.inline(F.from_json(F.lit(rows), f"array<struct<{schema}>>")))
        rows.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def deal_rows(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` packed in ``row``, with ``shard`` (from 0) and ``slot`` (its place
    in the shard, gapless from 0).

    Rows are dealt whatever they hold: nulls, repeated rows and equal texts
    count as any other.  With fewer rows than shards some shards stay empty; an
    empty table gives no rows.  A shard of any size is ordered in slices.
    """
    spark = rows.sparkSession
    drawn = rows.select(
        F.struct(*[rows[c] for c in rows.columns]).alias("row"),
        F.spark_partition_id().alias("part"),
        F.rand(seed).alias("first_draw"),
        F.rand(seed + 1).alias("second_draw"),
    )
    drawn = materialize(drawn, "shard-draws")
    held = sorted((r["part"], r["count"]) for r in drawn.groupBy("part").count().collect())
    matrix = matrix_table(spark, [part for part, _ in held], communication_matrix([n for _, n in held], shards, seed))

    in_part = Window.partitionBy("part").orderBy("first_draw")
    dealt = (
        drawn.withColumn("place", F.row_number().over(in_part))
        .join(matrix, "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
        .select("row", "shard", "second_draw", F.floor(F.col("second_draw") * 1024).cast("int").alias("slice"))
    )
    slices = dealt.groupBy("shard", "slice").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col("count")
    in_slice = Window.partitionBy("shard", "slice").orderBy("second_draw")
    return dealt.join(slices.select("shard", "slice", before.alias("before")), ["shard", "slice"]).select(
        "row", "shard", (F.col("before") + F.row_number().over(in_slice) - 1).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The shard and slot of every row of ``docs``, with the size (UTF-8 bytes of
    the text plus 16) and CRC-32 of its text; null counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return deal_rows(sized, shards, seed).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts differ by one at most."""
    return shard_documents(corpus_table(spark, tables_dir, "documents"))
