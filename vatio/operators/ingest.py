"""Turn a batch of topic records into stored rows.

Used by the streaming jobs (one call per micro-batch) and by batch loads.

Ids: each record's id is ``first_id + base(partition) + offset - lo(partition)``
where ``lo`` is the partition's smallest offset in the batch and ``base`` the
summed offset spans of the partitions before it.  Ids are unique, positive
and increase with (partition, offset) inside a batch, with gaps where
records are rejected or offsets are missing.  The span table has one row per
topic partition, so it is broadcast; no sort or global row number is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.functions import json as J
from vatio.operators.validation import records_text, validate_messages
from vatio.schema import PAYLOAD_FIELDS


def partition_spans(records: DataFrame) -> DataFrame:
    """Per topic partition in the batch: smallest offset ``lo`` and the id
    offset ``base`` of its first record; plus ``total`` ids needed."""
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    span = F.col("hi") - F.col("lo") + 1
    # One row per topic partition: a window over it is tiny.
    w = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    return bounds.select(
        "partition",
        "lo",
        F.coalesce(F.sum(span).over(w), F.lit(0)).alias("base"),
        F.sum(span).over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )


def collect_spans(spark: SparkSession, records: DataFrame) -> tuple[DataFrame, int]:
    """The span table (one row per topic partition, so its size is bounded
    by the topic's partition count) as a small local DataFrame, and the
    number of ids the batch needs."""
    rows = partition_spans(records).collect()
    total = int(rows[0]["total"]) if rows else 0
    spans = spark.createDataFrame(
        [(r["partition"], r["lo"], r["base"]) for r in rows], "partition int, lo long, base long"
    )
    return spans, total


def with_ids(records: DataFrame, spans: DataFrame, first_id: int) -> DataFrame:
    joined = records.join(F.broadcast(spans), "partition")
    return joined.withColumn(
        "id", F.lit(first_id) + F.col("base") + F.col("offset") - F.col("lo")
    ).drop("base", "lo")


# What the writers read from a validated batch; the raw bytes are dropped
# before the batch is cached (the text holds the same content).
BATCH_COLUMNS = ["partition", "offset", "text", "reason", *PAYLOAD_FIELDS, "event_ts"]


def validated_batch(records: DataFrame) -> DataFrame:
    """Records with ``text``, ``reason``, typed fields and ``event_ts``."""
    return validate_messages(records_text(records).select("partition", "offset", "text"), "text").select(
        *BATCH_COLUMNS
    )


def readings_rows(validated: DataFrame, spans: DataFrame, first_id: int, ts) -> DataFrame:
    """Accepted records as stored readings (without day and load id)."""
    ok = with_ids(validated.where(F.col("reason").isNull()), spans, first_id)
    return ok.select("id", *PAYLOAD_FIELDS, ts.alias("ts"), "event_ts")


def reject_rows(validated: DataFrame, ts) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("text").alias("value"), "reason", ts.alias("ts")
    )


def archive_rows(records: DataFrame, spans: DataFrame, first_id: int, ts) -> DataFrame:
    """Records whose value is null or any JSON value, as archive rows with
    the parsed value written back as JSON text (null for a null value)."""
    texts = records if "text" in records.columns else records_text(records)
    parsed = texts.withColumn("_v", J.parse(F.col("text")))
    # text is null exactly when the record's value is null (a tombstone).
    kept = parsed.where(F.col("text").isNull() | F.col("_v").isNotNull())
    return with_ids(kept, spans, first_id).select(
        "id", ts.alias("timestamp"), F.to_json(F.col("_v")).alias("data")
    )
