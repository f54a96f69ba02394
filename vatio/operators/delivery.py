"""How topic records were delivered: rejects, retries, lateness, clock skew,
offset gaps and the delivery of history exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.times import utc_day
from vatio.operators.validation import records_text, validate_records
from vatio.schema import PAYLOAD_FIELDS, REASONS

# Offsets are unique within a topic partition, so a bucket of this many
# consecutive offsets holds at most this many records: windows over one
# bucket are bounded whatever the partition's size.
OFFSET_BUCKET = 1 << 20


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def accepted(records: DataFrame) -> DataFrame:
    """Validated records whose reason is null."""
    return validate_records(records).where(F.col("reason").isNull())


def payload_to_text(records: DataFrame) -> DataFrame:
    return records_text(records).select("partition", "offset", "text")


def ingest_reconciliation(validated: DataFrame) -> DataFrame:
    """Per topic partition: records, stored and a count per reason."""
    counts = [F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNull()).alias("stored")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return validated.groupBy("partition").agg(
        *counts, F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def reject_reason_daily(validated: DataFrame) -> DataFrame:
    """Daily count of rejected records per reason, with their share of all
    the day's records."""
    per_reason = (
        validated.withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("day", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    # One row per (day, outcome): a handful of rows per day.
    day_total = F.sum("records").over(Window.partitionBy("day"))
    return (
        per_reason.withColumn("share", F.col("records") / day_total)
        .where(F.col("reason").isNotNull())
        .select("day", "reason", "records", "share")
    )


def dedup_readings(accepted_df: DataFrame) -> DataFrame:
    """One accepted record per (id_casa, event_ts): the earliest arrival
    (timestamp, then partition, then offset).  Records without a house or a
    measurement time are all kept.

    One pass and one aggregation: keyed records group on (house, time),
    the others on their own (partition, offset), which is unique, so they
    stay single.  The min-of-struct aggregate is combined map-side, so a
    house with many copies never gathers them in one task."""
    keyed = F.col("id_casa").isNotNull() & F.col("event_ts").isNotNull()
    groups = [
        F.when(keyed, F.col("id_casa")).alias("g_house"),
        F.when(keyed, F.col("event_ts")).alias("g_time"),
        F.when(~keyed, F.col("partition")).alias("g_partition"),
        F.when(~keyed, F.col("offset")).alias("g_offset"),
    ]
    first = F.min(F.struct("timestamp", "partition", "offset", "id_casa", "event_ts", *PAYLOAD_FIELDS[1:]))
    return accepted_df.groupBy(*groups).agg(first.alias("f")).select(
        "f.partition", "f.offset", "f.id_casa", "f.event_ts", *[f"f.{c}" for c in PAYLOAD_FIELDS[1:]]
    )


def _lag(accepted_df: DataFrame) -> DataFrame:
    return accepted_df.where(F.col("event_ts").isNotNull()).withColumn(
        "lag", seconds_between(F.col("timestamp"), F.col("event_ts"))
    )


def late_arrivals(accepted_df: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    return (
        _lag(accepted_df)
        .where(F.col("lag") > F.lit(float(threshold_seconds)))
        .select("partition", "offset", "id_casa", "event_ts", "timestamp", F.col("lag").alias("lag_seconds"))
    )


def clock_skew_records(accepted_df: DataFrame) -> DataFrame:
    return (
        accepted_df.where(F.col("event_ts") > F.col("timestamp"))
        .select(
            "partition",
            "offset",
            "id_casa",
            "event_ts",
            "timestamp",
            seconds_between(F.col("event_ts"), F.col("timestamp")).alias("ahead_seconds"),
        )
    )


def arrival_lag_stats(accepted_df: DataFrame) -> DataFrame:
    return (
        _lag(accepted_df)
        .where(F.col("id_casa").isNotNull())
        .groupBy("id_casa")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            F.avg("lag").alias("mean_lag"),
        )
    )


def approx_lag_percentiles(accepted_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: exact record count and approximate 50th, 95th and
    99th percentile lag (rank error about 1/accuracy of the day's count)."""
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        _lag(accepted_df)
        .withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("day", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def approx_daily_houses(accepted_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival day: estimated distinct houses (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact record count."""
    return (
        accepted_df.where(F.col("id_casa").isNotNull())
        .withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("day")
        .agg(
            F.approx_count_distinct("id_casa", rsd).cast("double").alias("houses"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Groups of records with identical value bytes (producer retries), with
    the first copy by (timestamp, partition, offset) and the copy count."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("timestamp", "partition", "offset")).alias("f"))
        .where(F.col("copies") >= 2)
        .select(
            F.col("value").cast("string").alias("value"),
            "copies",
            F.col("f.partition").alias("first_partition"),
            F.col("f.offset").alias("first_offset"),
        )
    )


def partition_offset_gaps(records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets inside each topic partition.

    Gaps inside a bucket of ``bucket`` consecutive offsets come from a window
    over that bucket (bounded size); gaps that cross bucket edges come from
    a window over the per-bucket bounds, one row per bucket.
    """
    # Copies of a record repeat its offset: a zero step, never a gap, so no
    # distinct (and no extra shuffle) is needed before the window.
    offsets = records.select("partition", "offset").withColumn("bucket", F.floor(F.col("offset") / bucket))
    inner_w = Window.partitionBy("partition", "bucket").orderBy("offset")
    inner = offsets.withColumn("prev", F.lag("offset").over(inner_w)).where(
        F.col("offset") - F.col("prev") > 1
    ).select("partition", (F.col("prev") + 1).alias("gap_from"), (F.col("offset") - 1).alias("gap_to"))
    bounds = offsets.groupBy("partition", "bucket").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    outer_w = Window.partitionBy("partition").orderBy("bucket")
    outer = bounds.withColumn("prev_hi", F.lag("hi").over(outer_w)).where(
        F.col("lo") - F.col("prev_hi") > 1
    ).select("partition", (F.col("prev_hi") + 1).alias("gap_from"), (F.col("lo") - 1).alias("gap_to"))
    return inner.unionByName(outer).withColumn("missing", F.col("gap_to") - F.col("gap_from") + 1)


def undelivered_history(history_events: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """History rows (with a house and a parsed time) that no accepted topic
    record matches on exact house text and measurement time."""
    delivered = (
        accepted_df.where(F.col("id_casa").isNotNull() & F.col("event_ts").isNotNull())
        .select(F.col("id_casa").alias("casa_id"), "event_ts")
        .distinct()
    )
    wanted = history_events.where(F.col("casa_id").isNotNull() & F.col("event_ts").isNotNull())
    return wanted.join(delivered, ["casa_id", "event_ts"], "left_anti").select(
        "casa_id", "event_ts", "fecha", "source_file"
    )


# SQL stating the expected result (DuckDB) for the offset gaps of every topic partition.
PARTITION_OFFSET_GAPS_SQL = """
SELECT partition, prev + 1 AS gap_from, "offset" - 1 AS gap_to, "offset" - prev - 1 AS missing FROM (
  SELECT partition, "offset", lag("offset") OVER (PARTITION BY partition ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT partition, "offset" FROM topic_messages) d) x
WHERE "offset" - prev > 1
"""
