"""Alerts for live readings far above what their house usually consumes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vatio.config import prepare_session
from vatio.functions.text import canonical_house_id
from vatio.functions.times import utc_hour_of_day
from vatio.operators.energy import clean
from vatio.operators.validation import validate_records
from vatio.sources.topic import TopicSource
from vatio.streaming.ingest import load_tag

ALERT_FACTOR = 3.0
ALERTS_SCHEMA = "partition int, offset long, house string, measured_at timestamp, consumo_kwh double, usual_kwh double"


def usual_consumption(readings: DataFrame) -> DataFrame:
    """Mean consumption of each house per UTC hour of day, where above 0."""
    rows = readings.where(F.col("id_casa").isNotNull()).select(
        canonical_house_id(F.col("id_casa")).alias("house"), utc_hour_of_day(F.col("ts")).alias("hour"), clean("consumo_kwh").alias("kwh")
    )
    return rows.groupBy("house", "hour").agg(F.avg("kwh").alias("usual_kwh")).where(F.col("usual_kwh") > 0)


def high_readings(records: DataFrame, usual: DataFrame, factor: float = ALERT_FACTOR) -> DataFrame:
    """Accepted topic records that consumed more than ``factor`` times what
    ``usual`` (from :func:`usual_consumption`) says for their house and hour.
    Houses are compared in canonical form; a record without a measurement time is
    placed by its arrival."""
    ok = validate_records(records).where(F.col("reason").isNull() & F.col("id_casa").isNotNull() & clean("consumo_kwh").isNotNull())
    measured = F.coalesce("event_ts", "timestamp")
    live = ok.select(
        "partition", "offset", canonical_house_id(F.col("id_casa")).alias("house"), measured.alias("measured_at"),
        "consumo_kwh", utc_hour_of_day(measured).alias("hour"),
    )
    return live.join(usual, ["house", "hour"]).where(F.col("consumo_kwh") > factor * F.col("usual_kwh")).drop("hour").select(
        "partition", "offset", "house", "measured_at", "consumo_kwh", "usual_kwh"
    )


def start_consumption_alerts(spark: SparkSession, source: TopicSource, history: DataFrame, path: str, checkpoint: str,
                             factor: float = ALERT_FACTOR, available_now: bool = True) -> StreamingQuery:
    """Write alerts to the table at ``path`` while the stream runs.

    What is usual is worked out from ``history`` (stored readings) when the stream
    starts and kept beside the alerts.  A repeated batch replaces its own alerts, so
    a restart neither loses nor repeats any."""
    prepare_session(spark)
    tag, usual_path = load_tag(checkpoint), f"{path}/usual/{uuid.uuid4().hex[:12]}"
    usual_consumption(history).write.parquet(usual_path)
    spark.createDataFrame([], f"{ALERTS_SCHEMA}, load_id string").write.mode("append").partitionBy("load_id").parquet(f"{path}/alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = high_readings(batch, batch.sparkSession.read.parquet(usual_path), factor).withColumn("load_id", F.lit(f"{tag}-{batch_id:012d}"))
        (alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(f"{path}/alerts"))

    stream = source.read_stream(spark).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{ALERTS_SCHEMA}, load_id string").parquet(f"{path}/alerts").drop("load_id")
