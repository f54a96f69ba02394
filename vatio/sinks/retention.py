"""Keeping recent readings in full and older ones as hourly totals.

Older days are totalled load by load, in the same ``(day, load_id)`` folders as the
readings, and then cleared from the readings table.  A load is cleared only after its
totals are marked as complete, and is never totalled again after that, so a run that
stops halfway and is run again neither loses nor doubles a reading.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.config import prepare_session
from vatio.functions.times import utc_hour
from vatio.operators.energy import clean
from vatio.sinks.erasure import clear_loads
from vatio.sinks.store import Table

SUMS = ["consumo_kwh", "produccion_solar_kwh"]
MEANS = ["temperatura", "irradiacion_solar"]
TOTALS_SCHEMA = (
    "id_casa string, hour timestamp, readings long, consumo_kwh double, produccion_solar_kwh double, temperatura double, "
    "temperatura_n long, irradiacion_solar double, irradiacion_solar_n long, day date, load_id string"
)


def retain_readings(readings: Table, totals_path: str, keep_days: int = 14) -> int:
    """Move readings older than the last ``keep_days`` days of the table to the hourly
    totals at ``totals_path``; return how many loads of a day were moved."""
    spark = readings.spark
    prepare_session(spark)
    spark.createDataFrame([], TOTALS_SCHEMA).write.mode("append").partitionBy("day", "load_id").parquet(totals_path)
    # One row for each day and load.
    loads = [(r["day"], r["load_id"]) for r in readings.read().select("day", "load_id").distinct().collect()]
    oldest_kept = max((day for day, _ in loads), default=None)
    old = sorted(load for load in loads if load[0] <= oldest_kept - timedelta(days=keep_days))
    path, files = readings.file_at(totals_path)

    def mark(day, load_id):
        return readings.file_at(f"{totals_path}/_complete/{day}/{load_id}")[0]

    new = [load for load in old if not files.exists(mark(*load))]
    if new:
        rows = readings.read().where(F.col("day") <= F.lit(old[-1][0]))
        wanted = spark.createDataFrame(new, "day date, load_id string")
        amounts = [F.sum(clean(c)).alias(c) for c in SUMS + MEANS] + [F.count(clean(c)).alias(f"{c}_n") for c in MEANS]
        totals = rows.join(wanted, ["day", "load_id"], "left_semi").groupBy("id_casa", utc_hour(F.col("ts")).alias("hour"), "day", "load_id").agg(
            F.count(F.lit(1)).alias("readings"), *amounts
        )
        names = [c.split()[0] for c in TOTALS_SCHEMA.split(", ")]
        totals.select(*names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "load_id").parquet(totals_path)
        for load in new:
            files.create(mark(*load), True).close()
    clear_loads(readings, old)
    return len(old)


def read_hourly_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The hourly totals, one row per house and hour; houses without an id are one."""
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    means = [F.try_divide(F.sum(c), F.sum(f"{c}_n")).alias(c) for c in MEANS]
    return rows.groupBy("id_casa", "hour").agg(F.sum("readings").alias("readings"), *[F.sum(c).alias(c) for c in SUMS], *means)
