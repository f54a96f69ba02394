"""Energy reports over stored readings (the ``consumos`` shape).

NaN measurements count as missing.  Sums are of non-missing values and null
when a group has none; days and hours are UTC days and hours of ``ts``.
Every report is one partial (map-side combined) aggregation, so a hot house
never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.times import utc_day, utc_hour, utc_hour_of_day



def clean(c: str) -> Column:
    """A measurement with NaN turned into null."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _nz(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def daily_house_energy(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("id_casa").isNotNull())
        .withColumn("day", utc_day(F.col("ts")))
        .groupBy("id_casa", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(clean("consumo_kwh")).alias("consumo_kwh"),
            F.sum(clean("produccion_solar_kwh")).alias("produccion_solar_kwh"),
        )
        .withColumn("net_kwh", _nz(F.col("consumo_kwh")) - _nz(F.col("produccion_solar_kwh")))
    )


def hourly_grid_load(readings: DataFrame) -> DataFrame:
    return (
        readings.withColumn("hour", utc_hour(F.col("ts")))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("id_casa").alias("houses"),
            F.sum(clean("consumo_kwh")).alias("consumo_kwh"),
            F.sum(clean("produccion_solar_kwh")).alias("produccion_solar_kwh"),
            F.avg(clean("temperatura")).alias("temperatura"),
            F.avg(clean("irradiacion_solar")).alias("irradiacion_solar"),
        )
        .withColumn("net_kwh", _nz(F.col("consumo_kwh")) - _nz(F.col("produccion_solar_kwh")))
        .select("hour", "readings", "houses", "consumo_kwh", "produccion_solar_kwh", "net_kwh", "temperatura", "irradiacion_solar")
    )


def house_hourly_profile(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("id_casa").isNotNull() & clean("consumo_kwh").isNotNull())
        .withColumn("hour_of_day", utc_hour_of_day(F.col("ts")))
        .groupBy("id_casa", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("consumo_kwh").alias("mean_kwh"))
    )


def house_self_sufficiency(readings: DataFrame) -> DataFrame:
    sums = (
        readings.where(F.col("id_casa").isNotNull())
        .groupBy("id_casa")
        .agg(
            F.sum(clean("consumo_kwh")).alias("consumo_kwh"),
            F.sum(clean("produccion_solar_kwh")).alias("produccion_solar_kwh"),
        )
        .where(F.col("produccion_solar_kwh") > 0)
    )
    return sums.withColumn(
        "ratio", F.when(F.col("consumo_kwh") > 0, F.col("produccion_solar_kwh") / F.col("consumo_kwh"))
    )


def _house_hour(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("id_casa").isNotNull())
        .withColumn("hour", utc_hour(F.col("ts")))
        .groupBy("id_casa", "hour")
        .agg(
            _nz(F.sum(clean("consumo_kwh"))).alias("consumo_kwh"),
            _nz(F.sum(clean("produccion_solar_kwh"))).alias("produccion_solar_kwh"),
        )
    )


def solar_export_hours(readings: DataFrame) -> DataFrame:
    return (
        _house_hour(readings)
        .where(F.col("produccion_solar_kwh") > F.col("consumo_kwh"))
        .withColumn("export_kwh", F.col("produccion_solar_kwh") - F.col("consumo_kwh"))
    )


# Hash buckets per day for the first phase of top_consumers_daily.
TOP_BUCKETS = 64


def top_consumers_daily(readings: DataFrame, top: int = 10, buckets: int = TOP_BUCKETS) -> DataFrame:
    """Per UTC day, the ``top`` houses by summed consumption (ties by house
    id), numbered 1..top.

    Exact two-phase top-k: the (day, house) sums are ranked within
    (day, hash bucket of the house) and only each bucket's best ``top``
    survive; the final ranking per day then sees at most
    ``buckets * top`` rows, however many houses report that day."""
    per_house = (
        readings.where(F.col("id_casa").isNotNull())
        .withColumn("day", utc_day(F.col("ts")))
        .groupBy("day", "id_casa")
        .agg(F.sum(clean("consumo_kwh")).alias("consumo_kwh"))
        .where(F.col("consumo_kwh").isNotNull())
    )
    order = [F.col("consumo_kwh").desc(), F.col("id_casa").asc()]
    bucket = F.pmod(F.xxhash64("id_casa"), F.lit(buckets))
    local = Window.partitionBy("day", "bucket").orderBy(*order)
    candidates = (
        per_house.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(local))
        .where(F.col("r") <= top)
    )
    w = Window.partitionBy("day").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "id_casa", "consumo_kwh")
    )


def peak_net_load_hour(readings: DataFrame) -> DataFrame:
    """Per UTC day, the hour with the largest grid-wide net load (ties to the
    earliest hour).  The arg-max runs over one row per hour."""
    hourly = (
        readings.withColumn("hour", utc_hour(F.col("ts")))
        .groupBy("hour")
        .agg((_nz(F.sum(clean("consumo_kwh"))) - _nz(F.sum(clean("produccion_solar_kwh")))).alias("net_kwh"))
        .withColumn("day", utc_day(F.col("hour")))
    )
    best = F.max_by(F.struct("hour", "net_kwh"), F.struct(F.col("net_kwh"), -F.unix_micros("hour")))
    return hourly.groupBy("day").agg(best.alias("b")).select("day", "b.hour", "b.net_kwh")


def temperature_band_load(readings: DataFrame, width: float = 5.0) -> DataFrame:
    rows = readings.where(clean("temperatura").isNotNull() & clean("consumo_kwh").isNotNull())
    return (
        rows.withColumn("band", F.floor(F.col("temperatura") / width).cast("double") * width)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("consumo_kwh").alias("mean_kwh"),
            F.count_distinct("id_casa").alias("houses"),
        )
    )


def latest_reading_per_house(readings: DataFrame) -> DataFrame:
    """The row with the greatest (ts, id) of each house, as a map-side
    combined max-by aggregate."""
    cols = ["id", "consumo_kwh", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh", "ts"]
    return (
        readings.where(F.col("id_casa").isNotNull())
        .groupBy("id_casa")
        .agg(F.max_by(F.struct(*cols), F.struct("ts", "id")).alias("r"))
        .select("id_casa", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def approx_consumption_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("consumo_kwh", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where(F.col("id_casa").isNotNull() & clean("consumo_kwh").isNotNull())
        .groupBy("id_casa")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("id_casa", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def reading_sample(readings: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a hash of the
    seed and the row's id alone: the same seed gives the same sample on any
    partitioning, and a row is never drawn twice."""
    u = (F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return readings.where(u < fraction)



# SQL stating the expected result (DuckDB, tables as views under their names) stating what the
# reports above return.  NaN counts as missing; times are taken in UTC.
_CLEAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

DAILY_HOUSE_ENERGY_SQL = f"""
SELECT id_casa, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       sum({_CLEAN.format(c='consumo_kwh')}) AS consumo_kwh,
       sum({_CLEAN.format(c='produccion_solar_kwh')}) AS produccion_solar_kwh,
       coalesce(sum({_CLEAN.format(c='consumo_kwh')}), 0) - coalesce(sum({_CLEAN.format(c='produccion_solar_kwh')}), 0) AS net_kwh
FROM consumos WHERE id_casa IS NOT NULL GROUP BY 1, 2
"""

HOURLY_GRID_LOAD_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS readings, count(DISTINCT id_casa) AS houses,
       sum({_CLEAN.format(c='consumo_kwh')}) AS consumo_kwh,
       sum({_CLEAN.format(c='produccion_solar_kwh')}) AS produccion_solar_kwh,
       coalesce(sum({_CLEAN.format(c='consumo_kwh')}), 0) - coalesce(sum({_CLEAN.format(c='produccion_solar_kwh')}), 0) AS net_kwh,
       avg({_CLEAN.format(c='temperatura')}) AS temperatura,
       avg({_CLEAN.format(c='irradiacion_solar')}) AS irradiacion_solar
FROM consumos GROUP BY 1
"""

HOUSE_HOURLY_PROFILE_SQL = """
SELECT id_casa, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour_of_day, count(*) AS readings, avg(consumo_kwh) AS mean_kwh
FROM consumos WHERE id_casa IS NOT NULL AND consumo_kwh IS NOT NULL AND NOT isnan(consumo_kwh) GROUP BY 1, 2
"""

HOUSE_SELF_SUFFICIENCY_SQL = f"""
SELECT id_casa, c AS consumo_kwh, p AS produccion_solar_kwh, CASE WHEN c > 0 THEN p / c END AS ratio
FROM (SELECT id_casa, sum({_CLEAN.format(c='consumo_kwh')}) AS c, sum({_CLEAN.format(c='produccion_solar_kwh')}) AS p
      FROM consumos WHERE id_casa IS NOT NULL GROUP BY 1) s
WHERE p > 0
"""

SOLAR_EXPORT_HOURS_SQL = f"""
SELECT id_casa, hour, c AS consumo_kwh, p AS produccion_solar_kwh, p - c AS export_kwh
FROM (SELECT id_casa, date_trunc('hour', timezone('UTC', ts)) AS hour,
             coalesce(sum({_CLEAN.format(c='consumo_kwh')}), 0) AS c,
             coalesce(sum({_CLEAN.format(c='produccion_solar_kwh')}), 0) AS p
      FROM consumos WHERE id_casa IS NOT NULL GROUP BY 1, 2) h
WHERE p > c
"""

TOP_CONSUMERS_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, id_casa, consumo_kwh FROM (
  SELECT day, id_casa, consumo_kwh,
         row_number() OVER (PARTITION BY day ORDER BY consumo_kwh DESC, id_casa ASC) AS rank
  FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, id_casa, sum({_CLEAN.format(c='consumo_kwh')}) AS consumo_kwh
        FROM consumos WHERE id_casa IS NOT NULL GROUP BY 1, 2) d
  WHERE consumo_kwh IS NOT NULL) r
WHERE rank <= 10
"""

PEAK_NET_LOAD_HOUR_SQL = f"""
SELECT day, hour, net_kwh FROM (
  SELECT CAST(hour AS DATE) AS day, hour, net_kwh,
         row_number() OVER (PARTITION BY CAST(hour AS DATE) ORDER BY net_kwh DESC, hour ASC) AS r
  FROM (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour,
               coalesce(sum({_CLEAN.format(c='consumo_kwh')}), 0) - coalesce(sum({_CLEAN.format(c='produccion_solar_kwh')}), 0) AS net_kwh
        FROM consumos GROUP BY 1) h) x
WHERE r = 1
"""

TEMPERATURE_BAND_LOAD_SQL = """
SELECT CAST(floor(temperatura / 5) * 5 AS DOUBLE) AS band, count(*) AS readings, avg(consumo_kwh) AS mean_kwh,
       count(DISTINCT id_casa) AS houses
FROM consumos
WHERE temperatura IS NOT NULL AND NOT isnan(temperatura) AND consumo_kwh IS NOT NULL AND NOT isnan(consumo_kwh)
GROUP BY 1
"""

LATEST_READING_PER_HOUSE_SQL = """
SELECT id_casa, id, consumo_kwh, temperatura, irradiacion_solar, placas, produccion_solar_kwh, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id_casa ORDER BY ts DESC, id DESC) AS r
  FROM consumos WHERE id_casa IS NOT NULL) x
WHERE r = 1
"""
