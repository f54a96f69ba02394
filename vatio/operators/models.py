"""Per-house fits over stored readings: temperature sensitivity, solar
yield and gap filling of temperatures.

Fits use Spark's moment aggregates (covariance, variance, correlation),
which are merged map-side, so a house with a third of all rows costs no
more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.config import ensure_checkpoint_dir
from vatio.operators.energy import clean


def temperature_sensitivity(readings: DataFrame) -> DataFrame:
    """Least-squares line consumo_kwh = intercept + slope * temperatura per
    house with at least two distinct temperatures; r2 is the squared
    correlation (null when consumption is constant)."""
    rows = readings.where(
        F.col("id_casa").isNotNull() & clean("temperatura").isNotNull() & clean("consumo_kwh").isNotNull()
    )
    fit = rows.groupBy("id_casa").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperatura").alias("tmin"),
        F.max("temperatura").alias("tmax"),
        F.covar_pop("temperatura", "consumo_kwh").alias("cxy"),
        F.var_pop("temperatura").alias("vx"),
        F.var_pop("consumo_kwh").alias("vy"),
        F.avg("temperatura").alias("mx"),
        F.avg("consumo_kwh").alias("my"),
    )
    fit = fit.where(F.col("tmin") < F.col("tmax"))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")))
    return fit.select(
        "id_casa",
        "readings",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def solar_yield_per_house(readings: DataFrame) -> DataFrame:
    """kWh produced per unit of irradiation, fitted through the origin, for
    readings of houses with panels and positive irradiation."""
    x, y = F.col("irradiacion_solar"), F.col("produccion_solar_kwh")
    rows = readings.where(
        F.col("id_casa").isNotNull()
        & (F.col("placas") == F.lit(True))
        & clean("irradiacion_solar").isNotNull()
        & clean("produccion_solar_kwh").isNotNull()
        & (x > 0)
    )
    return rows.groupBy("id_casa").agg(
        F.count(F.lit(1)).alias("readings"), (F.sum(x * y) / F.sum(x * x)).alias("yield")
    )


def temperature_gap_fill(readings: DataFrame) -> DataFrame:
    """For each reading with a null temperature, interpolate linearly in
    ``ts`` between the house's nearest earlier and later readings (order
    (ts, id)) that have a temperature.

    Readings are sorted by house and time into range partitions, so a house
    of any size spreads over many.  Neighbours within a partition come from
    windows over the house's part of it; where it has none, the nearest
    part's edge value is carried over by a window over one row per part.
    """
    rows = readings.where(F.col("id_casa").isNotNull()).select(
        "id", "id_casa", "ts", "temperatura", clean("temperatura").alias("valid")
    )
    ensure_checkpoint_dir(readings.sparkSession)
    # The cut keeps every later step on the same partitions.
    rows = rows.repartitionByRange("id_casa", "ts", "id").withColumn("bucket", F.spark_partition_id()).checkpoint()
    point = F.when(F.col("valid").isNotNull(), F.struct(F.col("ts").alias("t"), F.col("valid").alias("v")))
    # Both windows grow from their first row on; one that shrinks towards its last
    # row would be added up anew for each row.
    part = Window.partitionBy("id_casa", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select(
        "*",
        F.last(point, ignorenulls=True).over(part.orderBy("ts", "id")).alias("p_in"),
        F.last(point, ignorenulls=True).over(part.orderBy(F.desc("ts"), F.desc("id"))).alias("n_in"),
    ).where(F.col("temperatura").isNull())
    # One row per non-empty (house, part) with its first and last valid
    # point (null when the bucket has none); max/min of a struct ignore nulls.
    keyed = F.when(F.col("valid").isNotNull(), F.struct("ts", "id", "valid"))
    edges = rows.groupBy("id_casa", "bucket").agg(F.max(keyed).alias("hi"), F.min(keyed).alias("lo"))
    edge_pt = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}.ts").alias("t"), F.col(f"{c}.valid").alias("v")))
    house = Window.partitionBy("id_casa").rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(
        "id_casa",
        "bucket",
        F.last(edge_pt("hi"), ignorenulls=True).over(house.orderBy("bucket")).alias("p_out"),
        F.last(edge_pt("lo"), ignorenulls=True).over(house.orderBy(F.desc("bucket"))).alias("n_out"),
    )
    filled = local.join(carry, ["id_casa", "bucket"], "left")
    prev = F.coalesce(F.col("p_in"), F.col("p_out"))
    nxt = F.coalesce(F.col("n_in"), F.col("n_out"))
    t0, t1, t = F.unix_micros(prev["t"]), F.unix_micros(nxt["t"]), F.unix_micros(F.col("ts"))
    value = F.when(prev.isNull() | nxt.isNull(), F.lit(None).cast("double")).when(
        t0 == t1, (prev["v"] + nxt["v"]) / 2
    ).otherwise(prev["v"] + (nxt["v"] - prev["v"]) * (t - t0) / (t1 - t0))
    return filled.select("id", "id_casa", "ts", value.alias("filled"))


# SQL stating the expected result (DuckDB) for the fits above.
TEMPERATURE_SENSITIVITY_SQL = """
SELECT id_casa, count(*) AS readings, regr_slope(consumo_kwh, temperatura) AS slope,
       regr_intercept(consumo_kwh, temperatura) AS intercept,
       CASE WHEN var_pop(consumo_kwh) > 0 THEN regr_r2(consumo_kwh, temperatura) END AS r2
FROM consumos
WHERE id_casa IS NOT NULL AND temperatura IS NOT NULL AND NOT isnan(temperatura)
  AND consumo_kwh IS NOT NULL AND NOT isnan(consumo_kwh)
GROUP BY 1 HAVING min(temperatura) < max(temperatura)
"""

SOLAR_YIELD_PER_HOUSE_SQL = """
SELECT id_casa, count(*) AS readings, sum(irradiacion_solar * produccion_solar_kwh) / sum(irradiacion_solar * irradiacion_solar) AS yield
FROM consumos
WHERE id_casa IS NOT NULL AND placas AND irradiacion_solar IS NOT NULL AND NOT isnan(irradiacion_solar)
  AND produccion_solar_kwh IS NOT NULL AND NOT isnan(produccion_solar_kwh) AND irradiacion_solar > 0
GROUP BY 1
"""
