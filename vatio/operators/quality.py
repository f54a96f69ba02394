"""Data quality reports over stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.text import canonical_house_id
from vatio.functions.times import utc_day
from vatio.operators.delivery import seconds_between
from vatio.operators.energy import clean
from vatio.schema import MEASUREMENTS, PAYLOAD_FIELDS


def suspect_measurements(readings: DataFrame) -> DataFrame:
    nan_any = F.lit(False)
    for c in MEASUREMENTS:
        nan_any = nan_any | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    rules = F.array(
        F.when(F.col("consumo_kwh") < 0, F.lit("negative_consumption")),
        F.when(nan_any, F.lit("nan_value")),
        F.when(
            (F.col("placas") == F.lit(False)) & (F.col("produccion_solar_kwh") > 0),
            F.lit("production_without_panels"),
        ),
    )
    return (
        readings.select("id", "id_casa", "ts", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
        .select("id", "rule", "id_casa", "ts")
    )


def panel_flag_conflicts(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("id_casa").isNotNull())
        .groupBy("id_casa")
        .agg(
            F.count_if(F.col("placas") == F.lit(True)).alias("true_rows"),
            F.count_if(F.col("placas") == F.lit(False)).alias("false_rows"),
        )
        .where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))
    )


def house_id_variants(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("id_casa").isNotNull())
        .groupBy("id_casa")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_house_id(F.col("id_casa")))
        .where(F.col("canonical") != F.col("id_casa"))
        .select("id_casa", "canonical", "rows")
    )


def house_activity_summary(readings: DataFrame) -> DataFrame:
    missing = F.lit(False)
    for c in MEASUREMENTS:
        missing = missing | clean(c).isNull()
    return (
        readings.where(F.col("id_casa").isNotNull())
        .groupBy("id_casa")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct(utc_day(F.col("ts"))).alias("days"),
            F.count_if(missing).alias("missing"),
            F.count_if(F.col("placas") == F.lit(True)).alias("panels_true"),
            F.count_if(F.col("placas") == F.lit(False)).alias("panels_false"),
            F.count_if(F.col("placas").isNull()).alias("panels_null"),
        )
    )


def replayed_readings(readings: DataFrame) -> DataFrame:
    """Readings whose six payload values repeat an earlier (smaller id)
    reading: nulls equal nulls and NaN equals NaN (Spark's grouping already
    treats both so).  The first id and its ts come from a map-side combined
    min aggregate and are joined back on the payload."""
    firsts = (
        readings.groupBy(*PAYLOAD_FIELDS)
        .agg(F.min("id").alias("first_id"), F.min_by("ts", "id").alias("first_ts"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    cond = [readings[c].eqNullSafe(firsts[c]) for c in PAYLOAD_FIELDS]
    joined = readings.join(firsts, cond, "inner").where(readings["id"] != F.col("first_id"))
    return joined.select(
        readings["id"],
        "first_id",
        seconds_between(readings["ts"], F.col("first_ts")).alias("delay_seconds"),
    )


def reading_gaps(readings: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    """Silences longer than ``threshold_seconds`` between a house's
    neighbouring distinct ts values.

    Two times within one bucket as wide as the threshold are never a gap, so
    each house and bucket is reduced to its first and last time, and only
    neighbouring buckets are compared.
    """
    width = max(1, int(threshold_seconds * 1_000_000))
    times = readings.where(F.col("id_casa").isNotNull() & F.col("ts").isNotNull())
    buckets = times.groupBy("id_casa", F.expr(f"unix_micros(ts) div {width}").alias("bucket")).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("id_casa").orderBy("bucket"))
    gaps = buckets.select("id_casa", before.alias("gap_start"), "gap_end").where(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_seconds", seconds_between(F.col("gap_end"), F.col("gap_start")))
    return gaps.where(F.col("gap_seconds") > F.lit(float(threshold_seconds)))


# SQL stating the expected result (DuckDB) for the reports above.
SUSPECT_MEASUREMENTS_SQL = """
SELECT id, 'negative_consumption' AS rule, id_casa, ts FROM consumos WHERE consumo_kwh < 0
UNION ALL
SELECT id, 'nan_value', id_casa, ts FROM consumos
WHERE isnan(consumo_kwh) OR isnan(temperatura) OR isnan(irradiacion_solar) OR isnan(produccion_solar_kwh)
UNION ALL
SELECT id, 'production_without_panels', id_casa, ts FROM consumos WHERE placas = false AND produccion_solar_kwh > 0
"""

PANEL_FLAG_CONFLICTS_SQL = """
SELECT id_casa, t AS true_rows, f AS false_rows FROM (
  SELECT id_casa, count(*) FILTER (WHERE placas) AS t, count(*) FILTER (WHERE NOT placas) AS f
  FROM consumos WHERE id_casa IS NOT NULL GROUP BY 1) x
WHERE t > 0 AND f > 0
"""

HOUSE_ACTIVITY_SUMMARY_SQL = """
SELECT id_casa, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS days,
       count(*) FILTER (WHERE consumo_kwh IS NULL OR isnan(consumo_kwh) OR temperatura IS NULL OR isnan(temperatura)
                         OR irradiacion_solar IS NULL OR isnan(irradiacion_solar)
                         OR produccion_solar_kwh IS NULL OR isnan(produccion_solar_kwh)) AS missing,
       count(*) FILTER (WHERE placas) AS panels_true,
       count(*) FILTER (WHERE NOT placas) AS panels_false,
       count(*) FILTER (WHERE placas IS NULL) AS panels_null
FROM consumos WHERE id_casa IS NOT NULL GROUP BY 1
"""

READING_GAPS_SQL = """
SELECT id_casa, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds FROM (
  SELECT id_casa, ts, lag(ts) OVER (PARTITION BY id_casa ORDER BY ts) AS prev
  FROM (SELECT DISTINCT id_casa, ts FROM consumos WHERE id_casa IS NOT NULL) d) x
WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 1e6 > 3600
"""

HOUSE_ID_VARIANTS_SQL = r"""
SELECT id_casa, canonical, rows FROM (
  SELECT id_casa, count(*) AS rows,
         CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)') AND CAST(t AS DECIMAL(38,10)) = floor(CAST(t AS DECIMAL(38,10)))
              THEN CAST(CAST(floor(CAST(t AS DECIMAL(38,10))) AS DECIMAL(38,0)) AS VARCHAR) ELSE t END AS canonical
  FROM (SELECT id_casa, regexp_replace(id_casa, '^\s+|\s+$', '', 'g') AS t FROM consumos WHERE id_casa IS NOT NULL) x
  GROUP BY id_casa, t) y
WHERE canonical <> id_casa
"""

REPLAYED_READINGS_SQL = """
SELECT id, first_id, (epoch_us(ts) - epoch_us(first_ts)) / 1e6 AS delay_seconds FROM (
  SELECT id, ts,
         first_value(id) OVER w AS first_id, first_value(ts) OVER w AS first_ts
  FROM consumos
  WINDOW w AS (PARTITION BY id_casa, consumo_kwh, temperatura, irradiacion_solar, placas, produccion_solar_kwh
               ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) x
WHERE id <> first_id
"""
