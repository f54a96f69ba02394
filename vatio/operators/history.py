"""Meter history rows (CSV text) as readings and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.functions.text import csv_number, numeric_house_value, panel_flag
from vatio.functions.times import parse_event_time
from vatio.operators.sequence import number_rows
from vatio.schema import HISTORY_COLUMNS, HISTORY_TO_MESSAGE

MESSAGE_KEYS = ["id_casa", "fecha", "consumo_kwh", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh"]


def with_event_ts(history: DataFrame) -> DataFrame:
    """Add ``event_ts``, the measurement time parsed from ``fecha``."""
    return history.withColumn("event_ts", parse_event_time(F.col("fecha")))


def history_to_readings(history: DataFrame) -> DataFrame:
    """Keep the seven known columns as message keys (text unchanged) and
    drop rows without a house id."""
    return history.where(F.col("casa_id").isNotNull()).select(
        *[F.col(src).alias(dst) for src, dst in HISTORY_TO_MESSAGE.items()]
    ).select(*MESSAGE_KEYS)


def house_filter(history: DataFrame, house: str) -> DataFrame:
    """Rows whose house id equals ``house`` exactly."""
    return history.where(F.col("casa_id") == F.lit(house))


def panel_flag_values(history: DataFrame) -> DataFrame:
    """Each distinct panel text with its parsed flag and row count."""
    return (
        history.groupBy("Tiene_Placas")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("placas", panel_flag(F.col("Tiene_Placas")))
        .select("Tiene_Placas", "placas", "rows")
    )


def distinct_houses(history: DataFrame) -> DataFrame:
    """Distinct non-null house ids numbered in ascending order: numeric ids
    by value (equal values by text), then the others by text."""
    houses = history.where(F.col("casa_id").isNotNull()).select("casa_id").distinct()
    num = numeric_house_value(F.col("casa_id"))
    order = [num.isNull().asc(), num.asc(), F.col("casa_id").asc()]
    return number_rows(houses, order).select("casa_id", "position")


def house_series(history: DataFrame) -> DataFrame:
    """Each house's rows numbered 1..n by measurement time, nulls last."""
    rows = with_event_ts(history.where(F.col("casa_id").isNotNull()))
    numbered = number_rows(rows, [F.col("event_ts").asc_nulls_last()], group=["casa_id"])
    return numbered.select(
        "casa_id", "event_ts", "position", "fecha", "consumo_kwh", "temperatura",
        "irradiacion_solar", "Tiene_Placas", "Produccion_Solar_kWh",
    )


def chronological_sort(history: DataFrame) -> DataFrame:
    """All rows numbered 1..n by measurement time, nulls last."""
    numbered = number_rows(with_event_ts(history), [F.col("event_ts").asc_nulls_last()])
    return numbered.select("position", "event_ts", *HISTORY_COLUMNS, "source_file")


def typed_history(history: DataFrame) -> DataFrame:
    """History rows with a house id, typed as a reading: measurements parsed
    as dot-decimal numbers, the panel flag by its text and ``event_ts`` from
    ``fecha`` (an empty ``fecha`` becomes null)."""
    rows = history.where(F.col("casa_id").isNotNull())
    return rows.select(
        F.col("casa_id").alias("id_casa"),
        F.when(F.col("fecha") != "", F.col("fecha")).alias("fecha"),
        parse_event_time(F.col("fecha")).alias("event_ts"),
        csv_number(F.col("consumo_kwh")).alias("consumo_kwh"),
        csv_number(F.col("temperatura")).alias("temperatura"),
        csv_number(F.col("irradiacion_solar")).alias("irradiacion_solar"),
        panel_flag(F.col("Tiene_Placas")).alias("placas"),
        csv_number(F.col("Produccion_Solar_kWh")).alias("produccion_solar_kwh"),
    )


def reading_message(typed: DataFrame) -> DataFrame:
    """Add ``value``: UTF-8 JSON of the seven message keys, nulls written
    explicitly and NaN as the string "NaN", so that validating the message
    gives the typed row back."""
    # to_json writes NaN and infinities as the strings "NaN" / "Infinity",
    # which the message typing rules read back as the same double.
    payload = F.struct(*[F.col(k) for k in MESSAGE_KEYS])
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    return typed.withColumn("value", F.encode(text, "UTF-8"))


def history_replay(history: DataFrame) -> DataFrame:
    """One message per history row with a house id, numbered per house in
    measurement time order (``seq``), ready to publish keyed by house."""
    typed = reading_message(typed_history(history))
    seq = number_rows(typed, [F.col("event_ts").asc_nulls_last()], group=["id_casa"], out="seq")
    return seq.select(
        "id_casa", "fecha", "event_ts", "consumo_kwh", "temperatura", "irradiacion_solar",
        "placas", "produccion_solar_kwh", "seq", "value",
    )


# SQL stating the expected result (DuckDB) for the history jobs that SQL states directly.
HISTORY_TO_READINGS_SQL = """
SELECT casa_id AS id_casa, fecha, consumo_kwh, temperatura, irradiacion_solar,
       Tiene_Placas AS placas, Produccion_Solar_kWh AS produccion_solar_kwh
FROM meter_history WHERE casa_id IS NOT NULL
"""

HOUSE_FILTER_SQL = "SELECT * FROM meter_history WHERE casa_id = '500'"

PANEL_FLAG_SQL = r"""
SELECT Tiene_Placas,
       CASE WHEN lower(trim(Tiene_Placas)) IN ('true', 't', 'yes', 'y') THEN true
            WHEN lower(trim(Tiene_Placas)) IN ('false', 'f', 'no', 'n') THEN false
            WHEN regexp_full_match(trim(Tiene_Placas), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(Tiene_Placas) AS DOUBLE) <> 0
       END AS placas,
       count(*) AS rows
FROM meter_history GROUP BY 1
"""

DISTINCT_HOUSES_SQL = r"""
SELECT casa_id, row_number() OVER (ORDER BY num IS NULL, num, casa_id) AS position FROM (
  SELECT casa_id,
         CASE WHEN regexp_full_match(trim(casa_id), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(casa_id) AS DOUBLE) END AS num
  FROM (SELECT DISTINCT casa_id FROM meter_history WHERE casa_id IS NOT NULL) d) x
"""
