"""One reading per house and measurement time out of several sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.functions.text import canonical_house_id
from vatio.operators.history import typed_history
from vatio.operators.reads import archive_to_readings
from vatio.operators.validation import validate_records
from vatio.schema import PAYLOAD_FIELDS

VALUES = PAYLOAD_FIELDS[1:]
# Sources by preference.
SOURCES = ["topic", "archive", "history"]


def _ranked(rows: DataFrame, source: str, order: list[Column], largest: bool = False) -> DataFrame:
    """``rows`` as readings of ``source`` with their preference within it."""
    # History rows carry no position: the greatest values are preferred, nulls last.
    values = ["consumo_kwh", "temperatura", "irradiacion_solar", "produccion_solar_kwh", F.col("placas").cast("double")]
    values = [F.col(v) if isinstance(v, str) else v for v in values]
    by_value = [F.struct(v.isNull().alias("missing"), (-v).alias("less")) if largest
                else F.struct(F.lit(False).alias("missing"), F.lit(0.0).alias("less")) for v in values]
    places = [*order, *[F.lit(0)] * (3 - len(order))]
    rank = F.struct(F.lit(SOURCES.index(source)).alias("source"), *[p.cast("long").alias(f"place{i}") for i, p in enumerate(places)],
                    *[v.alias(f"value{i}") for i, v in enumerate(by_value)])
    kept = rows.where(F.col("id_casa").isNotNull() & F.col("event_ts").isNotNull())
    return kept.select(canonical_house_id(F.col("id_casa")).alias("house"), "event_ts", F.struct(rank.alias("rank"), *VALUES).alias("reading"))


def consolidate_readings(history: DataFrame, archive: DataFrame, topic: DataFrame) -> DataFrame:
    """Merge history exports, archived messages and topic records.

    Rows of a house (in canonical form) and measurement time become one: the topic's
    first arrival, else the archive's smallest id, else the history row with the
    greatest values.  All its values come from that row, nulls and NaN included.
    ``copies`` counts the merged rows.  Rows without a house or time, and messages
    that are no valid readings, are left out.
    """
    sources = [
        _ranked(validate_records(topic).where("reason is null"), "topic", [F.unix_micros("timestamp"), F.col("partition"), F.col("offset")]),
        _ranked(archive_to_readings(archive).where("reason is null"), "archive", [F.col("id")]),
        _ranked(typed_history(history), "history", [], largest=True),
    ]
    rows = sources[0].unionByName(sources[1]).unionByName(sources[2])
    merged = rows.groupBy("house", "event_ts").agg(F.min("reading").alias("reading"), F.count(F.lit(1)).alias("copies"))
    name = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("reading.rank.source") + 1)
    return merged.select(
        "house", "event_ts", "reading.consumo_kwh", "reading.temperatura", "reading.irradiacion_solar", "reading.placas",
        "reading.produccion_solar_kwh", name.alias("source"), "copies",
    )
