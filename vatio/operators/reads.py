"""The read side: time-range filters, the response shape, JSON export,
range read calls and lookups in the raw archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.config import prepare_session
from vatio.functions import json as J
from vatio.functions.times import is_blank, parse_bound, parse_bound_value, utc_day
from vatio.operators.validation import validate_messages
from vatio.schema import PAYLOAD_FIELDS


def _blank(text: str | None) -> bool:
    return text is None or text == ""


def time_range_filter(readings: DataFrame, start: str | None, end: str | None, time_col: str = "ts",
                      day_col: str | None = "day") -> DataFrame:
    """Rows with ``start <= time_col <= end`` (both inclusive).

    With a bound missing or empty, every row and neither bound is parsed.
    A bound that does not parse raises ``ValueError``.  When the frame has
    an arrival-day partition column, the matching UTC day range is added
    so that only those folders are read.
    """
    if _blank(start) or _blank(end):
        return readings
    lo, hi = parse_bound_value(start), parse_bound_value(end)
    lo_us = int(lo.timestamp()) * 1_000_000 + lo.microsecond
    hi_us = int(hi.timestamp()) * 1_000_000 + hi.microsecond
    t = F.col(time_col)
    cond = (t >= F.timestamp_micros(F.lit(lo_us))) & (t <= F.timestamp_micros(F.lit(hi_us)))
    if day_col and day_col in readings.columns:
        cond = cond & F.col(day_col).between(F.lit(lo.date()), F.lit(hi.date()))
    return readings.where(cond)


def response_projection(readings: DataFrame) -> DataFrame:
    """The read response shape: id, timestamp and the six payload fields
    as one record."""
    return readings.select(
        "id", F.col("ts").alias("timestamp"), F.struct(*[F.col(c) for c in PAYLOAD_FIELDS]).alias("data")
    )


def json_encode(readings: DataFrame) -> DataFrame:
    """Each reading's six payload fields as JSON text, nulls explicit and
    NaN as the string "NaN"."""
    payload = F.struct(*[F.col(c) for c in PAYLOAD_FIELDS])
    return readings.select("id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def json_lines(readings: DataFrame) -> DataFrame:
    """One JSON Lines object per reading: id, timestamp (UTC, six fraction
    digits) and data.  The timestamp text is formatted in the session zone,
    so the session is prepared (UTC) first."""
    prepare_session(readings.sparkSession)
    record = F.struct(
        F.col("id"),
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        F.struct(*[F.col(c) for c in PAYLOAD_FIELDS]).alias("data"),
    )
    return readings.select("id", F.to_json(record, {"ignoreNullFields": "false"}).alias("line"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Range read calls with parsed bounds.  ``bounded`` is false when a
    bound is missing or empty (the call reads everything); ``error`` is true
    when both bounds are given and one does not parse."""
    blank = is_blank(F.col("start_date")) | is_blank(F.col("end_date"))
    lo, hi = parse_bound(F.col("start_date")), parse_bound(F.col("end_date"))
    return requests.select(
        "request_id",
        "start_date",
        "end_date",
        (~blank).alias("bounded"),
        F.when(~blank, lo).alias("lo"),
        F.when(~blank, hi).alias("hi"),
        (~blank & (lo.isNull() | hi.isNull())).alias("error"),
    )


def range_read(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per (call, stored reading whose ts lies in the call's bounds)
    in the response shape.  Calls in error give no rows.

    The range join is an equi-join on the arrival day: each call is expanded
    to the UTC days its range covers (an unbounded call to the days the
    table covers), and readings join on their UTC day.  Adaptive execution
    picks the join and splits a busy day.  A table partitioned by ``day`` reads
    only the days that some call covers.
    """
    calls = parse_requests(requests).where(~F.col("error"))
    span = readings.agg(F.min("ts").alias("tmin"), F.max("ts").alias("tmax"))
    # span is one row (two scalars): attaching it is a broadcast of one row.
    calls = calls.join(F.broadcast(span), how="inner", on=F.lit(True))
    lo = F.when(F.col("bounded"), F.col("lo")).otherwise(F.col("tmin"))
    hi = F.when(F.col("bounded"), F.col("hi")).otherwise(F.col("tmax"))
    # Days are expanded only over the part of the range the table covers,
    # so a call spanning centuries costs no more than one spanning the data.
    first = F.greatest(lo, F.col("tmin"))
    last = F.least(hi, F.col("tmax"))
    days = calls.select(
        "request_id", "bounded", lo.alias("lo"), hi.alias("hi"),
        F.explode(F.when(first <= last, F.sequence(utc_day(first), utc_day(last)))).alias("day"),
    )
    rows = readings
    if "day" in readings.columns:
        first_day, last_day = days.agg(F.min("day"), F.max("day")).first()
        rows = rows.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    else:
        rows = rows.withColumn("day", utc_day(F.col("ts")))
    joined = rows.join(days, "day").where(~F.col("bounded") | F.col("ts").between(F.col("lo"), F.col("hi")))
    return joined.select("request_id", "id", F.col("ts").alias("timestamp"), *PAYLOAD_FIELDS)


def archive_house_lookup(archive: DataFrame, house: str) -> DataFrame:
    """Archived messages whose top-level id_casa is ``house``: a string
    equal exactly, or a number whose shortest decimal text equals it."""
    v = J.parse(F.col("data"))
    fv = J.field(v, "id_casa")
    t = J.json_type(fv)
    as_text = F.when(t == "STRING", F.try_variant_get(fv, "$", "string")).when(
        J.is_number_type(t), J.type_text(fv, t)
    )
    return archive.where(J.as_object(v).isNotNull() & (as_text == F.lit(house))).select("id", "timestamp", "data")


def archive_to_readings(archive: DataFrame) -> DataFrame:
    """Each archived message validated as the stream validates topic
    records (null data is malformed)."""
    out = validate_messages(archive, "data")
    return out.select("id", "timestamp", "reason", *PAYLOAD_FIELDS, "event_ts")


def stamp_arrival(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ts`` (arrival time) and ``day``.  The default clock is the time
    the query runs, one value for the whole batch; callers may pass any
    expression (for example a record's own timestamp)."""
    ts = clock if clock is not None else F.current_timestamp()
    return df.withColumn("ts", ts.cast("timestamp")).withColumn("day", utc_day(F.col("ts")))



# SQL stating the expected result (DuckDB) for the default parameters of the reads above.
READINGS_SCAN_SQL = "SELECT id, id_casa, consumo_kwh, temperatura, irradiacion_solar, placas, produccion_solar_kwh, ts FROM consumos"

TIME_RANGE_FILTER_SQL = """
SELECT id, id_casa, consumo_kwh, temperatura, irradiacion_solar, placas, produccion_solar_kwh, ts FROM consumos
WHERE ts BETWEEN TIMESTAMPTZ '2025-02-10 00:00:00+00' AND TIMESTAMPTZ '2025-02-17 00:00:00+00'
"""

RAW_ARCHIVE_SCAN_SQL = """
SELECT id, timestamp, data FROM message_archive
WHERE timestamp BETWEEN TIMESTAMPTZ '2025-02-10 00:00:00+00' AND TIMESTAMPTZ '2025-02-17 00:00:00+00'
"""
