"""Jobs over the message topic (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import delivery, validation
from vatio.operators.history import with_event_ts
from vatio.sources.tables import read_table


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's first failure reason (null when storable), its six typed
    fields and its measurement time."""
    return validation.message_validation(_topic(spark, tables_dir))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required keys each message object lacks or holds as null."""
    return validation.required_fields(_topic(spark, tables_dir))


def type_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six typed fields of every complete message object and the keys
    whose values cannot be typed."""
    return validation.type_coercion(_topic(spark, tables_dir))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of each record's JSON value (null when not JSON) and key count."""
    return validation.json_decode(_topic(spark, tables_dir))


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that producers really send, by name and JSON kind."""
    return validation.message_field_profile(_topic(spark, tables_dir))


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement time text and parsed time of every message object."""
    return validation.event_time_parse(_topic(spark, tables_dir))


def payload_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record bytes as UTF-8 text with the record's partition and offset."""
    return delivery.payload_to_text(_topic(spark, tables_dir))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, stored, each reject reason, offsets."""
    return delivery.ingest_reconciliation(validation.validate_records(_topic(spark, tables_dir)))


def reject_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rejects per reason and their share of the day's records."""
    return delivery.reject_reason_daily(validation.validate_records(_topic(spark, tables_dir)))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with repeated (house, measurement time) removed,
    keeping the earliest arrival."""
    return delivery.dedup_readings(delivery.accepted(_topic(spark, tables_dir)))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600) -> DataFrame:
    """Accepted records that arrived more than the threshold after their
    measurement."""
    return delivery.late_arrivals(delivery.accepted(_topic(spark, tables_dir)), threshold_seconds)


def clock_skew_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records measured after they arrived (clocks running ahead)."""
    return delivery.clock_skew_records(delivery.accepted(_topic(spark, tables_dir)))


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per house: count, min, max and mean measurement-to-arrival lag."""
    return delivery.arrival_lag_stats(delivery.accepted(_topic(spark, tables_dir)))


def approx_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: approximate 50/95/99th percentile lag."""
    return delivery.approx_lag_percentiles(delivery.accepted(_topic(spark, tables_dir)))


def approx_daily_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: estimated distinct houses and exact records."""
    return delivery.approx_daily_houses(delivery.accepted(_topic(spark, tables_dir)))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries: value bytes sent more than once."""
    return delivery.duplicate_messages(_topic(spark, tables_dir))


def partition_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return delivery.partition_offset_gaps(_topic(spark, tables_dir))


def undelivered_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows never accepted from the topic for their house and time."""
    history = with_event_ts(read_table(spark, tables_dir, "meter_history"))
    return delivery.undelivered_history(history, delivery.accepted(_topic(spark, tables_dir)))
