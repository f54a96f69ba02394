"""Schemas and column lists shared by every job.

The Spanish field names are what the meters send, and are kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six keys every reading message must carry, in their fixed order.
PAYLOAD_FIELDS = [
    "id_casa",
    "consumo_kwh",
    "temperatura",
    "irradiacion_solar",
    "placas",
    "produccion_solar_kwh",
]
# The four measurement columns, all doubles.
MEASUREMENTS = ["consumo_kwh", "temperatura", "irradiacion_solar", "produccion_solar_kwh"]

# The five rejection reasons, in the order they are tested.
REASONS = ["malformed_json", "not_object", "empty", "missing_key", "bad_type"]

# Column names of a meter history CSV export and the message keys they become.
HISTORY_COLUMNS = [
    "fecha",
    "casa_id",
    "consumo_kwh",
    "temperatura",
    "irradiacion_solar",
    "Tiene_Placas",
    "Produccion_Solar_kWh",
]
HISTORY_TO_MESSAGE = {
    "casa_id": "id_casa",
    "fecha": "fecha",
    "consumo_kwh": "consumo_kwh",
    "temperatura": "temperatura",
    "irradiacion_solar": "irradiacion_solar",
    "Tiene_Placas": "placas",
    "Produccion_Solar_kWh": "produccion_solar_kwh",
}

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("id_casa", T.StringType()),
        T.StructField("consumo_kwh", T.DoubleType()),
        T.StructField("temperatura", T.DoubleType()),
        T.StructField("irradiacion_solar", T.DoubleType()),
        T.StructField("placas", T.BooleanType()),
        T.StructField("produccion_solar_kwh", T.DoubleType()),
    ]
)

# The stored reading as the API and console users know it.
CONSUMOS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + PAYLOAD_SCHEMA.fields
    + [T.StructField("ts", T.TimestampType())]
)
CONSUMOS_COLUMNS = CONSUMOS_SCHEMA.fieldNames()

# The partitioned readings table: the stored reading plus measurement time,
# arrival day and the load that wrote it.
READINGS_TABLE_SCHEMA = T.StructType(
    CONSUMOS_SCHEMA.fields[:-1]
    + [
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)

ARCHIVE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("data", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)

REJECTS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)
