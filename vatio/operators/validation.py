"""Decide, for each message, whether it is a storable reading.

A message is rejected with the first reason that applies:

``malformed_json``  the value is null or not JSON;
``not_object``      the JSON value is an array or a scalar;
``empty``           the object has no keys;
``missing_key``     one of the six required keys is absent (keys are
                    case-sensitive, an explicit null counts as present);
``bad_type``        a field cannot be typed (see :mod:`vatio.functions.json`).

Accepted messages get their six typed fields and the measurement time parsed
from the optional ``fecha`` key; a bad or missing ``fecha`` never rejects.
Everything is built from Spark's variant functions, so validation runs as
generated code next to the scan and works the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.config import prepare_session
from vatio.functions import json as J
from vatio.functions.times import parse_event_time
from vatio.schema import PAYLOAD_FIELDS

# Columns validate_messages adds (replacing any of the same name).
VALIDATION_COLUMNS = ["reason", *PAYLOAD_FIELDS, "fecha", "event_ts"]


def _typed(fv: Column, t: Column, key: str) -> Column:
    if key == "id_casa":
        return J.type_text(fv, t)
    if key == "placas":
        return J.type_flag(fv, t)
    return J.type_double(fv, t)


def _typed_ok(t: Column, typed: Column, key: str) -> Column:
    if key == "id_casa":
        return J.type_text_ok(t)
    return (t == "VOID") | typed.isNotNull()


def parse_messages(df: DataFrame, text_col: str = "text", earlier_forms: bool = False) -> DataFrame:
    """Add ``_v`` (the parsed message) and ``_obj`` (its top-level object,
    null for other values) to ``df``.  The session is prepared first, so a
    repeated key keeps its last value however the operator is called."""
    prepare_session(df.sparkSession)
    parsed = df.withColumn("_v", J.parse(F.col(text_col)))
    if earlier_forms:
        inner = J.field(F.col("_v"), "data")
        parsed = parsed.withColumn("_v", F.when(J.as_object(inner).isNotNull(), inner).otherwise(F.col("_v")))
    return parsed.withColumn("_obj", J.as_object(F.col("_v")))


def message_field(key: str, earlier_forms: bool = False) -> Column:
    """The value of ``key`` in ``_v``, or in earlier forms that of its upper-case
    name if ``key`` is absent."""
    value = J.field(F.col("_v"), key)
    return F.coalesce(value, J.field(F.col("_v"), key.upper())) if earlier_forms else value


def type_fields(parsed: DataFrame, earlier_forms: bool = False) -> DataFrame:
    """Add, for each required key k, ``_present_k``, ``_null_k``, ``_ok_k``
    and the typed value ``_typed_k`` to a frame from :func:`parse_messages`."""
    fields = parsed
    for k in PAYLOAD_FIELDS:
        fields = fields.withColumn(f"_fv_{k}", message_field(k, earlier_forms))
    typed = fields.select(
        "*",
        *[J.json_type(F.col(f"_fv_{k}")).alias(f"_ft_{k}") for k in PAYLOAD_FIELDS],
    )
    cols = []
    for k in PAYLOAD_FIELDS:
        fv, t = F.col(f"_fv_{k}"), F.col(f"_ft_{k}")
        cols.append(_typed(fv, t, k).alias(f"_typed_{k}"))
    typed = typed.select("*", *cols)
    flags = []
    for k in PAYLOAD_FIELDS:
        t, val = F.col(f"_ft_{k}"), F.col(f"_typed_{k}")
        flags += [
            F.col(f"_fv_{k}").isNotNull().alias(f"_present_{k}"),
            (t == "VOID").alias(f"_null_{k}"),
            _typed_ok(t, val, k).alias(f"_ok_{k}"),
        ]
    return typed.select("*", *flags)


def reason_column() -> Column:
    """The first failure reason of a frame from :func:`type_fields`."""
    all_present = F.lit(True)
    all_ok = F.lit(True)
    for k in PAYLOAD_FIELDS:
        all_present = all_present & F.col(f"_present_{k}")
        all_ok = all_ok & F.col(f"_ok_{k}")
    return (
        F.when(F.col("_v").isNull(), "malformed_json")
        .when(F.col("_obj").isNull(), "not_object")
        .when(F.size("_obj") == 0, "empty")
        .when(~all_present, "missing_key")
        .when(~all_ok, "bad_type")
    )


def fecha_text(fv: Column) -> Column:
    """The value of the ``fecha`` key when it holds a string, else null."""
    return F.when(J.json_type(fv) == "STRING", F.try_variant_get(fv, "$", "string"))


def settle(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Select ``keep`` and the ``computed`` columns, evaluated once per row.

    The computed columns come out of a one-row generator
    (``inline(array(struct(...)))``).  Catalyst cannot push a later filter
    on them below a generator, so a filter such as ``reason IS NULL`` runs
    on the finished value instead of being rewritten into the parse and
    typing expressions (which would evaluate ``try_parse_json`` once per
    reference, and in the scan stage).  Filters on ``keep`` columns still
    reach the scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def validate_messages(df: DataFrame, text_col: str = "text", earlier_forms: bool = False) -> DataFrame:
    """Add ``reason``, the six typed payload columns, ``fecha`` and
    ``event_ts`` to a frame holding message text in ``text_col``.

    The payload columns and ``event_ts`` are null when ``reason`` is set.
    ``earlier_forms`` also accepts readings nested under ``data`` and upper-case
    keys, as earlier producers sent them.
    """
    keep = [c for c in df.columns if c not in VALIDATION_COLUMNS or c == text_col]
    parsed = parse_messages(df, text_col, earlier_forms).withColumn("_fv_fecha", message_field("fecha", earlier_forms))
    work = type_fields(parsed, earlier_forms)
    work = work.withColumn("_reason", reason_column())
    work = work.withColumn("_fecha", fecha_text(F.col("_fv_fecha")))
    ok = F.col("_reason").isNull()
    # No reason depends on the id's text, so the id is typed here.  This keeps the code that
    # Spark generates for either step short enough for the JVM to compile.
    typed = {k: F.col(f"_typed_{k}") for k in PAYLOAD_FIELDS} | {"id_casa": _typed(F.col("_fv_id_casa"), F.col("_ft_id_casa"), "id_casa")}
    computed = [F.col("_reason").alias("reason")]
    computed += [F.when(ok, typed[k]).alias(k) for k in PAYLOAD_FIELDS]
    computed += [
        F.when(ok, F.col("_fecha")).alias("fecha"),
        F.when(ok, parse_event_time(F.col("_fecha"))).alias("event_ts"),
    ]
    return settle(work, keep, computed)


def records_text(records: DataFrame) -> DataFrame:
    """Topic records with their value decoded as UTF-8 text in ``text``.
    Invalid byte sequences become U+FFFD; a null value stays null."""
    return records.withColumn("text", F.col("value").cast("string"))


def validate_records(records: DataFrame) -> DataFrame:
    """Validate topic records (``value`` BINARY)."""
    return validate_messages(records_text(records), "text")


def required_fields(records: DataFrame) -> DataFrame:
    """For each record whose value is a JSON object: which required keys are
    absent (``missing``), which are present with JSON null (``nulls``), and
    whether the object is complete."""
    work = type_fields(parse_messages(records_text(records), "text"))
    missing = F.filter(
        F.array(*[F.when(~F.col(f"_present_{k}"), F.lit(k)) for k in PAYLOAD_FIELDS]),
        lambda x: x.isNotNull(),
    )
    nulls = F.filter(
        F.array(*[F.when(F.col(f"_null_{k}"), F.lit(k)) for k in PAYLOAD_FIELDS]),
        lambda x: x.isNotNull(),
    )
    out = settle(work, ["partition", "offset"], [
        F.col("_obj").isNotNull().alias("is_object"),
        missing.alias("missing"),
        nulls.alias("nulls"),
        ((F.size(missing) == 0) & (F.size("_obj") > 0)).alias("complete"),
    ])
    return out.where("is_object").drop("is_object")


def type_coercion(records: DataFrame) -> DataFrame:
    """For each record that is a JSON object holding all six keys: the typed
    fields (null where typing fails) and the list of keys that fail."""
    work = type_fields(parse_messages(records_text(records), "text"))
    all_present = F.lit(True)
    for k in PAYLOAD_FIELDS:
        all_present = all_present & F.col(f"_present_{k}")
    complete = F.col("_obj").isNotNull() & (F.size("_obj") > 0) & all_present
    bad = F.filter(
        F.array(*[F.when(~F.col(f"_ok_{k}"), F.lit(k)) for k in PAYLOAD_FIELDS]),
        lambda x: x.isNotNull(),
    )
    out = settle(work, ["partition", "offset"], [
        complete.alias("complete"),
        bad.alias("bad_fields"),
        *[F.col(f"_typed_{k}").alias(k) for k in PAYLOAD_FIELDS],
    ])
    return out.where("complete").drop("complete")


def json_decode(records: DataFrame) -> DataFrame:
    """Kind of each record's top-level JSON value and, for objects, the
    number of distinct keys.  Kind is null when the value is not JSON."""
    work = parse_messages(records_text(records), "text")
    return work.select(
        "partition",
        "offset",
        J.kind(F.col("_v")).alias("kind"),
        F.when(F.col("_obj").isNotNull(), F.size("_obj")).cast("int").alias("n_keys"),
    )


def message_field_profile(records: DataFrame) -> DataFrame:
    """The top-level keys of all message objects by JSON kind: in how many records,
    and when first and last.  Keys count as exact text; ``known`` marks the seven
    that readings use.  A repeated key counts once, by its last value."""
    prepare_session(records.sparkSession)
    entries = records_text(records).select("timestamp", F.explode(J.as_object(J.parse(F.col("text")))).alias("field", "value"))
    return (
        entries.select("field", J.kind(F.col("value")).alias("kind"), "timestamp")
        .groupBy("field", "kind")
        .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .withColumn("known", F.col("field").isin(*PAYLOAD_FIELDS, "fecha"))
    )


def event_time_parse(records: DataFrame) -> DataFrame:
    """The ``fecha`` text and parsed measurement time of every record whose
    value is a JSON object."""
    work = parse_messages(records_text(records), "text").withColumn("_fecha", fecha_text(message_field("fecha")))
    out = settle(work, ["partition", "offset"], [
        F.col("_obj").isNotNull().alias("is_object"),
        F.col("_fecha").alias("fecha"),
        parse_event_time(F.col("_fecha")).alias("event_ts"),
    ])
    return out.where("is_object").drop("is_object")


def message_validation(records: DataFrame) -> DataFrame:
    """One row per topic record: its first failure reason (null when it is a
    storable reading), typed fields and measurement time."""
    return validate_records(records).select(
        "partition", "offset", "reason", *PAYLOAD_FIELDS, "event_ts"
    )
