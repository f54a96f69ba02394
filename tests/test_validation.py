"""Message validation against a plain-Python statement of the rules."""

import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from vatio.operators import validation
from vatio.schema import MEASUREMENTS

BASE = '{"id_casa":"H1","consumo_kwh":0.5,"temperatura":18.0,"irradiacion_solar":300,"placas":true,"produccion_solar_kwh":0.25}'

# Edge cases of one message (made up for the test): (text, reason, changed fields).
CASES = [
    (BASE, None, {}),
    (BASE[:-1] + ',"fecha":"2024-01-01 10:00:00","extra":1}', None, {}),
    (BASE.replace('"temperatura":18.0', '"temperatura":null'), None, {"temperatura": None}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":null'), None, {"id_casa": None}),
    (BASE.replace('"temperatura":18.0,', ""), "missing_key", {}),
    (BASE.replace('"id_casa"', '"ID_CASA"'), "missing_key", {}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":7'), None, {"id_casa": "7"}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":7.0'), None, {"id_casa": "7"}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":[1]'), "bad_type", {}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":1e3'), None, {"id_casa": "1000"}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":1e20'), None, {"id_casa": "100000000000000000000"}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":1.5e-7'), None, {"id_casa": "0.00000015"}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":7.50'), None, {"id_casa": "7.5"}),
    (BASE.replace('"id_casa":"H1"', '"id_casa":true'), None, {"id_casa": "true"}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":" 2.5 "'), None, {"consumo_kwh": 2.5}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":"0x1p3"'), "bad_type", {}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":"Infinity"'), None, {"consumo_kwh": float("inf")}),
    (BASE.replace('"placas":true', '"placas":" YES "'), None, {"placas": True}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":"1.5"'), None, {"consumo_kwh": 1.5}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":"abc"'), "bad_type", {}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":"1.5d"'), None, {"consumo_kwh": 1.5}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":true'), "bad_type", {}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":{"v":1}'), "bad_type", {}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":NaN'), "malformed_json", {}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":-3'), None, {"consumo_kwh": -3.0}),
    (BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":1,"consumo_kwh":2'), None, {"consumo_kwh": 2.0}),
    (BASE.replace('"placas":true', '"placas":1'), "bad_type", {}),
    (BASE.replace('"placas":true', '"placas":"no"'), None, {"placas": False}),
    (BASE.replace('"placas":true', '"placas":"on"'), "bad_type", {}),
    ("{}", "empty", {}),
    ("[" + BASE + "]", "not_object", {}),
    (BASE[:20], "malformed_json", {}),
    (BASE + " trailing", None, {}),
    (None, "malformed_json", {}),
]


@pytest.mark.parametrize("text,reason,changed", CASES)
def test_message_cases(spark, text, reason, changed):
    df = spark.createDataFrame([(0, 0, None if text is None else text.encode())], "partition int, offset long, value binary")
    row = validation.message_validation(df).first()
    assert row["reason"] == reason
    assert brute.validate(text)[0] == reason
    if reason is None:
        want = {"id_casa": "H1", "consumo_kwh": 0.5, "temperatura": 18.0, "irradiacion_solar": 300.0,
                "placas": True, "produccion_solar_kwh": 0.25}
        want.update(changed)
        for k, v in want.items():
            assert brute.same_double(row[k], v) if k in MEASUREMENTS else row[k] == v, k


def test_nan_text_is_a_number(spark):
    text = BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":"NaN"')
    df = spark.createDataFrame([(0, 0, text.encode())], "partition int, offset long, value binary")
    row = validation.message_validation(df).first()
    assert row["reason"] is None and row["consumo_kwh"] != row["consumo_kwh"]


@pytest.mark.parametrize(
    "fecha,expected",
    [
        ("2025-02-03 10:00:00", "2025-02-03 10:00:00.000000"),
        ("2025-02-03T10:00:00Z", "2025-02-03 10:00:00.000000"),
        ("2025-02-03T10:00:00.123456+01:00", "2025-02-03 09:00:00.123456"),
        ("03/02/2025 10:00", None),
        ("2025-02-30 00:00:00", None),
        ("ayer", None),
        ("", None),
    ],
)
def test_event_time(spark, fecha, expected):
    text = BASE[:-1] + f',"fecha":"{fecha}"}}'
    df = spark.createDataFrame([(0, 0, text.encode())], "partition int, offset long, value binary")
    got = validation.event_time_parse(df).select(F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_topic_matches_rules(spark, scale):
    records = spark.read.parquet(os.path.join(data_root(), scale, "topic_messages.parquet"))
    got = {(r.partition, r.offset): r for r in validation.message_validation(records).collect()}
    mismatches = 0
    for r in records.select("partition", "offset", "value").collect():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        reason, typed, ets = brute.validate(text)
        g = got[(r.partition, r.offset)]
        bad = g.reason != reason
        if not bad and typed:
            bad = g.id_casa != typed["id_casa"] or g.placas != typed["placas"] or g.event_ts != ets
            bad = bad or not all(brute.same_double(g[k], typed[k]) for k in MEASUREMENTS)
        mismatches += bad
    assert mismatches == 0


def test_required_fields_and_coercion(spark):
    texts = ['{"ID_CASA":"1","consumo_kwh":null}', BASE.replace('"placas":true', '"placas":"on"'), "[1]"]
    df = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset long, value binary")
    req = {r.offset: r for r in validation.required_fields(df).collect()}
    assert set(req) == {0, 1}
    assert req[0].missing == ["id_casa", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh"]
    assert req[0].nulls == ["consumo_kwh"] and not req[0].complete
    assert req[1].complete
    coerced = validation.type_coercion(df).collect()
    assert [r.bad_fields for r in coerced] == [["placas"]] and coerced[0].placas is None


def test_json_decode_kinds(spark):
    texts = ['{"a":1,"a":2,"b":3}', "[1]", '"s"', "7", "true", "null", "{'a':1}", None]
    df = spark.createDataFrame([(0, i, None if t is None else t.encode()) for i, t in enumerate(texts)],
                               "partition int, offset long, value binary")
    got = [(r.kind, r.n_keys) for r in validation.json_decode(df).orderBy("offset").collect()]
    assert got == [("object", 2), ("array", None), ("string", None), ("number", None), ("boolean", None),
                   ("null", None), (None, None), (None, None)]


# Insert bodies made up for the test, with the status each must get.
INSERTS = [
    (None, 400), ("not json", 400), ("null", 400), ("false", 400), ("0", 400), ("0.0", 400), ('""', 400),
    ("[]", 400), ("{}", 400), ("[null]", 500), ("true", 500), ("1", 500), ('"x"', 500), ("[1]", 500),
    ('{"ID_CASA":"1"}', 500), (BASE.replace('"placas":true', '"placas":1'), 500), (BASE, 201),
    (BASE.replace('"id_casa":"H1"', '"id_casa":7'), 201),
]


def test_insert_statuses(spark):
    from vatio.operators.inserts import insert_statuses

    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(INSERTS)], "request_id long, body string")
    got = {r.request_id: (r.status, r.id_casa) for r in insert_statuses(df).collect()}
    assert [got[i][0] for i in range(len(INSERTS))] == [s for _, s in INSERTS]
    assert got[len(INSERTS) - 1][1] == "7" and got[0][1] is None


def test_repeated_keys_whatever_the_session(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    text = BASE.replace('"consumo_kwh":0.5', '"consumo_kwh":1,"consumo_kwh":2')
    df = spark.createDataFrame([(0, 0, text.encode())], "partition int, offset long, value binary")
    row = validation.message_validation(df).first()
    assert row["reason"] is None and row["consumo_kwh"] == 2.0


@pytest.mark.parametrize("sent, stored", [
    ("1e3", "1000"), ("2.50e1", "25"), ("1.25e1", "12.5"), ("1.5e-7", "0.00000015"), ("0e0", "0"), ("-1e2", "-100"),
    ("1e20", "100000000000000000000"), ("1e300", "1.0E300"), ("7.0", "7"), ("700", "700"), ('"1e3"', "1e3"), ("null", None),
])
def test_house_id_text(spark, sent, stored):
    others = ", ".join(f'"{k}": null' for k in validation.PAYLOAD_FIELDS[1:])
    row = validation.validate_messages(spark.createDataFrame([(f'{{"id_casa": {sent}, {others}}}',)], "text string")).first()
    assert (row.reason, row.id_casa) == (None, stored)
