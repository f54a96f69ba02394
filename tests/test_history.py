"""Meter history: CSV reading, typing, numbering and replay messages."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from vatio.functions.text import canonical_house_id, csv_number, panel_flag
from vatio.operators import history
from vatio.operators.validation import validate_messages
from vatio.sources.history import HistoryFormatError, read_history_csv

CSV_A = """fecha,casa_id,consumo_kwh,temperatura,irradiacion_solar,Tiene_Placas,Produccion_Solar_kWh,note
2024-01-01 12:00:00,2,0.40,11.0,600,1,0.60,out of order
2024-01-01 11:00:00,2,0.35,10.5,500,True,0.50,
2024-01-01 11:00:00,10,0.80,10.5,500,0,0,same time as house 2
2024-01-01 12:00:00,10,,NA,600,No,0,missing measurements
2024-01-01 13:00:00,,0.20,11.5,550,1,0.55,no house
,10,0.10,9.0,0,,0,no date and no flag
"""
CSV_B = """Produccion_Solar_kWh,casa_id,extra,fecha,Tiene_Placas,temperatura,irradiacion_solar,consumo_kwh
0.1, 7 ,z,2024-01-02 00:15:00,Yes,3.5,0,"0,5"
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_columns_by_header_name(spark, scratch_dir):
    _write(scratch_dir, "a/one.csv", CSV_A)
    _write(scratch_dir, "b/two.csv", CSV_B)
    rows = read_history_csv(spark, scratch_dir).collect()
    assert len(rows) == 7
    b = [r for r in rows if r.source_file == "b/two.csv"][0]
    assert (b.casa_id, b.consumo_kwh, b.Tiene_Placas, b.fecha) == (" 7 ", "0,5", "Yes", "2024-01-02 00:15:00")
    a = sorted((r.casa_id or "", r.fecha or "") for r in rows if r.source_file == "a/one.csv")
    assert a[0] == ("", "2024-01-01 13:00:00")


def test_many_layouts_are_read_in_one_scan(spark, scratch_dir):
    want = set()
    for i, order in enumerate(itertools.permutations(["fecha", "casa_id", "consumo_kwh", "note"])):
        columns = [*order, *["more"] * (i % 3)]
        values = {"fecha": f"f{i}", "casa_id": f"h{i}", "consumo_kwh": f"{i}.5"}
        _write(scratch_dir, f"a b/{i}%20.csv", f"{','.join(columns)}\n{','.join(values.get(c, 'x') for c in columns)}\n")
        want.add((f"f{i}", f"h{i}", f"{i}.5", None, f"a b/{i}%20.csv"))
    got = read_history_csv(spark, scratch_dir)
    # Files of few bytes share a task, whatever their columns.
    assert got.rdd.getNumPartitions() < len(want)
    assert {(r.fecha, r.casa_id, r.consumo_kwh, r.temperatura, r.source_file) for r in got.collect()} == want


def test_quoted_fields_come_back_as_written(spark, scratch_dir):
    # Made-up fields with quotes, commas and backslashes.
    fields = ['p"q', 'a"b, c', "x\\", "\\", '"', "a\\,b", '\\"', " s ", "'", ""]
    lines = ["casa_id,fecha,consumo_kwh"] + [f'"{f.replace(chr(34), chr(34) * 2)}",f{i},1.5' for i, f in enumerate(fields)]
    _write(scratch_dir, "quotes.csv", "\n".join([*lines, "x\\,f99,2.5"]) + "\n")
    rows = {r.fecha: r for r in read_history_csv(spark, scratch_dir).collect()}
    assert [rows[f"f{i}"].casa_id for i in range(len(fields))] == [f or None for f in fields]
    assert {r.consumo_kwh for r in rows.values()} == {"1.5", "2.5"} and rows["f99"].casa_id == "x\\"


def test_header_names_are_matched_exactly(spark, scratch_dir):
    _write(scratch_dir, "ok/a.csv", '"casa_id","fecha","no,te"\n7,2024-01-01 00:00:00,x\n')
    assert [(r.casa_id, r.fecha) for r in read_history_csv(spark, f"{scratch_dir}/ok").collect()] == [("7", "2024-01-01 00:00:00")]
    _write(scratch_dir, "spaced/a.csv", "casa_id, fecha ,note\n7,2024-01-01 00:00:00,x\n")
    with pytest.raises(HistoryFormatError):
        read_history_csv(spark, f"{scratch_dir}/spaced")


def test_csv_without_house_column_aborts(spark, scratch_dir):
    _write(scratch_dir, "bad.csv", "fecha,consumo_kwh\n2024-01-01 00:00:00,1\n")
    with pytest.raises(HistoryFormatError):
        read_history_csv(spark, scratch_dir)


def test_history_rules(spark, scratch_dir):
    _write(scratch_dir, "a.csv", CSV_A)
    h = read_history_csv(spark, scratch_dir)
    assert history.history_to_readings(h).count() == 5
    flags = [r.placas for r in history.typed_history(h).orderBy(F.col("fecha").asc_nulls_last(), "id_casa").collect()]
    assert sorted(map(str, flags)) == sorted(map(str, [True, True, False, False, None]))
    houses = [(r.casa_id, r.position) for r in history.distinct_houses(h).orderBy("position").collect()]
    assert houses == [("2", 1), ("10", 2)]
    series = {(r.casa_id, r.position): r.event_ts for r in history.house_series(h).collect()}
    assert series[("10", 3)] is None and series[("2", 1)] < series[("2", 2)]


@pytest.mark.parametrize(
    "text,number,flag",
    [("1", 1.0, True), ("0", 0.0, False), ("1.0", 1.0, True), ("0.0", 0.0, False), ("True", None, True),
     ("no", None, False), (" Y ", None, True), ("NA", None, None), ("nan", None, None), ("", None, None),
     ("0,5", None, None), ("-2.5", -2.5, True), (None, None, None)],
)
def test_text_parsers(spark, text, number, flag):
    row = spark.createDataFrame([(text,)], "t string").select(
        csv_number(F.col("t")).alias("n"), panel_flag(F.col("t")).alias("f")
    ).first()
    assert brute.same_double(row.n, number) and row.f == flag


@pytest.mark.parametrize("text,canonical", [("1234.0", "1234"), (" 1234", "1234"), ("{1234}", "{1234}"),
                                            ("500", "500"), ("12.5", "12.5"), ("casa-1", "casa-1")])
def test_canonical_house_id(spark, text, canonical):
    assert spark.createDataFrame([(text,)], "t string").select(canonical_house_id(F.col("t"))).first()[0] == canonical


def test_replay_messages_decode_back(spark):
    h = spark.read.parquet(os.path.join(data_root(), "odd", "meter_history.parquet"))
    replay = history.history_replay(h)
    cols = ["id_casa", "consumo_kwh", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh", "event_ts"]
    back = validate_messages(replay.select(F.col("value").cast("string").alias("text")), "text")
    assert back.where(F.col("reason").isNotNull()).count() == 0
    assert replay.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert back.select(*cols).exceptAll(replay.select(*cols)).count() == 0
    positions = replay.groupBy("id_casa").agg(F.count("*").alias("n"), F.max("seq").alias("m"), F.countDistinct("seq").alias("d"))
    assert positions.where("n != m or n != d").count() == 0


def test_chronological_positions(spark):
    h = spark.read.parquet(os.path.join(data_root(), "odd", "meter_history.parquet"))
    out = history.chronological_sort(h).orderBy("position").select("position", "event_ts").collect()
    assert [r.position for r in out] == list(range(1, h.count() + 1))
    times = [r.event_ts for r in out]
    firstnull = next((i for i, t in enumerate(times) if t is None), len(times))
    assert all(t is None for t in times[firstnull:])
    assert times[:firstnull] == sorted(times[:firstnull])


def test_csv_header_with_byte_order_mark_and_empty_file(spark, scratch_dir):
    _write(scratch_dir, "bom.csv", "﻿" + CSV_A)
    assert read_history_csv(spark, scratch_dir).count() == 6
    _write(scratch_dir, "empty.csv", "")
    with pytest.raises(HistoryFormatError):
        read_history_csv(spark, scratch_dir)
