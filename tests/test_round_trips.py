"""Whole-table checks for the remaining queries: brute-force statements of
their rules and exact round trips through the writers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from vatio.plans import store_jobs, topic_reports

FIELDS = brute.FIELDS


def _dir(scale):
    return os.path.join(data_root(), scale)


def _records(spark, scale):
    rows = spark.read.parquet(f"{_dir(scale)}/topic_messages.parquet").collect()
    return {(r.partition, r.offset): r for r in rows}


def _text(r):
    return None if r.value is None else bytes(r.value).decode("utf-8", "replace")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_kinds_coercion_and_payload_text(spark, scale):
    recs = _records(spark, scale)
    kinds = {(r.partition, r.offset): (r.kind, r.n_keys) for r in topic_reports.json_decode(spark, _dir(scale)).collect()}
    texts = {(r.partition, r.offset): r.text for r in topic_reports.payload_to_text(spark, _dir(scale)).collect()}
    coerced = {(r.partition, r.offset): r for r in topic_reports.type_coercion(spark, _dir(scale)).collect()}
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    want_coerced = set()
    for k, r in recs.items():
        text = _text(r)
        assert texts[k] == text
        ok, v = brute.parse(text)
        assert kinds[k] == ((names[type(v)], len(v) if isinstance(v, dict) else None) if ok else (None, None))
        if ok and isinstance(v, dict) and v and all(f in v for f in FIELDS):
            want_coerced.add(k)
            bad = [f for f in FIELDS if not brute.type_field(f, v[f])[0]]
            assert coerced[k].bad_fields == bad
            for f in FIELDS:
                good, typed = brute.type_field(f, v[f])
                got = coerced[k][f]
                assert (got is None) if not good else (brute.same_double(got, typed) if isinstance(typed, float) else got == typed)
    assert set(coerced) == want_coerced


def test_topic_source_and_arrival_stamps(spark):
    d = _dir("odd")
    src = spark.read.parquet(f"{d}/topic_messages.parquet")
    got = store_jobs.topic_source(spark, d)
    assert got.exceptAll(src.select(*got.columns)).count() == 0 and got.count() == src.count()
    stamps = store_jobs.arrival_timestamp(spark, d).join(src.select("partition", "offset", "timestamp"), ["partition", "offset"])
    assert stamps.where((F.col("ts") != F.col("timestamp")) | (F.col("day") != F.to_date("timestamp"))).count() == 0
    assert got.count() == stamps.count()


def test_rejected_records(spark):
    recs = _records(spark, "odd")
    rejects = store_jobs.rejected_records(spark, _dir("odd")).collect()
    want = {}
    for k, r in recs.items():
        reason = brute.validate(_text(r))[0]
        if reason is not None:
            want[k] = (reason, _text(r))
    got = {(r.partition, r.offset): (r.reason, r.value) for r in rejects}
    assert got == want
    assert len({r.ts for r in rejects}) == 1 and all(r.day == r.ts.date() for r in rejects)


def test_writer_round_trips(spark):
    d = _dir("odd")
    consumos = spark.read.parquet(f"{d}/consumos.parquet")
    cols = consumos.columns
    for job in (store_jobs.readings_sink, store_jobs.readings_migration):
        out = job(spark, d)
        assert out.select(*cols).exceptAll(consumos).count() == 0 and out.count() == consumos.count()
        assert out.where(F.col("day") != F.to_date("ts")).count() == 0
    proj = store_jobs.response_projection(spark, d).select("id", "timestamp", "data.*")
    assert proj.exceptAll(consumos.select("id", F.col("ts").alias("timestamp"), *FIELDS)).count() == 0
    archive = spark.read.parquet(f"{d}/message_archive.parquet")
    out = store_jobs.raw_archive_sink(spark, d)
    assert out.count() == archive.count()
    pairs = out.select("id", F.col("data").alias("a")).join(archive.select("id", F.col("data").alias("b")), "id").collect()
    assert all((p.a is None and p.b is None) or json.loads(p.a) == json.loads(p.b) for p in pairs)


def test_days_and_hours_ignore_the_session_zone(spark):
    from vatio.operators import energy

    readings = spark.read.parquet(f"{_dir('sf0.001')}/consumos.parquet")
    utc = sorted(energy.hourly_grid_load(readings).collect()), sorted(energy.daily_house_energy(readings).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(energy.hourly_grid_load(readings).collect()), sorted(energy.daily_house_energy(readings).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_json_lines_are_utc_whatever_the_session(spark):
    from vatio.operators import reads

    readings = spark.read.parquet(f"{_dir('sf0.001')}/consumos.parquet").limit(5)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    lines = [json.loads(r.line) for r in reads.json_lines(readings).collect()]
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    want = {r.id: r.t for r in readings.select("id", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("t")).collect()}
    assert all(line["timestamp"] == want[line["id"]] for line in lines)
