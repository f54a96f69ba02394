"""Retry-safe tables, range reads and the streaming jobs."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vatio.operators import reads
from vatio.plans import store_jobs
from vatio.sources.topic import TopicSource
from vatio.streaming import ingest, stateful


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, "H1", 0.5, 18.0, 300.0, True, 0.25, ts, None) for i, ts in rows],
        "id long, id_casa string, consumo_kwh double, temperatura double, irradiacion_solar double, "
        "placas boolean, produccion_solar_kwh double, ts timestamp, event_ts timestamp",
    )


def test_retried_load_replaces_itself(spark, scratch_dir):
    table = ingest.readings_table(spark, scratch_dir).create()
    batch = _readings(spark, [(1, datetime(2024, 1, 8)), (2, datetime(2024, 1, 9))])
    for _ in range(2):
        table.write_load(batch, table.begin_load("t1", 0, clock=F.lit(None)))
    assert table.read().count() == 2
    table.write_load(batch, table.begin_load("t2", 0, clock=F.lit(None)))
    assert table.read().count() == 4
    table.create()
    assert table.read().count() == 4


RANGE_ROWS = [(1, datetime(2024, 1, 7, 23, 59, 59, 999999)), (2, datetime(2024, 1, 8)),
              (3, datetime(2024, 1, 15)), (4, datetime(2024, 1, 15, 0, 0, 0, 1))]


@pytest.mark.parametrize(
    "start,end,ids",
    [("2024-01-08", "2024-01-15", [2, 3]), ("2024-01-08", "2024-01-08", [2]), ("2024-01-15", "2024-01-08", []),
     ("2024-01-08T00:30:00+01:00", "2024-01-15", [1, 2, 3]), ("2024-01-08", "", [1, 2, 3, 4]),
     (None, "anything", [1, 2, 3, 4])],
)
def test_time_range_bounds(spark, start, end, ids):
    df = _readings(spark, RANGE_ROWS).withColumn("day", F.to_date("ts"))
    assert sorted(r.id for r in reads.time_range_filter(df, start, end).collect()) == ids


def test_unparseable_bound_is_an_error(spark):
    with pytest.raises(ValueError):
        reads.time_range_filter(_readings(spark, RANGE_ROWS), "soon", "2024-01-15")


def test_range_read_against_brute_force(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = sorted((r.request_id, r.id) for r in store_jobs.range_read(spark, d).collect())
    from vatio.functions.times import parse_bound_value

    readings = [(r.id, r.ts) for r in spark.read.parquet(f"{d}/consumos.parquet").select(
        "id", F.unix_micros("ts").alias("ts")).collect()]
    want = []
    for req in spark.read.parquet(f"{d}/range_requests.parquet").collect():
        if not req.start_date or not req.end_date:
            want += [(req.request_id, i) for i, _ in readings]
            continue
        try:
            lo, hi = parse_bound_value(req.start_date), parse_bound_value(req.end_date)
        except ValueError:
            continue
        lo_us = int(lo.timestamp()) * 1_000_000 + lo.microsecond
        hi_us = int(hi.timestamp()) * 1_000_000 + hi.microsecond
        want += [(req.request_id, i) for i, t in readings if lo_us <= t <= hi_us]
    assert got == sorted(want)


def _stage_topic(spark, folder, files=2, scale="sf0.001"):
    topic = spark.read.parquet(os.path.join(data_root(), scale, "topic_messages.parquet"))
    topic.repartitionByRange(files, "offset").write.parquet(folder)
    return topic


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    topic = _stage_topic(spark, f"{scratch_dir}/topic")
    source = TopicSource(path=f"{scratch_dir}/topic", max_files_per_batch=1)
    args = (spark, source, f"{scratch_dir}/r", f"{scratch_dir}/j", f"{scratch_dir}/ckpt")
    calls = []

    def crash(load_id):
        calls.append(load_id)
        if len(calls) == 2:
            raise RuntimeError("crash injected by the test")

    with pytest.raises(Exception):
        ingest.run_typed_ingest(*args, after_write=crash).awaitTermination()
    ingest.run_typed_ingest(*args).awaitTermination()
    ingest.run_typed_ingest(*args).awaitTermination()
    stored = ingest.readings_table(spark, f"{scratch_dir}/r").read()
    rejects = ingest.rejects_table(spark, f"{scratch_dir}/j").read()
    n = topic.count()
    assert stored.count() + rejects.count() == n
    assert stored.select("id").distinct().count() == stored.count()
    assert rejects.select("partition", "offset").distinct().count() == rejects.count()
    assert stored.select("ts").distinct().count() == 2


def test_stored_batch_is_not_read_again(spark, scratch_dir):
    topic = spark.read.parquet(os.path.join(data_root(), "sf0.001", "topic_messages.parquet"))
    targets = ingest.IngestTargets(
        readings=ingest.readings_table(spark, f"{scratch_dir}/r"), rejects=ingest.rejects_table(spark, f"{scratch_dir}/j")
    ).create()
    ingest.ingest_batch(spark, topic, targets, "batch")
    stored, calls = targets.readings.read().count(), []
    unreadable = topic.withColumn("value", F.raise_error(F.lit("read again")).cast("binary"))
    ingest.ingest_batch(spark, unreadable, targets, "batch", after_write=calls.append)
    assert calls == ["batch"] and targets.readings.read().count() == stored > 0


def test_rolled_up_totals_equal_unrolled(spark, scratch_dir):
    _stage_topic(spark, f"{scratch_dir}/topic", files=5)
    source = TopicSource(path=f"{scratch_dir}/topic", max_files_per_batch=1)
    stateful.start_daily_energy(spark, source, f"{scratch_dir}/a", f"{scratch_dir}/ca", rollup_every=2).awaitTermination()
    stateful.start_daily_energy(spark, source, f"{scratch_dir}/b", f"{scratch_dir}/cb", rollup_every=1000).awaitTermination()
    stateful.start_latest_per_house(spark, source, f"{scratch_dir}/la", f"{scratch_dir}/cla", rollup_every=2).awaitTermination()
    stateful.start_latest_per_house(spark, source, f"{scratch_dir}/lb", f"{scratch_dir}/clb", rollup_every=1000).awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/a/rollups_done").count() == 2
    a, b = stateful.read_daily_energy(spark, f"{scratch_dir}/a"), stateful.read_daily_energy(spark, f"{scratch_dir}/b")
    key = ["id_casa", "day", "readings"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0 and a.count() == b.count()
    la, lb = (stateful.read_latest_per_house(spark, f"{scratch_dir}/{x}") for x in ("la", "lb"))
    assert la.exceptAll(lb).count() == 0 and la.count() == lb.count()


def test_sql_views_bind_parameters(spark):
    d = os.path.join(data_root(), "sf0.001")
    bound = store_jobs.sql_views(spark, d, "SELECT id FROM consumos WHERE id_casa = :house", {"house": "500"})
    direct = spark.read.parquet(f"{d}/consumos.parquet").where(F.col("id_casa") == "500").select("id")
    assert sorted(bound.collect()) == sorted(direct.collect())
    archive = store_jobs.sql_views(spark, d, "SELECT count(*) AS n FROM kafka_messages").first()["n"]
    assert archive == spark.read.parquet(f"{d}/message_archive.parquet").count()


def test_surrogate_ids_repeat_on_rerun(spark):
    d = os.path.join(data_root(), "sf0.001")
    a = sorted(store_jobs.surrogate_id(spark, d, last_id=7).collect())
    b = sorted(store_jobs.surrogate_id(spark, d, last_id=7).collect())
    assert a == b


def test_compaction_merges_loads_of_chosen_days_only(spark, scratch_dir):
    import glob

    from vatio.schema import READINGS_TABLE_SCHEMA
    from vatio.sinks.compaction import compact_loads

    rows = _readings(spark, [(i, datetime(2024, 1, 8 + i % 3, i % 24)) for i in range(60)])
    table = ingest.readings_table(spark, f"{scratch_dir}/t").create()
    for k in range(3):
        table.write_load(rows.where(F.col("id") % 3 == k).repartition(4), table.begin_load(f"l{k}", 0, clock=F.lit(None)))
    before = sorted(table.read().drop("load_id").collect())
    day = datetime(2024, 1, 9).date()
    compact_loads(spark, table.path, READINGS_TABLE_SCHEMA, f"{scratch_dir}/stage", target_files=1, days=[day])
    assert sorted(table.read().drop("load_id").collect()) == before
    files = lambda d: [f for f in glob.glob(f"{scratch_dir}/t/day={d}/*/*.parquet")]
    assert len(files("2024-01-09")) == 1
    assert len(files("2024-01-08")) > 1 and len(files("2024-01-10")) > 1


def test_loads_log_rolls_up(spark, scratch_dir, monkeypatch):
    from vatio.sinks import store

    monkeypatch.setattr(store, "LOG_EPOCH", 3)
    table = ingest.readings_table(spark, f"{scratch_dir}/t").create()
    loads = [table.begin_load(f"l{i}", 10, clock=F.lit(datetime(2024, 1, 8))) for i in range(10)]
    assert [x.first_id for x in loads] == [1 + 10 * i for i in range(10)]
    assert table._epoch() == 3
    assert table.loads().count() == 10
    # a retry of an early load, now only in a snapshot, gets its first attempt back
    again = table.begin_load("l1", 99)
    assert (again.first_id, again.reserved, again.ts_micros) == (loads[1].first_id, 10, loads[1].ts_micros)
    assert table.begin_load("l10", 1).first_id == 101


def test_dual_sink_restart_repeats_neither_table(spark, scratch_dir):
    topic = _stage_topic(spark, f"{scratch_dir}/topic")
    source = TopicSource(path=f"{scratch_dir}/topic", max_files_per_batch=1)
    args = (spark, source, f"{scratch_dir}/r", f"{scratch_dir}/j", f"{scratch_dir}/a", f"{scratch_dir}/ckpt")
    calls = []

    def crash(load_id):
        calls.append(load_id)
        if len(calls) == 2:
            raise RuntimeError("crash injected by the test")

    with pytest.raises(Exception):
        ingest.run_dual_ingest(*args, after_write=crash).awaitTermination()
    ingest.run_dual_ingest(*args).awaitTermination()
    stored = ingest.readings_table(spark, f"{scratch_dir}/r").read()
    rejects = ingest.rejects_table(spark, f"{scratch_dir}/j").read()
    archive = ingest.archive_table(spark, f"{scratch_dir}/a").read()
    assert stored.count() + rejects.count() == topic.count()
    from vatio.operators.validation import records_text
    from vatio.functions import json as J

    keep = records_text(topic).where(F.col("value").isNull() | J.parse(F.col("text")).isNotNull()).count()
    assert archive.count() == keep
    assert archive.select("id").distinct().count() == keep
    assert stored.select("id").distinct().count() == stored.count()


def test_replayed_batch_does_not_double_totals(spark, scratch_dir):
    topic = _stage_topic(spark, f"{scratch_dir}/topic", files=3)
    source = TopicSource(path=f"{scratch_dir}/topic", max_files_per_batch=1)
    calls = []

    def crash(load_id):
        calls.append(load_id)
        if len(calls) == 2:  # after batch 1 wrote its partial and its roll-up, before the commit
            raise RuntimeError("crash injected by the test")

    path, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    with pytest.raises(Exception):
        stateful.start_reject_counts(spark, source, path, ckpt, rollup_every=2, after_write=crash).awaitTermination()
    stateful.start_reject_counts(spark, source, path, ckpt, rollup_every=2).awaitTermination()
    total = sum(r.records for r in stateful.read_reject_counts(spark, path).collect())
    assert total == topic.count()


def test_range_read_wide_and_reversed_calls(spark):
    readings = _readings(spark, RANGE_ROWS)
    calls = spark.createDataFrame(
        [(1, "0001-01-01", "9999-12-31"), (2, "2024-01-15", "2024-01-08"), (3, None, "x"), (4, "2024-01-08", "soon")],
        "request_id long, start_date string, end_date string",
    )
    got = sorted((r.request_id, r.id) for r in reads.range_read(calls, readings).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (1, 4), (3, 1), (3, 2), (3, 3), (3, 4)]


def test_kafka_options():
    src = TopicSource(topic="meter-readings", brokers="b1:9092,b2:9092", max_records_per_batch=1000, min_partitions=64)
    opts = src._kafka_options()
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "meter-readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert "maxOffsetsPerTrigger" not in TopicSource()._kafka_options()
    assert TopicSource().brokers == "localhost:9092"
