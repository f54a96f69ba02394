"""Retries, second calls, several batches and large days."""

import os

from pyspark.sql import functions as F

from vatio.operators import reads
from vatio.plans import store_jobs
from vatio.schema import READINGS_TABLE_SCHEMA
from vatio.sinks.compaction import compact_loads
from vatio.sources.tables import read_table
from vatio.sources.topic import TopicSource
from vatio.streaming import stateful
from vatio.streaming.ingest import readings_table


def compact(spark, target, scratch_dir, **options):
    return compact_loads(spark, target, READINGS_TABLE_SCHEMA, staging_root=f"{scratch_dir}/staging", **options)


def test_retry_after_compaction_adds_nothing(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/readings"
    first = store_jobs.history_backfill(spark, sf001, token="one", target=target)
    before = sorted(r["id"] for r in first.select("id").collect())
    assert compact(spark, target, scratch_dir)
    again = store_jobs.history_backfill(spark, sf001, token="one", target=target)
    assert sorted(r["id"] for r in again.select("id").collect()) == before
    assert readings_table(spark, target).read().count() == len(before)


def test_compaction_leaves_days_of_unfinished_loads(spark, scratch_dir):
    table = readings_table(spark, f"{scratch_dir}/readings").create()
    rows = spark.range(10).selectExpr(
        "id", "'h' id_casa", "1D consumo_kwh", "1D temperatura", "1D irradiacion_solar", "true placas",
        "1D produccion_solar_kwh", "timestamp'2025-02-03 00:00:00' ts", "timestamp'2025-02-03 00:00:00' event_ts",
    )
    load = table.begin_load("cut-short", 10)
    table._finish = lambda load_id: None  # as if the writer died before the load was complete
    table.write_load(rows, load)
    assert compact(spark, table.path, scratch_dir) == []
    retry = readings_table(spark, table.path)
    retry.write_load(rows, retry.begin_load("cut-short", 10))
    assert len(compact(spark, table.path, scratch_dir)) == 1
    assert retry.read().count() == 10


def test_inserts_of_two_tokens_are_both_stored(spark, sf001, scratch_dir):
    requests = read_table(spark, sf001, "insert_requests")
    target = f"{scratch_dir}/readings"
    stored = 0
    for token, half in (("a", 0), ("b", 1)):
        calls = requests.where(F.col("request_id") % 2 == half)
        stored += store_jobs.insert_requests(spark, calls, token, target=target).where("status = 201").count()
    table = readings_table(spark, target).read()
    assert table.count() == table.select("id").distinct().count() == stored > 0


def test_create_twice_adds_no_files(spark, scratch_dir):
    def files():
        return sorted(os.path.join(d, f) for d, _, names in os.walk(scratch_dir) for f in names)

    readings_table(spark, f"{scratch_dir}/t").create()
    before = files()
    readings_table(spark, f"{scratch_dir}/t").create()
    assert files() == before


def test_large_day_ends_in_the_asked_number_of_files(spark, sf01, scratch_dir):
    target = f"{scratch_dir}/readings"
    store_jobs.readings_migration(spark, sf01, target=target)
    rows = readings_table(spark, target).read().count()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        compact(spark, target, scratch_dir, target_files=1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for folder in os.listdir(target):
        if folder.startswith("day="):
            (load,) = os.listdir(f"{target}/{folder}")
            assert len([f for f in os.listdir(f"{target}/{folder}/{load}") if f.startswith("part-")]) == 1
    assert readings_table(spark, target).read().count() == rows


def staged_topic(spark, tables, folder, files):
    read_table(spark, tables, "topic_messages").repartitionByRange(files, "timestamp").write.parquet(folder)
    return TopicSource(path=folder, max_files_per_batch=1)


def test_dedup_keeps_every_key_in_any_number_of_batches(spark, sf001, odd, scratch_dir):
    for name, tables in (("sf", sf001), ("odd", odd)):
        keys = []
        for files in (1, 4):
            run = f"{scratch_dir}/{name}-{files}"
            source = staged_topic(spark, tables, f"{run}/topic", files)
            for _ in range(2):  # a restart finds nothing new
                stateful.start_dedup(spark, source, f"{run}/out", f"{run}/ckpt").awaitTermination()
            rows = stateful.read_dedup(spark, f"{run}/out").select("id_casa", "event_ts").collect()
            assert len(rows) == len(set(rows))
            keys.append(set(rows))
        assert keys[0] == keys[1] != set()


def test_totals_after_roll_up_and_from_a_second_checkpoint(spark, sf001, scratch_dir):
    source = staged_topic(spark, sf001, f"{scratch_dir}/topic", 2)
    records = read_table(spark, sf001, "topic_messages").count()
    out = f"{scratch_dir}/totals"
    for run, checkpoint in enumerate(("z", "a", "m", "b"), 1):
        stateful.start_reject_counts(spark, source, out, f"{scratch_dir}/{checkpoint}", rollup_every=2).awaitTermination()
        assert stateful.read_reject_counts(spark, out).agg(F.sum("records")).first()[0] == run * records


def test_totals_can_be_read_before_the_first_batch(spark, sf001, scratch_dir):
    read_table(spark, sf001, "topic_messages").limit(0).write.parquet(f"{scratch_dir}/topic")
    source = TopicSource(path=f"{scratch_dir}/topic")
    stateful.start_arrival_rate(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    assert stateful.read_arrival_rate(spark, f"{scratch_dir}/out").count() == 0


def test_range_read_prunes_days(spark, sf001, scratch_dir):
    store_jobs.readings_migration(spark, sf001, target=f"{scratch_dir}/readings")
    calls = read_table(spark, sf001, "range_requests").where(
        "try_to_timestamp(start_date, 'yyyy-MM-dd') is not null and try_to_timestamp(end_date, 'yyyy-MM-dd') is not null"
    )
    answers = reads.range_read(calls, readings_table(spark, f"{scratch_dir}/readings").read())
    plan = answers._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    plain = reads.range_read(calls, read_table(spark, sf001, "consumos"))
    assert answers.count() == plain.count() > 0
    assert answers.exceptAll(plain).isEmpty()
