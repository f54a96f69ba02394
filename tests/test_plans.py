"""Physical plans: day pruning on range reads, column pruning on scans, and
no Python in any job's plan."""

import io
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vatio.operators import reads
from vatio.plans import history_jobs, readings_reports, store_jobs, topic_reports
from vatio.streaming import ingest


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_range_read_prunes_day_folders(spark, scratch_dir):
    table = ingest.readings_table(spark, f"{scratch_dir}/t").create()
    rows = spark.read.parquet(os.path.join(data_root(), "sf0.001", "consumos.parquet")).withColumn(
        "event_ts", F.lit(None).cast("timestamp"))
    table.write_load(rows, table.begin_load("l", 0, clock=F.lit(None)))
    plan = plan_of(reads.time_range_filter(table.read(), "2025-02-10", "2025-02-17"))
    assert "PartitionFilters: [isnotnull(day" in plan and "2025-02-10" in plan
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_topic_reports_read_only_needed_columns(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_of(topic_reports.clock_skew_records(spark, d))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "key" not in schema and "topic" not in schema and "value" in schema


JOBS = [
    topic_reports.message_validation, topic_reports.dedup_readings, topic_reports.undelivered_history,
    readings_reports.daily_house_energy, readings_reports.temperature_gap_fill, readings_reports.reading_gaps,
    readings_reports.top_consumers_daily, history_jobs.house_series, store_jobs.range_read,
    store_jobs.direct_insert, store_jobs.archive_to_readings,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("job", [topic_reports.message_validation, store_jobs.archive_to_readings], ids=lambda j: j.__name__)
def test_the_jvm_compiles_the_validation(spark, job):
    # The JVM never compiles a method of more than 8000 bytes; it stays interpreted.
    stages = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and 0 < max(sizes) <= 8000
