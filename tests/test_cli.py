"""The command line runs a report and a backfill on the session it finds."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from vatio import cli


def test_report_and_backfill(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    cli.main(["report", "daily_house_energy", "--tables", tables, "--out", f"{scratch_dir}/daily"])
    assert spark.read.parquet(f"{scratch_dir}/daily").count() == cli.REPORTS["daily_house_energy"](spark, tables).count()
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/a.csv", "w") as fh:
        fh.write("casa_id,fecha,consumo_kwh,temperatura,irradiacion_solar,Tiene_Placas,Produccion_Solar_kWh\n")
        fh.write("7,2025-02-03 10:00:00,0.5,10,0,no,0\n8,2025-02-03 10:15:00,0.6,11,0,yes,0.1\n")
    for _ in range(2):
        cli.main(["backfill", "--history", f"{scratch_dir}/csv", "--readings", f"{scratch_dir}/r", "--token", "t1"])
    stored = spark.read.parquet(f"{scratch_dir}/r")
    assert stored.count() == 2 and stored.where(F.col("event_ts").isNull()).count() == 0
    cli.main(["compact", "--readings", f"{scratch_dir}/r"])
    assert spark.read.parquet(f"{scratch_dir}/r").count() == 2


def test_ingest_command(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    args = ["ingest", "--kind", "dual", "--topic-path", f"{tables}/topic_messages.parque[t]",
            "--readings", f"{scratch_dir}/r", "--rejects", f"{scratch_dir}/j", "--archive", f"{scratch_dir}/a",
            "--checkpoint", f"{scratch_dir}/ckpt"]
    cli.main(args)
    cli.main(args)  # a second run on the same checkpoint finds nothing new
    n = spark.read.parquet(f"{tables}/topic_messages.parquet").count()
    assert spark.read.parquet(f"{scratch_dir}/r").count() + spark.read.parquet(f"{scratch_dir}/j").count() == n
    assert spark.read.parquet(f"{scratch_dir}/a").count() <= n
