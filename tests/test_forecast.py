"""The consumption forecast beats the per-house mean on held-out weeks."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vatio.operators import forecast


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_beats_house_mean_on_last_week(spark, scale, scratch_dir):
    readings = spark.read.parquet(os.path.join(data_root(), scale, "consumos.parquet"))
    cut = F.lit("2025-02-24 00:00:00").cast("timestamp")
    train, test = readings.where(F.col("ts") < cut), readings.where(F.col("ts") >= cut)
    model = forecast.fit(train)
    model.save(scratch_dir)
    pred = forecast.ConsumptionModel.load(spark, scratch_dir).predict(test)
    assert pred.count() == test.count() and pred.where(F.col("predicted_kwh").isNull()).count() == 0
    ok = F.col("consumo_kwh").isNotNull() & ~F.isnan("consumo_kwh")
    clean_train = train.where(ok)
    overall = clean_train.agg(F.avg("consumo_kwh")).first()[0]
    means = clean_train.groupBy("id_casa").agg(F.avg("consumo_kwh").alias("m"))
    scored = test.where(ok).join(pred, "id").join(means, "id_casa", "left")
    errors = scored.agg(
        F.avg(F.abs(F.col("consumo_kwh") - F.col("predicted_kwh"))).alias("model"),
        F.avg(F.abs(F.col("consumo_kwh") - F.coalesce("m", F.lit(overall)))).alias("baseline"),
    ).first()
    assert errors["model"] <= 0.9 * errors["baseline"]
