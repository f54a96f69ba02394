"""Consumption forecast: predict a reading's consumption from its house and
time of day.

The model is each house's daily load profile, fitted on the training rows
only: for every (house, hour of day) the median consumption over that hour
and its two neighbours (a three-hour window smooths the profile where a
house has few readings), shrunk toward the house's overall median by
``n / (n + shrink)`` where ``n`` counts the pooled readings.  Houses without
training rows get the overall median.  Medians minimise the mean absolute
error, the measure a forecast of meter readings is compared on.

Medians come from ``percentile_approx``, a mergeable sketch with bounded
memory per group, so the aggregator house (a large share of all rows) is
combined map-side like any other; the fitted model is two small tables (one
row per house, one per house-hour) and a scalar, saved as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.times import utc_hour_of_day
from vatio.operators.energy import clean

# Sketch accuracy of the medians: rank error about 1/ACCURACY of a group.
ACCURACY = 10_000
# Weight, in readings, of the house median against the hour profile.
SHRINK = 3.0


def _rows(readings: DataFrame) -> DataFrame:
    return readings.select("id", "id_casa", clean("consumo_kwh").alias("label"), utc_hour_of_day(F.col("ts")).alias("hour"))


@dataclass
class ConsumptionModel:
    """Fitted profile: ``house`` (id_casa, house_median), ``profile``
    (id_casa, hour, hour_median, pooled) and the overall median."""

    house: DataFrame
    profile: DataFrame
    overall: float
    shrink: float = SHRINK

    def predict(self, readings: DataFrame) -> DataFrame:
        """One prediction per reading (never null)."""
        rows = _rows(readings).join(self.house, "id_casa", "left").join(self.profile, ["id_casa", "hour"], "left")
        house = F.coalesce(F.col("house_median"), F.lit(self.overall))
        n = F.coalesce(F.col("pooled"), F.lit(0)).cast("double")
        blended = F.when(
            F.col("hour_median").isNotNull(),
            (n * F.col("hour_median") + F.lit(self.shrink) * house) / (n + F.lit(self.shrink)),
        ).otherwise(house)
        return rows.select("id", blended.alias("predicted_kwh"))

    def save(self, path: str) -> None:
        self.house.write.mode("overwrite").parquet(f"{path}/house")
        self.profile.write.mode("overwrite").parquet(f"{path}/profile")
        spark = self.house.sparkSession
        spark.createDataFrame([(self.overall, self.shrink)], "overall double, shrink double").write.mode(
            "overwrite").parquet(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConsumptionModel":
        params = spark.read.parquet(f"{path}/params").first()
        return cls(spark.read.parquet(f"{path}/house"), spark.read.parquet(f"{path}/profile"),
                   params["overall"], params["shrink"])


def fit(train: DataFrame, shrink: float = SHRINK) -> ConsumptionModel:
    """Fit the profile on readings with a consumption (NaN counts as none)."""
    rows = _rows(train).where(F.col("label").isNotNull())
    overall = rows.agg(F.percentile_approx("label", 0.5, ACCURACY)).first()[0]
    keyed = rows.where(F.col("id_casa").isNotNull())
    house = keyed.groupBy("id_casa").agg(F.percentile_approx("label", 0.5, ACCURACY).alias("house_median"))
    # Each reading counts for its own hour and both neighbours (mod 24).
    pooled = keyed.select(
        "id_casa", "label",
        F.explode(F.array((F.col("hour") + 23) % 24, F.col("hour"), (F.col("hour") + 1) % 24)).alias("hour"),
    )
    profile = pooled.groupBy("id_casa", "hour").agg(
        F.percentile_approx("label", 0.5, ACCURACY).alias("hour_median"), F.count(F.lit(1)).alias("pooled")
    )
    return ConsumptionModel(house, profile, float(overall if overall is not None else 0.0), shrink)
