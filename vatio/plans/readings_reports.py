"""Jobs over the stored readings (``consumos``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import curves, energy, households, models, quality
from vatio.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumos")


def daily_house_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy used, produced and net per house and arrival day."""
    return energy.daily_house_energy(_readings(spark, tables_dir))


def hourly_grid_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-wide readings, houses, energy and weather per arrival hour."""
    return energy.hourly_grid_load(_readings(spark, tables_dir))


def house_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption of each house per hour of day."""
    return energy.house_hourly_profile(_readings(spark, tables_dir))


def house_self_sufficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each solar house's consumption covered by its production."""
    return energy.house_self_sufficiency(_readings(spark, tables_dir))


def solar_export_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House-hours that produced more than they used."""
    return energy.solar_export_hours(_readings(spark, tables_dir))


def top_consumers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest consumers of each arrival day."""
    return energy.top_consumers_daily(_readings(spark, tables_dir))


def peak_net_load_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival hour of largest grid-wide net load of each day."""
    return energy.peak_net_load_hour(_readings(spark, tables_dir))


def temperature_band_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption per five-degree temperature band."""
    return energy.temperature_band_load(_readings(spark, tables_dir))


def latest_reading_per_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each house's most recently arrived reading."""
    return energy.latest_reading_per_house(_readings(spark, tables_dir))


def approx_consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile consumption per house."""
    return energy.approx_consumption_quantiles(_readings(spark, tables_dir))


def reading_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of the stored readings."""
    return energy.reading_sample(_readings(spark, tables_dir), seed)


def suspect_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings breaking simple physical expectations, one row per rule."""
    return quality.suspect_measurements(_readings(spark, tables_dir))


def panel_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Houses whose readings disagree on having solar panels."""
    return quality.panel_flag_conflicts(_readings(spark, tables_dir))


def house_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House ids stored in a non-canonical form."""
    return quality.house_id_variants(_readings(spark, tables_dir))


def house_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per house: counts, arrival span, days, gaps, panel states."""
    return quality.house_activity_summary(_readings(spark, tables_dir))


def replayed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose payload repeats an earlier reading."""
    return quality.replayed_readings(_readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600) -> DataFrame:
    """Silent periods longer than the threshold per house."""
    return quality.reading_gaps(_readings(spark, tables_dir), threshold_seconds)


def temperature_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of consumption on temperature per house."""
    return models.temperature_sensitivity(_readings(spark, tables_dir))


def solar_yield_per_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production per unit of irradiation per solar house."""
    return models.solar_yield_per_house(_readings(spark, tables_dir))


def temperature_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated temperatures for readings without one."""
    return models.temperature_gap_fill(_readings(spark, tables_dir))


def consumption_forecast(spark: SparkSession, tables_dir: str, split: str = "2025-02-24",
                         model_dir: str | None = None) -> DataFrame:
    """Fit the consumption profile on readings that arrived before ``split``
    (UTC), save it, and predict every reading from ``split`` on."""
    from pyspark.sql import functions as F

    from vatio.config import new_run_dir
    from vatio.operators import forecast

    readings = _readings(spark, tables_dir)
    cut = F.lit(split + " 00:00:00").cast("timestamp")
    model = forecast.fit(readings.where(F.col("ts") < cut))
    model.save(model_dir or new_run_dir(spark, "consumption_forecast"))
    return model.predict(readings.where(F.col("ts") >= cut))


def load_shape_groups(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Houses grouped by the shape of their daily consumption and production."""
    return curves.load_shape_groups(_readings(spark, tables_dir), k)


def weekly_house_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's week, against its last one and comparable houses."""
    return households.weekly_house_report(_readings(spark, tables_dir))


def consumption_shifts(spark: SparkSession, tables_dir: str, min_readings: int = 10) -> DataFrame:
    """When each house's consumption level changed most."""
    return households.consumption_shifts(_readings(spark, tables_dir), min_readings)
