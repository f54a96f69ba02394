"""Jobs over meter history rows (``meter_history``: CSV text as read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import curves, history
from vatio.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_history")


def history_to_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows as reading messages (text), rows without a house dropped."""
    return history.history_to_readings(_history(spark, tables_dir))


def house_filter(spark: SparkSession, tables_dir: str, house: str = "500") -> DataFrame:
    """History rows of one house (exact text match)."""
    return history.house_filter(_history(spark, tables_dir), house)


def panel_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct panel text, its parsed flag and its row count."""
    return history.panel_flag_values(_history(spark, tables_dir))


def distinct_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct house ids in ascending (numeric first) order."""
    return history.distinct_houses(_history(spark, tables_dir))


def house_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each house's rows numbered by measurement time."""
    return history.house_series(_history(spark, tables_dir))


def chronological_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows numbered by measurement time, missing times last."""
    return history.chronological_sort(_history(spark, tables_dir))


def quarter_hour_load(spark: SparkSession, tables_dir: str, max_gap_hours: float = 2) -> DataFrame:
    """Quarter-hour load curve of each house, short gaps estimated and marked."""
    return curves.quarter_hour_load(_history(spark, tables_dir), max_gap_hours)
