"""Each report that SQL can state is compared, row for row, with its
SQL statement of its result, run by DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from vatio.operators import delivery, energy, history, models, quality, reads
from vatio.plans import history_jobs, readings_reports, store_jobs, topic_reports

CASES = [
    (readings_reports.daily_house_energy, energy.DAILY_HOUSE_ENERGY_SQL),
    (readings_reports.hourly_grid_load, energy.HOURLY_GRID_LOAD_SQL),
    (readings_reports.house_hourly_profile, energy.HOUSE_HOURLY_PROFILE_SQL),
    (readings_reports.house_self_sufficiency, energy.HOUSE_SELF_SUFFICIENCY_SQL),
    (readings_reports.solar_export_hours, energy.SOLAR_EXPORT_HOURS_SQL),
    (readings_reports.top_consumers_daily, energy.TOP_CONSUMERS_DAILY_SQL),
    (readings_reports.peak_net_load_hour, energy.PEAK_NET_LOAD_HOUR_SQL),
    (readings_reports.temperature_band_load, energy.TEMPERATURE_BAND_LOAD_SQL),
    (readings_reports.latest_reading_per_house, energy.LATEST_READING_PER_HOUSE_SQL),
    (readings_reports.suspect_measurements, quality.SUSPECT_MEASUREMENTS_SQL),
    (readings_reports.panel_flag_conflicts, quality.PANEL_FLAG_CONFLICTS_SQL),
    (readings_reports.house_activity_summary, quality.HOUSE_ACTIVITY_SUMMARY_SQL),
    (readings_reports.reading_gaps, quality.READING_GAPS_SQL),
    (readings_reports.house_id_variants, quality.HOUSE_ID_VARIANTS_SQL),
    (readings_reports.replayed_readings, quality.REPLAYED_READINGS_SQL),
    (readings_reports.temperature_sensitivity, models.TEMPERATURE_SENSITIVITY_SQL),
    (readings_reports.solar_yield_per_house, models.SOLAR_YIELD_PER_HOUSE_SQL),
    (history_jobs.history_to_readings, history.HISTORY_TO_READINGS_SQL),
    (history_jobs.house_filter, history.HOUSE_FILTER_SQL),
    (history_jobs.panel_flag, history.PANEL_FLAG_SQL),
    (history_jobs.distinct_houses, history.DISTINCT_HOUSES_SQL),
    (store_jobs.readings_scan, reads.READINGS_SCAN_SQL),
    (store_jobs.sql_views, reads.READINGS_SCAN_SQL),
    (store_jobs.time_range_filter, reads.TIME_RANGE_FILTER_SQL),
    (store_jobs.raw_archive_scan, reads.RAW_ARCHIVE_SCAN_SQL),
    (topic_reports.partition_offset_gaps, delivery.PARTITION_OFFSET_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    import os

    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), scale)
    # Least-squares fits are computed by different formulas on each side.
    rel = 1e-6 if job.__name__ == "temperature_sensitivity" else 1e-9
    assert_same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql), rel)
