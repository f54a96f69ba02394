"""Battery simulation over split series, against one plain run per house."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.conftest import data_root
from vatio.operators.batteries import battery_sizing
from vatio.plans import store_jobs


def plain_run(nets, capacity):
    charge = imported = exported = 0.0
    for net in nets:
        if net > 0:
            exported += max(0.0, charge + net - capacity)
            charge = min(capacity, charge + net)
        else:
            imported += max(0.0, -net - charge)
            charge = max(0.0, charge + net)
    return imported, exported, sum(-n for n in nets if n < 0) - imported, charge


def check(got, houses, capacities):
    want = {(h, c): plain_run([p - k for _, k, p in sorted(v)], c) for h, v in houses.items() if sum(x[2] for x in v) > 0 for c in capacities}
    assert {(r.house, r.capacity_kwh) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        assert list(r[2:]) == pytest.approx(want[r.house, r.capacity_kwh], abs=2e-6)


def test_split_series_equal_one_run(spark):
    draw, houses = random.Random(5), defaultdict(list)
    for i in range(3_000):
        house = draw.choice(["500", "500", "500", "7", "8", "dark"])
        sun = 0.0 if house == "dark" else draw.choice([0.0, 0.0, 0.4, 1.5, -0.1])
        houses[house].append((datetime(2025, 1, 1) + timedelta(minutes=i), draw.choice([0.1, 0.5, 1.2, -0.2]), sun))
    rows = [(h, *r) for h, v in houses.items() for r in v] + [("7", datetime(2024, 1, 1), None, 9.0), ("7", datetime(2024, 1, 2), 1.0, float("nan"))]
    readings = spark.createDataFrame(rows, "house string, event_ts timestamp, consumo_kwh double, produccion_solar_kwh double")
    # Small partitions and batches, so that series are cut in many places.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        check(battery_sizing(readings, (0.3, 1.0, 5.0)).collect(), houses, (0.3, 1.0, 5.0))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recorded_readings(spark, scale):
    tables, houses = f"{data_root()}/{scale}", defaultdict(list)
    for r in store_jobs.reading_consolidation(spark, tables).collect():
        if r.consumo_kwh is not None and r.produccion_solar_kwh is not None and abs(r.consumo_kwh + r.produccion_solar_kwh) < float("inf"):
            houses[r.house].append((r.event_ts, r.consumo_kwh, r.produccion_solar_kwh))
    check(store_jobs.battery_sizing(spark, tables).collect(), houses, (1.0, 2.0, 5.0))
