"""What home batteries of several sizes would save.

A battery's charge depends on everything before it, yet a house's readings need not
go through one task.  Over any stretch of readings, only two runs are needed: one
that starts empty and one that starts full.  A start with ``x`` in the battery

* imports ``x`` less than the empty start, but no less than the full one does;
* ends as the empty start does, plus what of ``x`` is left after its imports, but
  with no more than the full start ends with.

So each task summarises its stretches, and a house's few summaries are put together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (1.0, 2.0, 5.0)
STRETCH_SCHEMA = (
    "house string, began timestamp, capacity_kwh double, produced double, net double, short double, "
    "empty_import double, empty_end double, full_import double, full_end double"
)


def run_battery(nets: list[float], capacity: float, charge: float) -> tuple[float, float]:
    """Energy imported over ``nets`` (production less consumption) and the charge left."""
    imported = 0.0
    for net in nets:
        charge += net
        if charge < 0:
            imported -= charge
            charge = 0.0
        elif charge > capacity:
            charge = capacity
    return imported, charge


def _stretches(batches: Iterator[pd.DataFrame], capacities: Sequence[float]) -> Iterator[pd.DataFrame]:
    """One row for each capacity and run of one house's readings in a batch."""
    for batch in batches:
        house = batch["house"].to_numpy()
        starts = np.flatnonzero(np.append(True, house[1:] != house[:-1])) if len(batch) else []
        found = []
        for begin, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            rows = batch.iloc[begin:end]
            nets = (rows["produccion_solar_kwh"] - rows["consumo_kwh"]).tolist()
            known = (house[begin], rows["event_ts"].iloc[0])
            sums = (rows["produccion_solar_kwh"].sum(), sum(nets), -sum(min(n, 0.0) for n in nets))
            found += [(*known, c, *sums, *run_battery(nets, c, 0.0), *run_battery(nets, c, c)) for c in capacities]
        yield pd.DataFrame(found, columns=[c.split()[0] for c in STRETCH_SCHEMA.split(", ")])


def battery_sizing(readings: DataFrame, capacities: Sequence[float] = CAPACITIES) -> DataFrame:
    """Simulate a battery of each capacity for every house that produces energy.

    ``readings`` has one row per ``house`` and ``event_ts``.  Surplus charges the
    battery, which starts empty and loses nothing; what doesn't fit is exported.  It
    covers shortfalls as far as it can; the rest is imported.  Readings without finite
    consumption and production are left out.
    """
    amounts = ("consumo_kwh", "produccion_solar_kwh")
    for c in amounts:
        readings = readings.where(F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    laid = readings.select("house", "event_ts", *amounts).repartitionByRange("house", "event_ts").sortWithinPartitions("house", "event_ts")
    stretches = laid.mapInPandas(lambda batches: _stretches(batches, capacities), STRETCH_SCHEMA)

    def go_on(state: Column, s: Column) -> Column:
        charge = state["charge"]
        imported = s["empty_import"] - F.least(charge, s["empty_import"] - s["full_import"])
        left = F.least(F.greatest(charge - s["empty_import"], F.lit(0.0)), s["full_end"] - s["empty_end"])
        return F.struct((state["imported"] + imported).alias("imported"), (s["empty_end"] + left).alias("charge"))

    in_order = F.array_sort(F.collect_list(F.struct("began", "empty_import", "empty_end", "full_import", "full_end")))
    houses = stretches.groupBy("house", "capacity_kwh").agg(
        in_order.alias("stretches"), *[F.sum(c).alias(c) for c in ("produced", "net", "short")]
    ).where("produced > 0")
    start = F.struct(F.lit(0.0).alias("imported"), F.lit(0.0).alias("charge"))
    run = houses.withColumn("end", F.aggregate("stretches", start, go_on))
    imported, charge = F.col("end.imported"), F.col("end.charge")
    totals = {"import_kwh": imported, "export_kwh": F.col("net") + imported - charge, "saved_kwh": F.col("short") - imported, "charge_kwh": charge}
    # Adding 0 turns a rounded -0.0 into 0.0.
    return run.select("house", "capacity_kwh", *[(F.round(v, 6) + 0.0).alias(name) for name, v in totals.items()])
