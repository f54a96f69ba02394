"""Load curves: quarter-hour series with short gaps estimated, and groups of houses
with the same shape of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.config import prepare_session
from vatio.functions.text import canonical_house_id
from vatio.functions.times import utc_hour_of_day
from vatio.operators.history import typed_history
from vatio.schema import HISTORY_COLUMNS

QUARTER_US = 15 * 60 * 1_000_000
# A house's curve is worked on in stretches of a week, so that it spreads over tasks.
STRETCH_QUARTERS = 7 * 96
# Houses in a task of a k-means step.
HOUSES_A_TASK = 50_000


def quarter_hour_load(history: DataFrame, max_gap_hours: float = 2) -> DataFrame:
    """Consumption per house and quarter hour, from history exports.

    Lines exported twice count once.  Where two measured quarter hours start at most
    ``max_gap_hours`` apart, those between them are put on the straight line between
    their values and marked ``estimated``; longer gaps stay empty.
    """
    prepare_session(history.sparkSession)
    rows = typed_history(history.select(*HISTORY_COLUMNS, "source_file").distinct())
    rows = rows.where(F.col("event_ts").isNotNull() & F.col("consumo_kwh").isNotNull())
    quarter = F.floor(F.unix_micros("event_ts") / F.lit(QUARTER_US))
    measured = rows.groupBy(canonical_house_id(F.col("id_casa")).alias("house"), quarter.alias("quarter")).agg(F.sum("consumo_kwh").alias("kwh"))

    gap = int(max_gap_hours * 4)
    width = max(STRETCH_QUARTERS, gap)
    own = F.floor(F.col("quarter") / width)
    # The first quarters of a stretch are also sent to the one before, where the last
    # ones look for their neighbour.
    stretches = F.when(F.pmod("quarter", F.lit(width)) < gap, F.array(own, own - 1)).otherwise(F.array(own))
    laid = measured.withColumn("own", own).withColumn("stretch", F.explode(stretches))
    after = Window.partitionBy("house", "stretch").orderBy("quarter")
    pairs = laid.withColumn("next", F.lead("quarter").over(after)).withColumn("next_kwh", F.lead("kwh").over(after)).where("own = stretch")
    steps = F.when(F.col("next") - F.col("quarter") <= gap, F.col("next") - F.col("quarter")).otherwise(1)
    filled = pairs.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    line = F.col("kwh") + (F.col("next_kwh") - F.col("kwh")) * F.col("step") / F.col("steps")
    return filled.select(
        "house",
        F.timestamp_micros((F.col("quarter") + F.col("step")) * QUARTER_US).alias("interval_start"),
        F.when(F.col("step") == 0, F.col("kwh")).otherwise(line).alias("kwh"),
        (F.col("step") > 0).alias("estimated"),
    )


def _finite(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf"))


def day_shapes(readings: DataFrame) -> DataFrame:
    """``house``, ``readings`` and ``shape``: mean consumption and production in each
    six hours of the UTC day, relative to the mean of the four consumption means.
    Houses that lack a part of the day or consume nothing are left out."""
    rows = readings.where(F.col("id_casa").isNotNull() & _finite("consumo_kwh") & _finite("produccion_solar_kwh"))
    part = F.floor(utc_hour_of_day(F.col("ts")) / 6)
    means = [F.avg(F.when(F.col("part") == i, F.col(c))) for c in ("consumo_kwh", "produccion_solar_kwh") for i in range(4)]
    houses = rows.withColumn("house", canonical_house_id(F.col("id_casa"))).withColumn("part", part).groupBy("house").agg(
        F.count(F.lit(1)).alias("readings"), F.array(*means).alias("means")
    )
    level = (F.col("means")[0] + F.col("means")[1] + F.col("means")[2] + F.col("means")[3]) / 4
    whole = houses.withColumn("level", level).where("level > 0")
    return whole.select("house", "readings", F.transform("means", lambda m: m / F.col("level")).alias("shape"))


def load_shape_groups(readings: DataFrame, k: int = 4, seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Group houses by the shape of their day (k-means on :func:`day_shapes`).

    Returns ``house``, ``readings`` and ``group_id`` from 1 to ``k``.  Of the fits from
    different ``seeds``, the one with the most groups in use and then the smallest
    distances is taken."""
    shapes = day_shapes(readings).withColumn("features", array_to_vector("shape")).persist()
    try:
        houses = shapes.count()
        if not houses:
            return shapes.select("house", "readings", F.lit(None).cast("int").alias("group_id"))
        # A fit runs a job over all shapes for each of its many steps, so the shapes are put
        # into as few tasks as their number asks for; the fit keeps these in memory.
        vectors = shapes.select("features").coalesce(-(-houses // HOUSES_A_TASK))
        fits = [KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(vectors) for seed in seeds]
        best = min(fits, key=lambda fit: (-sum(n > 0 for n in fit.summary.clusterSizes), fit.summary.trainingCost))
    finally:
        shapes.unpersist()
    return best.transform(shapes).select("house", "readings", (F.col("prediction") + 1).cast("int").alias("group_id"))
