"""What each household is told about its consumption: weekly reports and the moment
at which its level changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.config import ensure_checkpoint_dir
from vatio.functions.text import canonical_house_id
from vatio.functions.times import utc_day
from vatio.operators.energy import clean
from vatio.operators.quality import replayed_readings


def weekly_house_report(readings: DataFrame) -> DataFrame:
    """Energy per house and week (from Monday, UTC), replayed readings left out, with
    the change since the week before and the house's place among comparable ones:
    those of the same week that also produce, or don't produce, solar energy.

    Houses are ranked in slices of one kWh, so a week's houses spread over tasks.
    """
    once = readings.where(F.col("id_casa").isNotNull()).join(replayed_readings(readings).select("id"), "id", "left_anti")
    day = utc_day(F.col("ts"))
    weeks = once.groupBy(canonical_house_id(F.col("id_casa")).alias("house"), F.date_sub(day, F.weekday(day)).alias("week")).agg(
        *[F.coalesce(F.sum(clean(c)), F.lit(0.0)).alias(c) for c in ("consumo_kwh", "produccion_solar_kwh")]
    )
    by_house = Window.partitionBy("house").orderBy("week")
    last_week = F.when(F.lag("week").over(by_house) == F.date_sub("week", 7), F.lag("consumo_kwh").over(by_house))
    used = F.round("consumo_kwh", 3)
    told = weeks.withColumn("last_week", last_week).select(
        "*", F.when(F.col("last_week") > 0, F.col("consumo_kwh") / F.col("last_week")).alias("against_last_week"),
        (F.col("produccion_solar_kwh") > 0).alias("solar"), used.alias("used"), F.floor(used).alias("slice"),
    )
    peers = ["week", "solar"]
    slices = told.groupBy(*peers, "slice").agg(F.count(F.lit(1)).alias("held"), F.sum("consumo_kwh").alias("kwh"))
    everyone, above = Window.partitionBy(*peers), Window.partitionBy(*peers).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *peers, "slice", F.sum("held").over(everyone).alias("peers"), (F.sum("kwh").over(everyone) / F.sum("held").over(everyone)).alias("peer_kwh"),
        F.coalesce(F.sum("held").over(above), F.lit(0)).alias("above"),
    )
    within = F.rank().over(Window.partitionBy(*peers, "slice").orderBy(F.desc("used")))
    return told.withColumn("within", within).join(slices, [*peers, "slice"]).select(
        "house", "week", "consumo_kwh", "produccion_solar_kwh", "against_last_week", "solar", "peers", "peer_kwh",
        (F.col("above") + F.col("within")).cast("long").alias("rank"),
    )


def consumption_shifts(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """When each house's consumption level changed most: the split of its readings, in
    order of (ts, id), with the least squared distance to the means of both sides.
    Each side keeps at least ``min_readings``; houses without a split, or with only
    one value, are left out.

    That split has the largest ``n * s**2 / (n1 * n2)``, where ``s`` sums the earlier
    readings' distances from the house's mean.  Running sums are taken within range
    partitions and then carried over, so a busy house spreads over many tasks.
    """
    finite = clean("consumo_kwh").isNotNull() & (F.abs("consumo_kwh") < float("inf"))
    rows = readings.where(F.col("id_casa").isNotNull() & finite).select(canonical_house_id(F.col("id_casa")).alias("house"), "ts", "id", F.col("consumo_kwh").alias("kwh"))
    houses = rows.groupBy("house").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("kwh").alias("mean"), F.min("kwh").alias("least"), F.max("kwh").alias("most")
    ).where((F.col("least") < F.col("most")) & (F.col("readings") >= 2 * min_readings)).drop("least", "most")
    ensure_checkpoint_dir(readings.sparkSession)
    # The cut keeps every later step on the same partitions.
    laid = rows.join(houses, "house").withColumn("off", F.col("kwh") - F.col("mean")).repartitionByRange("house", "ts", "id")
    laid = laid.withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("house").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = laid.groupBy("house", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("off").alias("s")).select(
        "house", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_out"), F.coalesce(F.sum("s").over(earlier), F.lit(0.0)).alias("s_out")
    )
    before = Window.partitionBy("house", "part").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    splits = laid.withColumn("n_in", F.count(F.lit(1)).over(before)).withColumn("s_in", F.coalesce(F.sum("off").over(before), F.lit(0.0)))
    splits = splits.join(carried, ["house", "part"]).select(
        "house", "readings", "mean", "ts", (F.col("n_in") + F.col("n_out")).alias("n"), (F.col("s_in") + F.col("s_out")).alias("s")
    ).where(F.col("n").between(min_readings, F.col("readings") - min_readings))
    gain = F.col("s") * F.col("s") / (F.col("n") * (F.col("readings") - F.col("n")))
    best = splits.groupBy("house", "readings", "mean").agg(F.max_by(F.struct("ts", "n", "s"), gain).alias("split"))
    return best.select(
        "house", "readings", F.col("split.ts").alias("changed_at"), (F.col("mean") + F.col("split.s") / F.col("split.n")).alias("before_kwh"),
        (F.col("mean") - F.col("split.s") / (F.col("readings") - F.col("split.n"))).alias("after_kwh"),
    )
