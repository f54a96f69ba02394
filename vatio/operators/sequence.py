"""Dense numbering of rows in a global or per-group order, at scale.

A plain ``row_number()`` over an unpartitioned window runs in one task, and
one over ``partitionBy(house)`` puts a hot house (an aggregator meter can
hold a third of all rows) in one task.  Instead:

1. range-partition and sort the rows by (group, order, tie-break hash), so a
   hot group is split across many partitions;
2. number rows inside each Spark partition with
   ``monotonically_increasing_id`` (partition index in the upper bits, row
   index in the lower 33 bits), and cut the lineage there with a reliable
   ``checkpoint()`` in ``spark.checkpoint.dir``: the counts and the final
   numbering must read the very same partitions, and a recomputed range
   sort may split the rows differently (its sample is seeded per run);
3. count rows per (Spark partition, group) - a table of at most
   partitions + groups rows - and turn the counts into running offsets;
4. join the offsets back on (Spark partition, group), a key that spreads a
   hot group over many tasks.

Ties are broken by a hash of the row, so the numbering is the same on every
run whatever the partitioning; rows that tie on everything are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.config import ensure_checkpoint_dir

_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    out: str = "position",
) -> DataFrame:
    """Add ``out``: 1..n within each ``group`` (or over all rows) in the
    order given by the sort expressions ``order``."""
    group = list(group)
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    keyed = df.select("*", tie)
    sort_keys = [F.col(g).asc_nulls_last() for g in group] + list(order) + [F.col("_tie").asc()]
    ranked = keyed.orderBy(*sort_keys).withColumn("_mid", F.monotonically_increasing_id())
    ensure_checkpoint_dir(df.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    ranked = ranked.withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    # Null-safe group key so that a null group is numbered like any other.
    gkeys = [F.col(g) for g in group]
    counts = ranked.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*gkeys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if not group:
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = [ranked["_pid"] == offsets["_pid"]] + [ranked[g].eqNullSafe(offsets[g]) for g in group]
    joined = ranked.join(offsets, cond, "inner").select(
        ranked["*"], offsets["_base"], offsets["_first"]
    )
    numbered = joined.withColumn(out, F.col("_base") + F.col("_idx") - F.col("_first") + 1)
    return numbered.drop("_tie", "_mid", "_pid", "_idx", "_base", "_first")
