"""Compaction of the arrival-day partitioned tables.

Streams and small loads leave many small files per day, one folder per
load.  Compaction rewrites one day at a time into a single folder of at most
``target_files`` files, leaving every other day untouched:

1. the day's rows are written, repartitioned, to a staging folder made for
   this run (a table cannot be overwritten while it is being read);
2. ``INSERT OVERWRITE ... PARTITION (day = ...)`` writes them back, and
   Spark replaces every folder of that day when the job commits.

Rows are copied unchanged; a compaction that fails part way leaves each day
either as it was or compacted.  A day with an unfinished load is left for later:
the load's retry still has to replace its first attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.config import prepare_session
from vatio.sinks.store import COMPACTED_LOAD, Table


def compact_loads(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    staging_root: str,
    target_files: int = 1,
    days: list | None = None,
) -> list:
    """Merge the load folders of each day of a ``(day, load_id)``
    partitioned table into one folder of at most ``target_files`` files.

    The day's rows are staged first (a table cannot be overwritten while it
    is read), then written back with ``INSERT OVERWRITE ... PARTITION (day
    = ...)``, which replaces every load folder of that day and only those.
    Merged rows get the load id ``compacted``; days that an unfinished load
    has written to are left out.  Returns the compacted days.
    """
    prepare_session(spark)
    table = spark.read.schema(schema).parquet(path)
    store = Table(spark, path, schema)
    loads = table.select("day", "load_id").distinct().collect()
    open_loads = {x for x in {r["load_id"] for r in loads} - {COMPACTED_LOAD} if not store.is_finished(x)}
    open_days = {r["day"] for r in loads if r["load_id"] in open_loads}
    days = sorted(({r["day"] for r in loads} if days is None else set(days)) - open_days)
    name = f"vatio_compact_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (day, load_id) LOCATION '{path}' "
        "OPTIONS ('partitionOverwriteMode' 'static')"
    )
    try:
        data_cols = [c for c in schema.fieldNames() if c not in ("day", "load_id")]
        for day in days:
            staged = f"{staging_root.rstrip('/')}/loads-{uuid.uuid4().hex[:12]}"
            table.where(F.col("day") == F.lit(day)).select(*data_cols).write.mode("errorifexists").parquet(staged)
            spark.read.parquet(staged).createOrReplaceTempView(f"{name}_staged")
            select = ", ".join(f"`{c}`" for c in data_cols)
            # Only the day is fixed: in static overwrite mode every load
            # folder of that day is replaced by the merged one.
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (day = DATE '{day}', load_id) "
                f"SELECT /*+ REPARTITION({int(target_files)}) */ {select}, '{COMPACTED_LOAD}' AS load_id FROM {name}_staged"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_staged")
    return days
