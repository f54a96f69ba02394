"""Arrival-day partitioned Parquet tables with retry-safe loads.

Each table lives in one folder, partitioned by ``day`` (UTC date of the
arrival time) and ``load_id`` (the batch or load that wrote the rows).  A
load overwrites exactly its own ``(day, load_id)`` folders
(``partitionOverwriteMode=dynamic``), so a retried load replaces its first
attempt instead of adding to it, and readers never see rows twice.

A retried load must land in the same ``day`` folders as its first attempt,
so the arrival time and first id of every load are recorded in a small loads
log *before* the data is written and reused by any retry.  The log grows with
the number of loads, not with rows, and is kept bounded for readers: entries
go to ``_loads/epoch=<n>``; when an epoch holds ``LOG_EPOCH`` entries, all
entries so far are rolled up into ``_loads_snapshots/n=<n+1>`` and recorded
in ``_loads_done``, and new entries go to the next epoch.  Reading the log
reads the latest snapshot and one epoch, however many loads there were.

Once a load's data is complete, an empty file named after it appears in
``_loads_finished``.  A finished load is never written again, so a retry adds
nothing even after compaction has merged the load into others.

Plain Parquet gives no isolation: run one writer per table at a time.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.functions.times import utc_day

# Log entries per epoch before the log is rolled up into a snapshot.
LOG_EPOCH = 256

# Load id given to the rows of a day whose loads were merged by compaction.
COMPACTED_LOAD = "compacted"

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("reserved", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Load:
    """Arrival time and id range shared by every row of one load: ids
    ``first_id .. first_id + reserved - 1`` belong to this load."""

    load_id: str
    ts_micros: int | None
    first_id: int
    reserved: int

    def ts(self) -> Column:
        """The load's arrival time as a timestamp literal (null when the
        load keeps the arrival times its rows already carry)."""
        if self.ts_micros is None:
            return F.lit(None).cast("timestamp")
        return F.timestamp_micros(F.lit(self.ts_micros))


class Table:
    """A partitioned Parquet table at ``path`` with columns ``schema``
    (which must end with ``day`` and ``load_id``) and id column ``id_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, id_col: str | None = "id",
                 time_col: str = "ts"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.id_col = id_col
        self.time_col = time_col
        # Epoch, next free id and entries in the epoch, as this writer left them.
        self._tail: tuple[int, int, int] | None = None

    @property
    def loads_path(self) -> str:
        return f"{self.path}/_loads"

    def _epoch_path(self, n: int) -> str:
        return f"{self.loads_path}/epoch={n}"

    def _snapshot_path(self, n: int) -> str:
        return f"{self.path}/_loads_snapshots/n={n}"

    @property
    def _done_path(self) -> str:
        return f"{self.path}/_loads_done"

    def file_at(self, path: str):
        """``path`` and its file system, for checks that need no Spark job."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def is_finished(self, load_id: str) -> bool:
        """Whether all rows of ``load_id`` are in the table."""
        path, files = self.file_at(f"{self.path}/_loads_finished/{load_id}")
        return files.exists(path)

    def _finish(self, load_id: str) -> None:
        path, files = self.file_at(f"{self.path}/_loads_finished/{load_id}")
        files.create(path, True).close()

    def create(self) -> "Table":
        """Create the table folder if absent; a second call changes nothing."""
        path, files = self.file_at(self._done_path)
        if files.exists(path):
            return self
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("append").partitionBy("day", "load_id").parquet(self.path)
        self.spark.createDataFrame([], LOADS_SCHEMA).write.mode("append").parquet(self._epoch_path(0))
        self.spark.createDataFrame([], "n long").write.mode("append").parquet(self._done_path)
        return self

    def read(self) -> DataFrame:
        """All committed rows.  Filters on ``day`` prune folders."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def describe(self, columns: list[str]) -> DataFrame:
        """The table's ``columns``, one row each: position, name, type, whether
        the table is partitioned by it, and how many rows hold a value in it."""
        rows = self.read()
        described = [
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("name"), F.lit(rows.schema[c].dataType.simpleString().upper()).alias("type"),
                     F.lit(c in ("day", "load_id")).alias("partitioned"), F.col(c).alias("filled"))
            for i, c in enumerate(columns, 1)
        ]
        return rows.agg(*[F.count(c).alias(c) for c in columns]).select(F.inline(F.array(*described)))

    def _epoch(self) -> int:
        """The current log epoch: the latest finished snapshot (0 if none)."""
        n = self.spark.read.schema("n long").parquet(self._done_path).agg(F.max("n")).first()[0]
        return int(n or 0)

    def _read_log(self, path: str) -> DataFrame:
        return self.spark.read.schema(LOADS_SCHEMA).parquet(path)

    def loads(self, epoch: int | None = None) -> DataFrame:
        """Every log entry: the latest snapshot plus the current epoch."""
        n = self._epoch() if epoch is None else epoch
        rows = self._read_log(self._epoch_path(n))
        if n > 0:
            rows = rows.unionByName(self._read_log(self._snapshot_path(n)))
        return rows

    def _roll_log(self, n: int) -> int:
        """Close the full epoch ``n``: snapshot every entry so far, open
        epoch ``n + 1`` and return it.  A retried roll-up rewrites the same
        snapshot."""
        self.loads(n).coalesce(1).write.mode("overwrite").parquet(self._snapshot_path(n + 1))
        self.spark.createDataFrame([], LOADS_SCHEMA).write.mode("append").parquet(self._epoch_path(n + 1))
        self.spark.createDataFrame([(n + 1,)], "n long").write.mode("append").parquet(self._done_path)
        return n + 1

    def _summary(self, load_id: str | None = None) -> tuple[int, int | None, int, Load | None]:
        """One pass over the log: the epoch, the next free id it records (or
        None), the entries in the current epoch, and the entry of
        ``load_id`` (None when this load has not run before)."""
        epoch = self._epoch()
        rows = self._read_log(self._epoch_path(epoch)).withColumn("_current", F.lit(True))
        if epoch > 0:
            rows = rows.unionByName(self._read_log(self._snapshot_path(epoch)).withColumn("_current", F.lit(False)))
        mine = F.when(
            F.col("load_id") == F.lit(load_id),
            F.struct("first_id", F.unix_micros("ts").alias("us"), "reserved"),
        )
        r = rows.agg(
            F.max(F.col("first_id") + F.col("reserved")).alias("next"),
            F.count_if("_current").alias("current"),
            F.min(mine).alias("mine"),
        ).first()
        found = None
        if r["mine"] is not None:
            m = r["mine"]
            found = Load(load_id, None if m["us"] is None else int(m["us"]), int(m["first_id"]), int(m["reserved"]))
        return epoch, r["next"], int(r["current"]), found

    def _next_from(self, logged: int | None) -> int:
        if logged is not None:
            return int(logged)
        if self.id_col is None:
            return 1
        stored = self.read().agg(F.max(self.id_col)).first()[0]
        return int(stored or 0) + 1

    def next_id(self) -> int:
        """The first id no load has used or reserved.  Read from the loads
        log; only a table filled without the log (a copied table) is
        scanned, once, for its largest id."""
        return self._next_from(self._summary()[1])

    def begin_load(self, load_id: str, reserve: int, clock: Column | None = None, after_id: int = 0,
                   own_ids: tuple[int, int] | None = None, may_repeat: bool = True) -> Load:
        """The :class:`Load` for ``load_id``: the recorded one when this load
        ran before (a retry), else a new one stamped now (or by the scalar
        ``clock`` expression) with ``reserve`` fresh ids, all greater than
        ``after_id`` and than every id already used.  Rows that keep their own
        ids name the smallest and largest in ``own_ids`` instead.  A writer that
        knows the load to be new sets ``may_repeat`` to false; the log is then
        not read again after this writer's first load."""
        if self._tail is None or may_repeat:
            epoch, logged, current, prior = self._summary(load_id)
            if prior is not None:
                return prior
        else:
            epoch, logged, current = self._tail
        first_id = max(self._next_from(logged), int(after_id) + 1)
        reserved = max(int(reserve), 0)
        if own_ids is not None:
            first_id, reserved = own_ids[0], own_ids[1] - own_ids[0] + 1
        # Fix the arrival time once, as microseconds, so the log entry and
        # the returned load carry the same instant.
        if clock is None:
            # The driver's clock, as current_timestamp() would read it.
            us = time.time_ns() // 1000
        else:
            us = self.spark.range(1).select(F.unix_micros(clock.cast("timestamp")).alias("us")).first()["us"]
        if current >= LOG_EPOCH:
            epoch, current = self._roll_log(epoch), 0
        ts = F.timestamp_micros(F.lit(us)) if us is not None else F.lit(None).cast("timestamp")
        entry = self.spark.range(1).select(
            F.lit(load_id).alias("load_id"),
            ts.alias("ts"),
            F.lit(first_id).cast("long").alias("first_id"),
            F.lit(reserved).cast("long").alias("reserved"),
        )
        entry.coalesce(1).write.mode("append").parquet(self._epoch_path(epoch))
        self._tail = epoch, max(int(logged or 0), first_id + reserved), current + 1
        return Load(load_id, None if us is None else int(us), first_id, reserved)

    def write_load(self, rows: DataFrame, load: Load) -> None:
        """Write ``rows`` (all table columns but ``day`` and ``load_id``) as
        the load ``load``, replacing an unfinished attempt of the same load; a
        finished one stays as it is.  A failed write raises, so the caller's
        batch fails and is retried."""
        if self.is_finished(load.load_id):
            return
        out = rows.withColumn("day", utc_day(F.col(self.time_col))).withColumn("load_id", F.lit(load.load_id))
        out = out.select(*self.schema.fieldNames())
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "load_id")
            .parquet(self.path)
        )
        self._finish(load.load_id)

    def read_load(self, load_id: str) -> DataFrame:
        """The rows of one load, also after compaction merged it: by its ids."""
        mine = F.col("load_id") == load_id
        entry = self._summary(load_id)[3] if self.id_col else None
        if entry is not None:
            ids = F.col(self.id_col).between(entry.first_id, entry.first_id + entry.reserved - 1)
            mine = mine | ((F.col("load_id") == COMPACTED_LOAD) & ids)
        return self.read().where(mine)
