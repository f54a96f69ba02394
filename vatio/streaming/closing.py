"""Windows over measurement time that close by arrival time.

A watermark on measurement time follows the fastest clock, so one meter whose
clock runs days ahead would make everybody else's readings late.  Here arrival
time decides: a reading counts if it arrives within two hours of its measurement,
and a window closes once arrival time is past the last moment at which such a
reading could still reach it.

Each micro-batch merges its rows with the windows left open by the batch before it,
appends those that have closed to the result and leaves the rest open:

    closed/load_id=<tag>-<batch>/   windows closed by one batch
    open/<tag>-<batch>/             windows open after it: the whole state

Arrival time is that of the slowest topic partition in the batch.  Should one lag
behind further and bring more readings of a closed window, these are appended as a
further row, and reading merges the two.  So results do not depend on how the topic
is cut into batches.  A repeated batch replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vatio.config import prepare_session
from vatio.functions.times import utc_hour
from vatio.operators.delivery import seconds_between
from vatio.operators.energy import clean
from vatio.operators.validation import validate_records
from vatio.sources.topic import TopicSource
from vatio.streaming.ingest import load_tag

LATE_AFTER_SECONDS = 7200
SESSION_GAP_SECONDS = 3600


@dataclass(frozen=True)
class ClosingWindows:
    """Windows kept at ``path`` with columns ``schema``.

    ``parts`` turns readings into parts of windows, and ``merge`` makes any parts,
    merged ones too, into whole windows.  ``last_arrival`` is the arrival time after
    which no reading that counts can belong to a window."""

    path: str
    schema: str
    parts: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    last_arrival: Column

    def state(self, load: str) -> str:
        return f"{self.path}/open/{load}"


def _files(spark: SparkSession, path: str):
    """``path`` and its file system, for checks that need no Spark job."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _last_states(spark: SparkSession, windows: ClosingWindows) -> list[str]:
    """The newest complete state of each checkpoint that has written here."""
    folder, files = _files(spark, f"{windows.path}/open")
    if not files.exists(folder):
        return []
    newest: dict[str, str] = {}
    for load in sorted(status.getPath().getName() for status in files.listStatus(folder)):
        if files.exists(_files(spark, f"{windows.state(load)}/_SUCCESS")[0]):
            newest[load.rsplit("-", 1)[0]] = load
    return list(newest.values())


def _later(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)


def on_time() -> Column:
    return seconds_between(F.col("timestamp"), F.col("event_ts")) <= LATE_AFTER_SECONDS


def start_windows(spark: SparkSession, source: TopicSource, windows: ClosingWindows, checkpoint: str,
                  available_now: bool = True, late_path: str | None = None) -> StreamingQuery:
    """Keep ``windows`` over the topic's accepted readings that arrive on time;
    write the late ones to ``late_path``, if given."""
    prepare_session(spark)
    tag = load_tag(checkpoint)
    columns = ["partition", "offset", "timestamp", "reason", "id_casa", "event_ts", "consumo_kwh", "produccion_solar_kwh"]
    records = validate_records(source.read_stream(spark)).select(*columns)
    spark.createDataFrame([], f"{windows.schema}, load_id string").write.mode("append").partitionBy("load_id").parquet(f"{windows.path}/closed")
    written: list[str] = []

    def append(rows: DataFrame, load: str, path: str) -> None:
        (rows.withColumn("load_id", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(path))

    def write(batch: DataFrame, batch_id: int) -> None:
        session, load = batch.sparkSession, f"{tag}-{batch_id:012d}"
        batch = batch.persist()
        readings = batch.where(F.col("reason").isNull() & F.col("id_casa").isNotNull() & F.col("event_ts").isNotNull())
        parts = windows.parts(readings.where(on_time()))
        if batch_id:
            parts = parts.unionByName(session.read.schema(windows.schema).parquet(windows.state(f"{tag}-{batch_id - 1:012d}")))
        merged = windows.merge(parts).persist()
        try:
            # One row for each topic partition; null if the batch is empty.
            arrived = batch.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("us")).agg(F.min("us")).first()[0]
            closed = F.coalesce(windows.last_arrival < F.timestamp_micros(F.lit(arrived).cast("long")), F.lit(False))
            append(merged.where(closed), load, f"{windows.path}/closed")
            if late_path is not None:
                append(readings.where(~on_time()).select("partition", "offset", "id_casa", "event_ts", "timestamp"), load, late_path)
            merged.where(~closed).write.mode("overwrite").parquet(windows.state(load))
        finally:
            merged.unpersist()
            batch.unpersist()
        # The batch before this one is committed, so the state it started from,
        # if written by this run, is no longer needed.
        written.append(windows.state(load))
        if len(written) > 2:
            old, files = _files(session, written.pop(0))
            files.delete(old, True)

    stream = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def read_windows(spark: SparkSession, windows: ClosingWindows, ended: bool = False) -> DataFrame:
    """The closed windows; with ``ended``, also those still open, which the end of
    the topic closes."""
    prepare_session(spark)
    rows = spark.read.schema(f"{windows.schema}, load_id string").parquet(f"{windows.path}/closed")
    if ended:
        states = _last_states(spark, windows)
        # Windows closed by a batch that is still being written are in its last state.
        newer = [F.col("load_id").startswith(s.rsplit("-", 1)[0]) & (F.col("load_id") > s) for s in states]
        for condition in newer:
            rows = rows.where(~condition)
        rows = rows.drop("load_id")
        for state in states:
            rows = rows.unionByName(spark.read.schema(windows.schema).parquet(windows.state(state)))
    return windows.merge(rows.drop("load_id"))


# ---------------------------------------------------------- energy per hour


def hourly_energy_windows(path: str) -> ClosingWindows:
    """Each house's readings and energy per hour of measurement time."""
    energy = ["consumo_kwh", "produccion_solar_kwh"]
    return ClosingWindows(
        path,
        "id_casa string, window_start timestamp, readings long, consumo_kwh double, produccion_solar_kwh double",
        lambda r: r.groupBy("id_casa", utc_hour(F.col("event_ts")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("readings"), *[F.sum(clean(c)).alias(c) for c in energy]),
        lambda r: r.groupBy("id_casa", "window_start").agg(*[F.sum(c).alias(c) for c in ["readings", *energy]]),
        _later(F.col("window_start"), 3_600 + LATE_AFTER_SECONDS),
    )


def start_hourly_house_energy(spark: SparkSession, source: TopicSource, path: str, late_path: str, checkpoint: str,
                              **kw) -> StreamingQuery:
    """Energy per house and measurement hour, each hour appended once arrival time
    is two hours past its end; readings that come later go to the late table."""
    return start_windows(spark, source, hourly_energy_windows(path), checkpoint, late_path=late_path, **kw)


# ---------------------------------------------------------- activity sessions


def merge_sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join parts of a house's sessions that lie at most ``gap_seconds`` apart."""
    house = Window.partitionBy("id_casa").orderBy("session_start", "session_end")
    before = F.max("session_end").over(house.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (seconds_between(F.col("session_start"), before) > gap_seconds)
    numbered = parts.withColumn("_opens", opens.cast("long")).withColumn("_number", F.sum("_opens").over(house.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id_casa", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("readings").alias("readings")
    ).drop("_number")


def session_windows(path: str, gap_seconds: int = SESSION_GAP_SECONDS) -> ClosingWindows:
    """Each house's sessions: readings with at most ``gap_seconds`` between
    neighbours.  Two times in one bucket as wide as the gap never part a session, so
    a busy house is reduced to one part for each bucket before its times are sorted."""
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(gap_seconds * 1_000_000))
    return ClosingWindows(
        path,
        "id_casa string, session_start timestamp, session_end timestamp, readings long",
        lambda r: r.groupBy("id_casa", bucket.alias("_bucket")).agg(
            F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("readings")).drop("_bucket"),
        lambda r: merge_sessions(r, gap_seconds),
        _later(F.col("session_end"), LATE_AFTER_SECONDS + gap_seconds),
    )


def start_house_sessions(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Activity sessions per house, each appended once arrival time is three hours
    past its end."""
    return start_windows(spark, source, session_windows(path), checkpoint, **kw)
