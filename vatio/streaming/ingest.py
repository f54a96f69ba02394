"""Topic-to-table ingestion.

``run_typed_ingest`` validates and types each record, stores accepted ones
in the readings table and the rest in the reject table.  ``run_raw_archive``
keeps every JSON message in the raw archive.  ``run_dual_ingest`` feeds both
from one read of the topic.

Every micro-batch is written by ``foreachBatch`` as one load per table,
named after the checkpoint and the batch id.  Spark re-runs an uncommitted
batch with the same id and offsets after a crash, and the load log gives the
retry the first attempt's arrival time and ids, so the retry overwrites its
own earlier output: a restart neither loses nor repeats rows.  A failed
write raises and fails the batch, which is then retried from the checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vatio.config import prepare_session
from vatio.operators import ingest
from vatio.schema import ARCHIVE_TABLE_SCHEMA, READINGS_TABLE_SCHEMA, REJECTS_TABLE_SCHEMA
from vatio.sinks.store import Load, Table
from vatio.sources.topic import TopicSource


def readings_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, READINGS_TABLE_SCHEMA, id_col="id", time_col="ts")


def rejects_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, REJECTS_TABLE_SCHEMA, id_col=None, time_col="ts")


def archive_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, ARCHIVE_TABLE_SCHEMA, id_col="id", time_col="timestamp")


def load_tag(checkpoint: str) -> str:
    """A short name tying loads to the stream's checkpoint."""
    return "s" + hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


@dataclass
class IngestTargets:
    """Where a batch goes: readings (+ rejects) and/or the raw archive."""

    readings: Table | None = None
    rejects: Table | None = None
    archive: Table | None = None

    def create(self) -> "IngestTargets":
        for t in (self.readings, self.rejects, self.archive):
            if t is not None:
                t.create()
        return self


def ingest_batch(
    spark: SparkSession,
    records: DataFrame,
    targets: IngestTargets,
    load_id: str,
    clock: Column | None = None,
    after_write: Callable[[str], None] | None = None,
    may_repeat: bool = True,
) -> None:
    """Write one batch of topic records to ``targets`` as load ``load_id``
    (``may_repeat`` is false if no earlier attempt of it can exist).

    ``clock`` is a scalar expression for the arrival time (default: the
    time the load starts).  ``after_write`` is called with the load id once
    the data is written (hooks for monitoring).
    """
    prepare_session(spark)
    tables = [targets.readings, targets.rejects if targets.readings is not None else None, targets.archive]
    if may_repeat and all(table.is_finished(load_id) for table in tables if table is not None):
        # An earlier attempt stored the whole batch, and only its commit is missing.
        if after_write is not None:
            after_write(load_id)
        return
    # Validate once; the span table, the readings and the rejects all read
    # the persisted result.
    if targets.readings is not None:
        validated = ingest.validated_batch(records).persist()
    else:
        validated = ingest.records_text(records).select("partition", "offset", "text").persist()
    try:
        spans, total = ingest.collect_spans(spark, validated)
        if total == 0:
            return
        owner = targets.readings or targets.archive
        load = owner.begin_load(load_id, total, clock, may_repeat=may_repeat)
        ts = load.ts()
        if targets.readings is not None:
            targets.readings.write_load(ingest.readings_rows(validated, spans, load.first_id, ts), load)
            if targets.rejects is not None:
                # Rejects carry no ids; the readings load already fixes the
                # arrival time a retry reuses, so no log entry is needed.
                rej = Load(load_id, load.ts_micros, 0, 0)
                targets.rejects.write_load(ingest.reject_rows(validated, ts), rej)
        if targets.archive is not None:
            arch = load if owner is targets.archive else targets.archive.begin_load(load_id, total, ts, may_repeat=may_repeat)
            targets.archive.write_load(ingest.archive_rows(validated, spans, arch.first_id, ts), arch)
        if after_write is not None:
            after_write(load_id)
    finally:
        validated.unpersist()


def start_ingest(
    spark: SparkSession,
    source: TopicSource,
    targets: IngestTargets,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    after_write: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Start the ingest stream.  Tables are created before it starts."""
    prepare_session(spark)
    targets.create()
    tag = load_tag(checkpoint)
    started = False

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only the first batch after a start can repeat one that was cut short.
        nonlocal started
        ingest_batch(batch.sparkSession, batch, targets, f"{tag}-{batch_id:012d}", after_write=after_write,
                     may_repeat=not started)
        started = True

    writer = source.read_stream(spark).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_typed_ingest(spark: SparkSession, source: TopicSource, readings_path: str, rejects_path: str,
                     checkpoint: str, **kw) -> StreamingQuery:
    """Stream the topic into the typed readings table and the reject table."""
    targets = IngestTargets(readings=readings_table(spark, readings_path), rejects=rejects_table(spark, rejects_path))
    return start_ingest(spark, source, targets, checkpoint, **kw)


def run_raw_archive(spark: SparkSession, source: TopicSource, archive_path: str, checkpoint: str,
                    **kw) -> StreamingQuery:
    """Stream the topic into the raw archive."""
    return start_ingest(spark, source, IngestTargets(archive=archive_table(spark, archive_path)), checkpoint, **kw)


def run_dual_ingest(spark: SparkSession, source: TopicSource, readings_path: str, rejects_path: str,
                    archive_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """One read of the topic feeding the readings table, the reject table
    and the raw archive, under one checkpoint."""
    targets = IngestTargets(
        readings=readings_table(spark, readings_path),
        rejects=rejects_table(spark, rejects_path),
        archive=archive_table(spark, archive_path),
    )
    return start_ingest(spark, source, targets, checkpoint, **kw)
