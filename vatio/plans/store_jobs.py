"""Jobs that read, write and serve the stored tables.

Jobs that write put their tables in a fresh folder below
``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.config import new_run_dir, prepare_session
from vatio.functions.times import utc_day
from vatio.operators import reads
from vatio.operators.batteries import CAPACITIES
from vatio.operators.batteries import battery_sizing as simulate_batteries
from vatio.operators.consolidation import consolidate_readings
from vatio.operators.history import typed_history
from vatio.operators.inserts import insert_statuses
from vatio.operators.recovery import recover_rejects
from vatio.operators.sequence import number_rows
from vatio.schema import (
    ARCHIVE_TABLE_SCHEMA,
    CONSUMOS_COLUMNS,
    PAYLOAD_FIELDS,
)
from vatio.sinks.store import Load, Table
from vatio.sources.tables import read_table, table_path
from vatio.sources.topic import TopicSource
from vatio.streaming.ingest import IngestTargets, ingest_batch, readings_table, rejects_table

# Stored readings as the ingest and backfill jobs return them.
READINGS_COLUMNS = CONSUMOS_COLUMNS[:-1] + ["event_ts", "ts", "day"]


def _own_ids(rows: DataFrame) -> tuple[int, int]:
    """Smallest and largest id among rows that keep their own ids."""
    lo, hi = rows.agg(F.min("id"), F.max("id")).first()
    return (1, 0) if lo is None else (lo, hi)


def _consumos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumos")


def readings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading, unordered and without a limit."""
    return _consumos(spark, tables_dir).select(*CONSUMOS_COLUMNS)


def read_readings_jdbc(spark: SparkSession, url: str, table: str = "consumos", column: str = "id",
                       *, lower: int, upper: int, partitions: int = 64, **props) -> DataFrame:
    """Read an existing database table of readings in ``partitions``
    parallel ranges of a numeric column (``id`` by default).  ``lower`` and
    ``upper``, its smallest and largest value, only shape the ranges; every row
    is read.  Equal bounds would give one task and are refused."""
    prepare_session(spark)
    if lower >= upper:
        raise ValueError(f"upper ({upper}) must exceed lower ({lower}) to read in parallel")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def time_range_filter(spark: SparkSession, tables_dir: str, start: str | None = "2025-02-10",
                      end: str | None = "2025-02-17") -> DataFrame:
    """Stored readings whose arrival time lies in [start, end]."""
    return reads.time_range_filter(readings_scan(spark, tables_dir), start, end)


def raw_archive_scan(spark: SparkSession, tables_dir: str, start: str | None = "2025-02-10",
                     end: str | None = "2025-02-17") -> DataFrame:
    """Archived messages whose arrival time lies in [start, end]."""
    archive = read_table(spark, tables_dir, "message_archive")
    return reads.time_range_filter(archive, start, end, time_col="timestamp").select("id", "timestamp", "data")


def response_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings in the read response shape."""
    return reads.response_projection(_consumos(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings as JSON messages."""
    return reads.json_encode(_consumos(spark, tables_dir))


def json_lines_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the read response of every stored reading as JSON Lines text
    files to ``out_dir`` (a fresh folder by default) and return the lines."""
    lines = reads.json_lines(_consumos(spark, tables_dir))
    out_dir = out_dir or new_run_dir(spark, "json_lines_export")
    lines.select("line").write.mode("errorifexists").text(out_dir)
    return lines


def range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every recorded time-range read call."""
    return reads.range_read(read_table(spark, tables_dir, "range_requests"), _consumos(spark, tables_dir))


def range_read_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range read calls that fail because a bound does not parse."""
    return reads.parse_requests(read_table(spark, tables_dir, "range_requests")).where("error").select(
        "request_id", "start_date", "end_date"
    )


def archive_house_lookup(spark: SparkSession, tables_dir: str, house: str = "500") -> DataFrame:
    """Archived messages of one house."""
    return reads.archive_house_lookup(read_table(spark, tables_dir, "message_archive"), house)


def archive_to_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of the stream's validation for every archived message."""
    return reads.archive_to_readings(read_table(spark, tables_dir, "message_archive"))


def arrival_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival stamping, run with the clock set to each record's own topic
    timestamp."""
    topic = read_table(spark, tables_dir, "topic_messages")
    return reads.stamp_arrival(topic, F.col("timestamp")).select("partition", "offset", "ts", "day")


def sql_views(spark: SparkSession, tables_dir: str, query: str = "SELECT * FROM consumos",
              args: dict | None = None) -> DataFrame:
    """Register the stored readings as ``consumos`` and the raw archive as
    ``kafka_messages``, then run ``query`` with bound parameters."""
    _consumos(spark, tables_dir).select(*CONSUMOS_COLUMNS).createOrReplaceTempView("consumos")
    read_table(spark, tables_dir, "message_archive").createOrReplaceTempView("kafka_messages")
    return spark.sql(query, args=args or {})


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic from its earliest offset as records."""
    return TopicSource(path=table_path(tables_dir, "topic_messages")).read(spark)


# ---------------------------------------------------------------- writers


def readings_migration(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy the stored readings into the arrival-day partitioned readings
    table, unchanged, and check that the row counts match."""
    return migrate_readings(spark, readings_scan(spark, tables_dir), target)


def migrate_readings(spark: SparkSession, source: DataFrame, target: str | None = None) -> DataFrame:
    """Copy ``source`` (the stored-reading columns; for a database, a
    :func:`read_readings_jdbc` read split into id ranges) into the
    partitioned readings table and check the row counts."""
    source = source.select(*CONSUMOS_COLUMNS)
    table = readings_table(spark, target or new_run_dir(spark, "readings_migration")).create()
    # Rows keep their ids; the load records the largest so later loads
    # number after it.
    load = table.begin_load("migration", 0, clock=F.lit(None), own_ids=_own_ids(source))
    rows = source.withColumn("event_ts", F.lit(None).cast("timestamp"))
    table.write_load(rows, load)
    copied = table.read_load("migration")
    before, after = source.count(), copied.count()
    if before != after:
        raise RuntimeError(f"migration copied {after} of {before} rows")
    return copied.select(*CONSUMOS_COLUMNS, "day")


def readings_sink(spark: SparkSession, tables_dir: str, token: str = "consumos-batch") -> DataFrame:
    """Write the stored readings as one batch (ids and ts as given) into an
    empty readings table under ``token``; return the table's rows."""
    table = readings_table(spark, new_run_dir(spark, "readings_sink")).create()
    batch = readings_scan(spark, tables_dir).withColumn("event_ts", F.lit(None).cast("timestamp"))
    load = table.begin_load(token, 0, clock=F.lit(None), own_ids=_own_ids(batch))
    table.write_load(batch, load)
    return table.read().select(*CONSUMOS_COLUMNS, "day")


def raw_archive_sink(spark: SparkSession, tables_dir: str, token: str = "archive-batch") -> DataFrame:
    """Write the archived messages as one batch into an empty archive."""
    table = Table(spark, new_run_dir(spark, "raw_archive_sink"), ARCHIVE_TABLE_SCHEMA, "id", "timestamp").create()
    batch = read_table(spark, tables_dir, "message_archive").select("id", "timestamp", "data")
    table.write_load(batch, table.begin_load(token, 0, clock=F.lit(None), own_ids=_own_ids(batch)))
    return table.read().select("id", "timestamp", "data", "day")


def append_readings(table: Table, batch: DataFrame, token: str, after_id: int = 0) -> DataFrame:
    """Append ``batch`` (the six payload fields and, if known, ``event_ts``) to
    ``table`` as load ``token`` with fresh ids and one arrival time; return the
    stored rows.  Running again with the same token adds nothing."""
    if "event_ts" not in batch.columns:
        batch = batch.withColumn("event_ts", F.lit(None).cast("timestamp"))
    n = batch.count()
    load = table.begin_load(token, n, after_id=after_id)
    numbered = number_rows(batch.select(*PAYLOAD_FIELDS, "event_ts"), [], out="_n")
    rows = numbered.select(
        (F.lit(load.first_id) + F.col("_n") - 1).alias("id"),
        *PAYLOAD_FIELDS,
        load.ts().alias("ts"),
        "event_ts",
    )
    table.write_load(rows, load)
    return table.read_load(token)


def surrogate_id(spark: SparkSession, tables_dir: str, last_id: int = 0) -> DataFrame:
    """New ids for the stored readings taken as new rows in (ts, id) order,
    starting after ``last_id``."""
    rows = readings_scan(spark, tables_dir).select("id", "ts")
    numbered = number_rows(rows, [F.col("ts").asc_nulls_last(), F.col("id").asc_nulls_last()], out="_n")
    return numbered.select("id", (F.lit(int(last_id)) + F.col("_n")).alias("new_id"))


def history_backfill(spark: SparkSession, tables_dir: str, token: str = "history-backfill",
                     target: str | None = None) -> DataFrame:
    """Load meter history rows straight into the readings table, typed as
    the topic would type their replayed messages; ids follow measurement
    time (missing last).  A retried load with the same token adds nothing."""
    history = read_table(spark, tables_dir, "meter_history")
    return backfill_history(spark, history, token, target)


def backfill_history(spark: SparkSession, history: DataFrame, token: str = "history-backfill",
                     target: str | None = None) -> DataFrame:
    table = readings_table(spark, target or new_run_dir(spark, "history_backfill")).create()
    # Ids grow with the sorted partitions and may leave gaps: 2**33 are set
    # aside for each partition that the sort can produce.
    load = table.begin_load(token, int(spark.conf.get("spark.sql.shuffle.partitions")) << 33)
    ordered = typed_history(history).orderBy(F.col("event_ts").asc_nulls_last())
    rows = ordered.select(
        (F.lit(load.first_id) + F.monotonically_increasing_id()).alias("id"),
        *PAYLOAD_FIELDS,
        load.ts().alias("ts"),
        "event_ts",
    )
    table.write_load(rows, load)
    return table.read_load(token).select(*READINGS_COLUMNS)


def direct_insert(spark: SparkSession, tables_dir: str, target: str | None = None,
                  token: str = "direct-insert") -> DataFrame:
    """Apply the recorded direct insert calls: store each valid body with a
    new id (after every stored id, increasing with request_id), and give
    every call a status: 201 stored, 400 no or empty JSON, 500 invalid."""
    last = _consumos(spark, tables_dir).agg(F.max("id")).first()[0] or 0
    return insert_requests(spark, read_table(spark, tables_dir, "insert_requests"), token, last, target)


def insert_requests(spark: SparkSession, requests: DataFrame, token: str, last: int = 0,
                    target: str | None = None) -> DataFrame:
    """Apply the insert calls in ``requests`` as load ``token``, with ids after
    ``last``.  Calls of another token are added; the same token adds nothing."""
    prepare_session(spark)
    table = readings_table(spark, target or new_run_dir(spark, "direct_insert")).create()
    checked = insert_statuses(requests).persist()
    try:
        bounds = checked.where("status = 201").agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi")).first()
        lo, hi = bounds["lo"], bounds["hi"]
        reserve = (hi - lo + 1) if lo is not None else 0
        load = table.begin_load(token, reserve, after_id=last)
        new_id = F.lit(load.first_id) + F.col("request_id") - F.lit(lo if lo is not None else 0)
        stored = checked.where("status = 201").select(
            new_id.alias("id"),
            *PAYLOAD_FIELDS,
            F.col("received_at").alias("ts"),
            F.lit(None).cast("timestamp").alias("event_ts"),
        )
        table.write_load(stored, load)
        return checked.select(
            "request_id", "status", F.when(F.col("status") == 201, new_id).alias("id"), *PAYLOAD_FIELDS
        )
    finally:
        checked.unpersist()


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic as one batch and return the reject table: every
    record that cannot be stored, with its text, reason and position."""
    run = new_run_dir(spark, "rejected_records")
    targets = IngestTargets(readings=readings_table(spark, f"{run}/readings"),
                            rejects=rejects_table(spark, f"{run}/rejects")).create()
    ingest_batch(spark, read_table(spark, tables_dir, "topic_messages"), targets, "topic-batch")
    return targets.rejects.read().select("partition", "offset", "value", "reason", "ts", "day")


def reject_recovery(spark: SparkSession, tables_dir: str, target: str | None = None, token: str = "reject-recovery") -> DataFrame:
    """Recover rejected messages and insert calls that use earlier message forms:
    store them as readings, and keep the others as rejects with their reason.  The
    same ``token`` stores nothing again."""
    run = target or new_run_dir(spark, "reject_recovery")
    readings, rejects = readings_table(spark, f"{run}/readings").create(), rejects_table(spark, f"{run}/rejects").create()
    outcome = recover_rejects(read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "insert_requests")).persist()
    try:
        append_readings(readings, outcome.where("reason is null"), token)
        # Rejects have no ids; they arrive with the readings of the same load.
        stamp = readings.begin_load(token, 0)
        kept = outcome.where("reason is not null").select("partition", "offset", F.col("text").alias("value"), "reason", stamp.ts().alias("ts"))
        rejects.write_load(kept, Load(token, stamp.ts_micros, 0, 0))
    finally:
        outcome.unpersist()
    record = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return outcome.select("source", record.alias("record"), "reason", *PAYLOAD_FIELDS, "event_ts")


def battery_sizing(spark: SparkSession, tables_dir: str, capacities: Sequence[float] = CAPACITIES) -> DataFrame:
    """Grid energy that home batteries of several sizes would save each solar house,
    from the readings of all sources."""
    sources = [read_table(spark, tables_dir, name) for name in ("meter_history", "message_archive", "topic_messages")]
    return simulate_batteries(consolidate_readings(*sources), capacities)


def reading_consolidation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge history exports, archived messages and the topic into one table, a
    single reading per house and measurement time, laid out by measurement day."""
    sources = [read_table(spark, tables_dir, name) for name in ("meter_history", "message_archive", "topic_messages")]
    target = target or new_run_dir(spark, "reading_consolidation")
    merged = consolidate_readings(*sources)
    columns = merged.columns
    laid = merged.withColumn("day", utc_day(F.col("event_ts"))).repartitionByRange("day", "house")
    laid.write.mode("errorifexists").partitionBy("day").parquet(target)
    return spark.read.schema(laid.schema).parquet(target).select(*columns)
