"""Stateful streams over accepted topic records.

Two patterns:

* A keyed table (dedup): each batch adds the keys that the table doesn't have,
  compared on the measurement days of the batch only, however late they are.

* Running totals kept in a table (reject counts, arrival rate, daily energy,
  latest reading per house): each micro-batch writes its own partial
  aggregate as one load (``foreachBatch``, overwrite of that load only), and
  readers merge the partials.  A replayed batch rewrites its own partial, so
  totals never double; the per-batch partials are small (one row per key
  touched) and merge with a map-side combined aggregate.  Every
  ``ROLLUP_EVERY`` batches the partials are rolled up and a new epoch
  begins, so readers merge one roll-up and one epoch of partials.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vatio.config import prepare_session
from vatio.functions.text import canonical_house_id
from vatio.functions.times import utc_day, utc_minute
from vatio.operators.energy import clean
from vatio.operators.validation import validate_records
from vatio.schema import PAYLOAD_FIELDS
from vatio.sources.topic import TopicSource
from vatio.streaming.ingest import load_tag


def accepted_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Validated records of the topic stream that are storable readings with
    a house and a measurement time."""
    v = validate_records(source.read_stream(spark))
    return v.where(F.col("reason").isNull() & F.col("id_casa").isNotNull() & F.col("event_ts").isNotNull())


# ------------------------------------------------------------ keyed tables


DEDUP_COLUMNS = ["id_casa", "event_ts", *PAYLOAD_FIELDS[1:]]


def start_dedup(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Store each (house, measurement time) once, also when it comes late.

    The table is partitioned by measurement day and batch.  A batch reads the
    stored keys of its own days and adds what is new; when run again, it
    replaces what it wrote.  Read it with :func:`read_dedup`."""
    prepare_session(spark)
    rows = accepted_stream(spark, source).select(*DEDUP_COLUMNS)
    schema = rows.withColumn("event_day", F.lit(None).cast("date")).withColumn("load_id", F.lit("")).schema
    spark.createDataFrame([], schema).write.mode("append").partitionBy("event_day", "load_id").parquet(path)
    tag = load_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        load = f"{tag}-{batch_id:012d}"
        key = ["event_day", "id_casa", "event_ts"]
        # Kept, so that the batch is validated once for its days and its rows.
        rows = batch.withColumn("event_day", utc_day(F.col("event_ts"))).dropDuplicates(key).persist()
        try:
            # One row for each day in the batch.
            days = [r["event_day"] for r in rows.select("event_day").distinct().collect()]
            stored = batch.sparkSession.read.schema(schema).parquet(path).where(F.col("event_day").isin(days) & (F.col("load_id") != load))
            new = rows.join(stored.select(*key), key, "left_anti").withColumn("load_id", F.lit(load))
            (new.select(*schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_day", "load_id").parquet(path))
        finally:
            rows.unpersist()

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_dedup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DEDUP_COLUMNS)


# --------------------------------------------------- totals kept in tables
#
# Layout below a totals folder:
#   partials/epoch=<n>/load_id=<tag>-<batch>/  partial aggregate of one batch
#   rollups/n=<n>/                             everything up to epoch n, merged
#   rollups_done/                              (n, upto): finished roll-ups, with
#                                              the last batch of each checkpoint
#   schema/                                    no rows, only the partials' columns
# A roll-up every ROLLUP_EVERY batches merges the previous roll-up with the
# epoch's partials and opens the next epoch.  Readers read the latest
# roll-up and the partials of the current epoch only, so reading (and
# listing) stays bounded however long the stream has run.

# Batches between roll-ups of a totals table.
ROLLUP_EVERY = 100


@dataclass(frozen=True)
class Totals:
    """A running-totals table: ``partial`` turns one batch into partial
    rows; ``merge`` combines any number of partial (or merged) rows into
    merged rows of the same schema (it must be associative)."""

    path: str
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def partials(self, epoch: int) -> str:
        return f"{self.path}/partials/epoch={epoch}"

    def rollup(self, n: int) -> str:
        return f"{self.path}/rollups/n={n}"

    @property
    def done(self) -> str:
        return f"{self.path}/rollups_done"


def _last_rollup(spark: SparkSession, totals: Totals, tag: str = "") -> tuple[int, str | None]:
    """The epoch after the latest finished roll-up, and the last batch of
    the checkpoint ``tag`` that any roll-up holds."""
    done = spark.read.schema("n long, upto string").parquet(totals.done)
    row = done.agg(F.max("n").alias("n"), F.max(F.when(F.col("upto").startswith(f"{tag}-"), F.col("upto"))).alias("upto")).first()
    return int(row["n"] or 0), row["upto"]


def _partials(spark: SparkSession, totals: Totals, epoch: int) -> DataFrame:
    """One epoch's partials; the stated columns let an empty folder be read."""
    columns = spark.read.parquet(f"{totals.path}/schema").schema
    return spark.read.schema(columns).parquet(totals.partials(epoch))


def _merged(spark: SparkSession, totals: Totals, epoch: int) -> DataFrame:
    rows = _partials(spark, totals, epoch).drop("load_id")
    if epoch > 0:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(totals.rollup(epoch)))
    return totals.merge(rows)


def read_totals(spark: SparkSession, totals: Totals) -> DataFrame:
    """The merged totals: the latest roll-up plus the current epoch."""
    return _merged(spark, totals, _last_rollup(spark, totals)[0])


def _start_totals(spark: SparkSession, stream: DataFrame, totals: Totals, checkpoint: str,
                  available_now: bool = True, rollup_every: int = ROLLUP_EVERY,
                  after_write: Callable[[str], None] | None = None) -> StreamingQuery:
    tag = load_tag(checkpoint)
    # Create the folders (empty, with the partial schema) before the stream
    # starts, so readers never meet a missing table.
    schema = totals.partial(stream).withColumn("load_id", F.lit("")).schema
    spark.createDataFrame([], schema).write.mode("append").partitionBy("load_id").parquet(totals.partials(0))
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{totals.path}/schema")
    spark.createDataFrame([], "n long, upto string").write.mode("append").parquet(totals.done)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        load = f"{tag}-{batch_id:012d}"
        epoch, upto = _last_rollup(session, totals, tag)
        if upto is not None and load <= upto:
            return  # a replayed batch already inside a finished roll-up
        part = totals.partial(batch).withColumn("load_id", F.lit(load))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(totals.partials(epoch)))
        if (batch_id + 1) % rollup_every == 0:
            # A retried roll-up rewrites the same folders with the same rows.
            _merged(session, totals, epoch).write.mode("overwrite").parquet(totals.rollup(epoch + 1))
            session.createDataFrame([], schema).write.mode("append").partitionBy("load_id").parquet(
                totals.partials(epoch + 1))
            upto = _partials(session, totals, epoch).groupBy(F.substring_index("load_id", "-", 1)).agg(F.max("load_id").alias("upto"))
            # A batch without rows leaves no partial, so this one is named as well.
            upto = upto.select("upto").union(session.range(1).select(F.lit(load))).distinct()
            upto.select(F.lit(epoch + 1).cast("long").alias("n"), "upto").coalesce(1).write.mode("append").parquet(totals.done)
        if after_write is not None:
            after_write(load)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _outcomes(spark: SparkSession, source: TopicSource) -> DataFrame:
    return validate_records(source.read_stream(spark)).withColumn(
        "outcome", F.coalesce(F.col("reason"), F.lit("stored"))
    )


def reject_counts_table(path: str) -> Totals:
    """Records per outcome: stored, or the reject reason."""
    return Totals(
        path,
        lambda b: b.groupBy("outcome").agg(F.count(F.lit(1)).alias("records")),
        lambda r: r.groupBy("outcome").agg(F.sum("records").alias("records")),
    )


def start_reject_counts(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running totals of records per outcome (stored or a reject reason)."""
    prepare_session(spark)
    return _start_totals(spark, _outcomes(spark, source), reject_counts_table(path), checkpoint, **kw)


def read_reject_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_totals(spark, reject_counts_table(path))


def arrival_rate_table(path: str) -> Totals:
    """Records per arrival minute, stored and rejected."""
    return Totals(
        path,
        lambda b: b.groupBy(utc_minute(F.col("timestamp")).alias("minute")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reason").isNull()).alias("stored"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        ),
        lambda r: r.groupBy("minute").agg(*[F.sum(c).alias(c) for c in ("records", "stored", "rejected")]),
    )


def start_arrival_rate(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Records per arrival minute, stored and rejected."""
    prepare_session(spark)
    return _start_totals(spark, _outcomes(spark, source), arrival_rate_table(path), checkpoint, **kw)


def read_arrival_rate(spark: SparkSession, path: str) -> DataFrame:
    return read_totals(spark, arrival_rate_table(path))


def daily_energy_table(path: str) -> Totals:
    """Energy per house and measurement day."""
    sums = [F.sum("readings").alias("readings"), F.sum("consumo_kwh").alias("consumo_kwh"),
            F.sum("produccion_solar_kwh").alias("produccion_solar_kwh")]
    return Totals(
        path,
        lambda b: b.groupBy("id_casa", utc_day(F.col("event_ts")).alias("day")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(clean("consumo_kwh")).alias("consumo_kwh"),
            F.sum(clean("produccion_solar_kwh")).alias("produccion_solar_kwh"),
        ),
        lambda r: r.groupBy("id_casa", "day").agg(*sums),
    )


def start_daily_energy(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Energy per house and measurement day; late readings are merged into
    the day they belong to, however late."""
    prepare_session(spark)
    return _start_totals(spark, accepted_stream(spark, source), daily_energy_table(path), checkpoint, **kw)


def read_daily_energy(spark: SparkSession, path: str) -> DataFrame:
    return read_totals(spark, daily_energy_table(path))


_LATEST_COLS = ["event_ts", "partition", "offset"] + PAYLOAD_FIELDS[1:]


def _latest_order() -> Column:
    return F.struct("event_ts", "timestamp", "partition", "offset")


def _latest_of(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("timestamp", *_LATEST_COLS), _latest_order())
    return rows.groupBy("id_casa").agg(best.alias("r")).select("id_casa", "r.*")


def latest_table(path: str) -> Totals:
    """Each house's most recent reading by measurement time (ties: arrival
    time, partition, offset)."""
    return Totals(path, _latest_of, _latest_of)


def start_latest_per_house(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                           **kw) -> StreamingQuery:
    """Each house's most recent reading by measurement time.  A late record
    replaces the stored one only if it is newer."""
    prepare_session(spark)
    return _start_totals(spark, accepted_stream(spark, source), latest_table(path), checkpoint, **kw)


def read_latest_per_house(spark: SparkSession, path: str) -> DataFrame:
    return read_totals(spark, latest_table(path)).select("id_casa", *_LATEST_COLS)


QUARTER_US = 15 * 60 * 1_000_000


def _current_of(rows: DataFrame) -> DataFrame:
    """Of each house and quarter hour the reading measured last (ties: first arrival)."""
    order = F.struct("event_ts", -F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset"))
    best = F.max_by(F.struct("event_ts", "timestamp", "partition", "offset", "consumo_kwh", "produccion_solar_kwh"), order)
    return rows.groupBy("house", "quarter").agg(best.alias("r")).select("house", "quarter", "r.*")


def grid_load_table(path: str) -> Totals:
    """Each house's last reading before every quarter hour in which it sent one.  A
    row without a house holds the newest arrival time in ``event_ts``."""

    def partial(batch: DataFrame) -> DataFrame:
        counts = F.col("reason").isNull() & F.col("id_casa").isNotNull() & F.col("event_ts").isNotNull()
        columns = ["timestamp", "partition", "offset", "consumo_kwh", "produccion_solar_kwh"]
        readings = batch.where(counts).select(canonical_house_id(F.col("id_casa")).alias("house"), "event_ts", *columns)
        arrivals = batch.select(F.lit(None).cast("string").alias("house"), F.col("timestamp").alias("event_ts"), *columns)
        quarter = F.when(F.col("house").isNotNull(), F.ceil(F.unix_micros("event_ts") / F.lit(QUARTER_US)))
        return _current_of(readings.union(arrivals).withColumn("quarter", quarter))

    return Totals(path, partial, _current_of)


def start_grid_load(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """The grid's load per quarter hour from each house's latest reading.  A late
    reading corrects the quarter hours it belongs to."""
    prepare_session(spark)
    return _start_totals(spark, _outcomes(spark, source), grid_load_table(path), checkpoint, **kw)


def read_grid_load(spark: SparkSession, path: str, max_age_hours: float = 24) -> DataFrame:
    """Per quarter hour up to the newest arrival: houses with a reading less than
    ``max_age_hours`` old, and what their latest readings add up to."""
    rows = read_totals(spark, grid_load_table(path))
    newest = rows.where("house is null").agg(F.max(F.unix_micros("event_ts"))).first()[0]
    # A reading is current until the house's next one, or until it is too old.
    after = F.lead("quarter").over(Window.partitionBy("house").orderBy("quarter")) - 1
    too_old = F.ceil((F.unix_micros("event_ts") + int(max_age_hours * 3_600_000_000)) / F.lit(QUARTER_US)) - 1
    last = F.least(after, too_old, F.lit((newest or 0) // QUARTER_US))
    current = rows.where("house is not null").withColumn("last", last).where("last >= quarter")
    moments = current.withColumn("moment", F.explode(F.sequence("quarter", "last")))
    energy = [F.round(F.sum(F.when(F.abs(c) < float("inf"), clean(c))), 6).alias(c) for c in ("consumo_kwh", "produccion_solar_kwh")]
    return moments.groupBy(F.timestamp_micros(F.col("moment") * QUARTER_US).alias("moment")).agg(F.count(F.lit(1)).alias("houses"), *energy)
