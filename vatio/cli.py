"""Command line for running the jobs with ``spark-submit``.

Ship the package (``zip -r vatio.zip vatio``) and submit this file:

    spark-submit --py-files vatio.zip vatio/cli.py ingest --kind typed --brokers host:9092 \
        --topic meter-readings --readings s3://lake/readings --rejects s3://lake/rejects \
        --checkpoint s3://lake/ckpt/typed --trigger "1 minute"
    spark-submit --py-files vatio.zip vatio/cli.py report daily_house_energy \
        --tables s3://lake/tables --out s3://lake/reports/daily
    spark-submit --py-files vatio.zip vatio/cli.py backfill --history s3://landing/history \
        --readings s3://lake/readings --token 2025-03
    spark-submit --py-files vatio.zip vatio/cli.py compact --readings s3://lake/readings --days 2025-03-01

``python -m vatio.cli ...`` works the same where PySpark is installed.  The
session comes from ``spark-submit``; it must name a shared
``spark.checkpoint.dir`` for the jobs that stage data.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from vatio.config import checkpoint_root, prepare_session
from vatio.plans import history_jobs, readings_reports, store_jobs, topic_reports
from vatio.schema import READINGS_TABLE_SCHEMA
from vatio.sinks.compaction import compact_loads
from vatio.sources.history import read_history_csv
from vatio.sources.topic import TopicSource
from vatio.streaming import ingest

# Batch reports that take (spark, tables_dir) and return a DataFrame.
REPORTS = {
    name: fn
    for module in (topic_reports, readings_reports, history_jobs)
    for name, fn in vars(module).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
}
REPORTS.update(
    {
        "readings_scan": store_jobs.readings_scan,
        "time_range_filter": store_jobs.time_range_filter,
        "range_read": store_jobs.range_read,
        "range_read_errors": store_jobs.range_read_errors,
        "raw_archive_scan": store_jobs.raw_archive_scan,
        "archive_to_readings": store_jobs.archive_to_readings,
        "response_projection": store_jobs.response_projection,
        "json_encode": store_jobs.json_encode,
    }
)


def _source(args) -> TopicSource:
    return TopicSource(
        topic=args.topic,
        brokers=args.brokers,
        path=args.topic_path,
        max_records_per_batch=args.max_records,
        min_partitions=args.min_partitions,
    )


def run_ingest(spark: SparkSession, args) -> None:
    kw = {"available_now": args.trigger == "available-now",
          "processing_time": None if args.trigger == "available-now" else args.trigger}
    if args.kind == "typed":
        q = ingest.run_typed_ingest(spark, _source(args), args.readings, args.rejects, args.checkpoint, **kw)
    elif args.kind == "raw":
        q = ingest.run_raw_archive(spark, _source(args), args.archive, args.checkpoint, **kw)
    else:
        q = ingest.run_dual_ingest(spark, _source(args), args.readings, args.rejects, args.archive,
                                   args.checkpoint, **kw)
    q.awaitTermination()


def run_report(spark: SparkSession, args) -> None:
    df = REPORTS[args.name](spark, args.tables)
    df.write.mode("errorifexists").format(args.format).save(args.out)


def run_backfill(spark: SparkSession, args) -> None:
    store_jobs.backfill_history(spark, read_history_csv(spark, args.history), args.token, args.readings)


def run_compact(spark: SparkSession, args) -> None:
    days = [date.fromisoformat(d) for d in args.days] if args.days else None
    compact_loads(spark, args.readings, READINGS_TABLE_SCHEMA, f"{checkpoint_root(spark)}/vatio/compaction",
                  target_files=args.files, days=days)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="vatio", description="Meter reading jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    i = sub.add_parser("ingest", help="stream the topic into the tables")
    i.add_argument("--kind", choices=["typed", "raw", "dual"], default="typed")
    i.add_argument("--brokers", default="localhost:9092")
    i.add_argument("--topic", default="meter-readings")
    i.add_argument("--topic-path", help="read a Parquet folder of topic records instead of a broker")
    i.add_argument("--max-records", type=int, default=5_000_000, help="records per micro-batch at most")
    i.add_argument("--min-partitions", type=int, help="Spark partitions per micro-batch at least")
    i.add_argument("--readings")
    i.add_argument("--rejects")
    i.add_argument("--archive")
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--trigger", default="available-now", help="available-now, or an interval such as '1 minute'")
    i.set_defaults(run=run_ingest)

    r = sub.add_parser("report", help="run a batch report and write it out")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
    r.add_argument("--out", required=True)
    r.add_argument("--format", default="parquet")
    r.set_defaults(run=run_report)

    b = sub.add_parser("backfill", help="load meter history CSV exports into the readings table")
    b.add_argument("--history", required=True, help="folder of CSV exports")
    b.add_argument("--readings", required=True)
    b.add_argument("--token", required=True, help="load token; a retry with the same token adds nothing")
    b.set_defaults(run=run_backfill)

    c = sub.add_parser("compact", help="merge each day's load folders into few files")
    c.add_argument("--readings", required=True)
    c.add_argument("--days", nargs="*", help="UTC days (yyyy-MM-dd); default all")
    c.add_argument("--files", type=int, default=1)
    c.set_defaults(run=run_compact)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = prepare_session(SparkSession.builder.appName(f"vatio-{args.command}").getOrCreate())
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
