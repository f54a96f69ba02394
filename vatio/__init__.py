"""vatio: Spark jobs for household electricity and solar meter readings.

Meter history exports (CSV) and live JSON messages from a topic are decoded,
validated and typed, stamped with an id and an arrival time, and stored in
arrival-day partitioned Parquet tables next to a raw archive of the messages.
Reports over the stored readings are plain DataFrame plans.

Layout:
    functions/  column expressions (JSON typing, time parsing, house ids)
    sources/    readers (topic, CSV history, stored tables)
    sinks/      retry-safe writers (readings table, archive, rejects, topic)
    operators/  DataFrame -> DataFrame transformations
    plans/      batch jobs that take (spark, tables_dir) and return a DataFrame
    streaming/  Structured Streaming jobs over the topic
"""

__all__ = ["config", "schema"]
