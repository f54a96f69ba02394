"""Readings recovered from rejected messages of earlier forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.operators.validation import records_text, validate_messages
from vatio.schema import PAYLOAD_FIELDS


def recover_rejects(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate all rejected topic records and insert calls again, accepting readings
    nested under ``data`` and upper-case keys.

    One row per reject: ``source`` (topic or insert), its ``partition`` and ``offset``
    (for a call, null and the request id), the ``text`` as sent, and the outcome:
    ``reason``, null if recovered, the typed fields and ``event_ts``.
    """
    place = ["source", "partition", "offset", "text"]
    topic = records_text(records).withColumn("source", F.lit("topic")).select(*place)
    inserts = requests.select(F.lit("insert").alias("source"), F.lit(None).cast("int").alias("partition"), F.col("request_id").alias("offset"), F.col("body").alias("text"))
    rejects = validate_messages(topic.unionByName(inserts)).where("reason is not null").select(*place)
    return validate_messages(rejects, earlier_forms=True).select(*place, "reason", *PAYLOAD_FIELDS, "event_ts")
