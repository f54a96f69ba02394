"""Direct insert calls: the status each call gets.

400 when the body is missing, not JSON, or a falsy JSON value (null,
false, 0, "", [] or {}); otherwise 500 when it is not a storable reading
(not an object, a required key missing, a value that cannot be typed);
else 201.  The measurement time is not read from insert bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.functions import json as J
from vatio.operators.validation import settle, validate_messages
from vatio.schema import PAYLOAD_FIELDS


def insert_statuses(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``status`` and the six typed fields (null unless 201)."""
    checked = validate_messages(requests, body_col)
    work = checked.withColumn("_v", J.parse(F.col(body_col)))
    v = F.col("_v")
    t = J.json_type(v)
    falsy = (
        v.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | (J.is_number_type(t) & (F.try_variant_get(v, "$", "double") == 0))
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0)
        | (F.size(J.as_object(v)) == 0)
    )
    status = F.when(falsy, 400).when(F.col("reason").isNotNull(), 500).otherwise(201).cast("int")
    keep = [c for c in checked.columns if c not in PAYLOAD_FIELDS]
    ok = status == 201
    return settle(work, keep, [status.alias("status"), *[F.when(ok, F.col(c)).alias(c) for c in PAYLOAD_FIELDS]])
