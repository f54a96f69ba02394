"""Erasing one household from the stored tables.

Only days that hold rows of the house are rewritten.  Their other rows are first
copied to a staging folder (a table cannot be overwritten while it is read) and then
replace the day's loads, each under its own load id.  The rows themselves, and all
other days, stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatio.config import new_run_dir, prepare_session
from vatio.functions import json as J
from vatio.functions.text import canonical_house_id
from vatio.sinks.store import Table

# A key id_casa in any case with a string or number, in compact JSON text.  Quotes
# inside strings are escaped there, so text that only looks like a key can't match.
HOUSE_VALUE = r'(?i)"id_casa":("(?:[^"\\]|\\.)*"|-?[0-9][0-9.e+-]*)'


def reading_of(house: str) -> Column:
    """Whether a stored reading is of ``house``, ids compared in canonical form."""
    return F.coalesce(canonical_house_id(F.col("id_casa")) == canonical_house_id(F.lit(house)), F.lit(False))


def message_of(house: str) -> Column:
    """Whether an archived message names ``house``: a key ``id_casa``, in any case and
    at any depth, whose value is a string or number that matches."""
    def names(found: Column) -> Column:
        value = J.parse(found)
        return canonical_house_id(J.type_text(value, J.json_type(value))) == canonical_house_id(F.lit(house))

    # Written back as text, keys are spelt without escapes or spaces.
    text = F.to_json(J.parse(F.col("data")))
    return F.coalesce(F.exists(F.regexp_extract_all(text, F.lit(HOUSE_VALUE), F.lit(1)), names), F.lit(False))


def erase_rows(table: Table, gone: Column) -> int:
    """Remove the rows of ``table`` for which ``gone`` is true; return their number."""
    spark = table.spark
    prepare_session(spark)
    # One row for each day and load that held the house.
    counts = table.read().groupBy("day", "load_id").agg(F.count_if(gone).alias("gone"), F.count(F.lit(1)).alias("held")).where("gone > 0").collect()
    if not counts:
        return 0
    days = sorted({r["day"] for r in counts})
    touched = F.col("day").isin(days) & F.col("load_id").isin(sorted({r["load_id"] for r in counts}))
    staged = new_run_dir(spark, "erasure")
    table.read().where(touched & ~gone).write.parquet(staged)
    (spark.read.schema(table.schema).parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "load_id").parquet(table.path))
    clear_loads(table, [(r["day"], r["load_id"]) for r in counts if r["gone"] == r["held"]])
    return sum(r["gone"] for r in counts)


def clear_loads(table: Table, loads: list[tuple]) -> None:
    """Remove all rows of the given (day, load id) pairs from ``table``."""
    if not loads:
        return
    spark, name = table.spark, f"vatio_erase_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    values = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in table.schema.fields if f.name not in ("day", "load_id"))
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (day, load_id) LOCATION '{table.path}' "
              "OPTIONS ('partitionOverwriteMode' 'static')")
    try:
        for day, load in loads:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (day = DATE '{day}', load_id = '{load}') SELECT {values} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def erase_house(readings: Table, archive: Table, house: str) -> dict[str, int]:
    """Erase ``house`` from both tables; return how many rows each lost.  Running it
    again erases nothing."""
    return {"readings": erase_rows(readings, reading_of(house)), "archive": erase_rows(archive, message_of(house))}
