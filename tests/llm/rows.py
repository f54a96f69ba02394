"""Small document tables with odd rows.  All texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

# The last columns carry names that the operators use for their own columns.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "`row` string, `key` int, `size` string, `shard` string, `draw` string, `score` string, `toxicity` string"
)


def documents(spark: SparkSession, texts: list, ids: list | None = None, sources: list | None = None) -> DataFrame:
    rows = []
    for i, text in enumerate(texts):
        source = sources[i] if sources else f"s{i % 3}"
        rows.append((ids[i] if ids else i, text, "en", source, len(text or ""), "r", 1, "x", None, "d", "s", "t"))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


def odd_texts() -> list:
    """Nulls, empty and blank texts, copies, near copies, one very long text."""
    base = words(1, 80)
    near = base.replace(base.split()[40], "changed", 1)
    return [
        None, "", "  \n", None, base, base, base.replace(" ", "\n"), near, words(2, 80), "One two", "one  TWO",
        "é日本\u2028x " * 5, words(3, 30_000), base + " " + words(4, 60), words(5, 3), "a",
    ]
