"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.config import new_run_dir, prepare_session


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``, as scanned."""
    prepare_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that removes what :func:`materialize` wrote in this block,
    except for the newest table.  Call it once nothing reads the others any more."""
    written: list[str] = []

    def remove_spent() -> None:
        while len(written) > 1:
            path = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    token = _written.set(written)
    try:
        yield remove_spent
    finally:
        _written.reset(token)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    The files survive a lost executor and end the lineage, so that later steps
    neither repeat the work nor see different rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def training_row(doc_id: str = "doc_id"):
    """True for rows a model may learn from; the other fifth is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0
