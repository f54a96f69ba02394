"""Stored tables kept as Parquet datasets in one folder, one per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.config import prepare_session


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read the dataset ``name`` below ``tables_dir``, as scanned.

    A table kept in one file with few row groups is scanned by few tasks;
    ``partitions`` spreads its rows over that many, at the cost of a shuffle.
    """
    prepare_session(spark)
    table = spark.read.parquet(table_path(tables_dir, name))
    return table.repartition(partitions) if partitions else table
