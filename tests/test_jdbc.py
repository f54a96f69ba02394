"""Reading stored readings from a database in parallel id ranges."""

import pytest

from vatio.plans.store_jobs import read_readings_jdbc


class RecordingReader:
    """Keeps what Spark's database reader is asked for; opens no database."""

    def jdbc(self, url, table, **options):
        return {"url": url, "table": table, **options}


class RecordingSession:
    def __init__(self, spark):
        self.conf = spark.conf
        self.read = RecordingReader()


def test_reads_in_parallel_ranges(spark):
    asked = read_readings_jdbc(RecordingSession(spark), "jdbc:some:db", lower=10, upper=5_000, partitions=8, user="reader")
    assert asked == {
        "url": "jdbc:some:db", "table": "consumos", "column": "id", "lowerBound": 10, "upperBound": 5_000,
        "numPartitions": 8, "properties": {"user": "reader"},
    }


def test_bounds_are_required(spark):
    with pytest.raises(TypeError):
        read_readings_jdbc(RecordingSession(spark), "jdbc:some:db")
    with pytest.raises(ValueError, match="in parallel"):
        read_readings_jdbc(RecordingSession(spark), "jdbc:some:db", lower=1, upper=1)
