"""Batch jobs.  Each job takes the session and the folder holding the stored
tables (one Parquet dataset per name) and returns a DataFrame; jobs that
must write first put their output below ``spark.checkpoint.dir``."""
