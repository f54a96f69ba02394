"""Session settings and the shared work location.

Every job calls :func:`prepare_session` before it builds a plan, so that the
rules it relies on hold whatever session it is handed:

* timestamps are shown and truncated in UTC (days and hours are UTC days and
  hours of the stored instants);
* a JSON object with a repeated key keeps the last value, as JSON parsers in
  the producers do;
* adaptive execution is on, so shuffle partitions are coalesced or split at
  run time (skewed houses, tiny days).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write before they can answer (sinks, streams, compaction)
    put their tables and checkpoints below it, so that every executor sees
    them and a lost executor costs no data.  A cluster names this folder.
    Only a local-mode session (one machine, where a local folder is shared
    by every task) that names none gets a fresh temporary folder, recorded
    in the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="vatio-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/vatio/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint root (set at
    run time, so the SparkContext may not have picked it up yet)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/vatio/rdd")
    return root
