"""Session settings the jobs are designed for, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that let Spark re-plan joins from runtime sizes, split skewed shuffle partitions
# and merge small ones. They are recommendations; every job is correct without them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings of RECOMMENDED_CONF on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that cut lineage or keep a store without being given a folder write below it. It must be
    set on the session (for example through spark.checkpoint.dir at startup).
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder, for one job's own output."""
    return f"{shared_dir(spark).rstrip('/')}/roomledger-{label}-{uuid.uuid4().hex}"
