"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings for the shop jobs: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "shopflow.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "shopflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the shop jobs' settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when neither the setting nor the context names one; jobs that cut
    lineage must run on a session that has it.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``shopflow.output.dir`` when set, else a ``shopflow`` folder inside the
    shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shopflow"


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for ``job`` under the output root."""
    return "/".join([output_root(spark), job, *[p.strip("/") for p in parts if p]])


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the output root."""
    return job_dir(spark, job, f"run-{os.getpid()}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    For intermediate tables that several branches of one plan read (per-buyer
    measures, distinct activity levels, user-item pairs): the branches then
    read the stored rows instead of each repeating the scan and shuffles
    that produced them, and a lost executor costs a re-read, not a
    recomputation from the raw log.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
