"""Session settings and shared storage locations.

Jobs read the shared folder for intermediate tables from the session setting
``spark.checkpoint.dir``; a cluster names it once for every job.  Nothing here
chooses a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "ledgerline.output.dir"

# Settings a job relies on; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the adaptive-execution and time-zone settings where the session has none."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; required for lineage cuts and streams."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for intermediate tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the session's shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write their result tables under.

    ``ledgerline.output.dir`` when set, else a folder inside the shared checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/ledgerline-output"


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def write_reports(reports: dict[str, DataFrame], path: str) -> None:
    """Write each report as a table of its name under ``path``, in place of an earlier run's."""
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{path}/{name}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that starts there.

    Used inside iterative jobs (boosting rounds) so plans and recomputation after a lost
    executor stay short.  Reliable checkpoints survive executor loss; local ones do not.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def right_size(df: DataFrame, rows: int, row_bytes: int = 1_000) -> DataFrame:
    """The table in partitions of about 64 MB, for iterative fits that will scan it many times.

    Each solver iteration is a Spark job with one task per partition, so a few hundred rows
    spread over many partitions would pay the task overhead many times per iteration.
    """
    return df.repartition(max(1, -(-rows * row_bytes // 64_000_000)))
