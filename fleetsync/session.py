"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC clock, adaptive execution with skew splitting,
# and a shuffle width sized by the caller.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
}

# Local runs read small files: split them finely so every core gets a share
# of the JSON work. Clusters keep Spark's split size (or lower it moderately
# for the attempts table, whose bodies cost far more CPU than their bytes).
LOCAL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": str(2 * 1024 * 1024),
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Build a local session with the settings the jobs expect (tests, laptops)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fleetsync")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **LOCAL_SPLIT_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a private scratch folder, since all its
    executors share one machine; a cluster session without one is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder or not required:
        return folder
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetsync-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "No shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder every executor can read and write."
    )


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_folder(spark).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back, cutting its lineage.

    For small intermediate results that a plan reads more than once (a run's
    updates feed both the touched-month set and the merge): the expensive
    subplan then runs once, and a lost executor re-reads the files instead of
    recomputing it.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)
