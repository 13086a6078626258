"""Session settings and the shared folder that jobs write their state to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; skew handling splits a hot key.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # An event that names a member twice is still an event; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "chunkwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, materialised retry rounds and job outputs that have no
    explicit path go below it. It must be visible to every executor (HDFS, S3,
    a shared mount), so it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or `fallback` when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Let Python workers started by this session import this package.

    On a local master the package folder is put on the workers' path. On a
    cluster install the package on the executors (or pass it with --py-files)
    as with any other Python dependency.
    """
    import os

    import chunkwise

    parent = os.path.dirname(os.path.dirname(os.path.abspath(chunkwise.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join([parent, *paths])


def spread(df, partitions: int | None = None):
    """Deal rows evenly to `partitions` tasks (default: the session's shuffle partitions).

    Model calls and the search kernel cost far more than moving their input, which may
    come from a few large files.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def few_tasks(df, scans: int = 1):
    """`df` in one to three partitions per core, or in fewer if it is read by several `scans` at once.

    For tasks that each keep the k best rows of every query: with fewer, cores are idle; with
    more, what they keep together grows with the number of files instead of the queries.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    most = max(cores, 3 * cores // scans)
    return spread(df) if partitions < cores else df.coalesce(most) if partitions > most else df
