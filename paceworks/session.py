"""Session helpers: a session configured for the jobs, and the shared folder.

Jobs that persist tables or checkpoint streams write under the folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local folder; callers (or tests) set that setting when it is unset.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

SESSION_ZONE = "UTC"


def build_session(master: str | None = None, app_name: str = "paceworks",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Timestamps are stored in UTC and all date derivations assume a UTC
    session zone; adaptive execution re-plans joins and coalesces
    partitions at run time.  Coalesced partitions keep at least 256 KB
    (Spark's floor is 1 MB): several stages multiply rows after reading a
    small shuffle, and a lower floor keeps them on more cores.  On a large
    cluster the coalescing target is the shuffle size over the default
    parallelism, far above either floor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", SESSION_ZONE)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256KB")
               .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def use_shared_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Name ``folder`` as the checkpoint folder unless the session names one."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(folder)
        return shared_dir(spark)


def require_utc(spark: SparkSession) -> None:
    """Fail fast when the session zone would shift calendar dates."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        raise ValueError(
            f"session time zone is {zone!r}; set spark.sql.session.timeZone=UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none, rather than falling back to a
    folder only one machine can see.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for tables and checkpoints")
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables, below the shared folder."""
    return posixpath.join(shared_dir(spark), "paceworks", *parts)


def source_job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A folder for what one job keeps of one source, so that two sources never mix."""
    return job_dir(spark, job, hashlib.sha256(source_dir.encode()).hexdigest()[:16])
