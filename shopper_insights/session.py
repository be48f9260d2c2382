"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for; a cluster submission may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shopper-insights", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read, never
    invented. Only a local-mode session without the setting gets a folder of
    its own, which is also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="shopper-insights-")
    context.setCheckpointDir(folder)
    return folder


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for this library's tables."""
    return "/".join([shared_root(spark), "shopper_insights", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this run."""
    return shared_folder(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``Dataset.checkpoint()`` has a folder and return it."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(spark, "checkpoints"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there, computed once.

    The rows are cached while the checkpoint is written, since writing an
    uncached plan would compute it a second time; the cache is dropped once the
    files exist. A lost executor then rereads the files instead of recomputing
    the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
