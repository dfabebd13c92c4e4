"""Session settings and shared storage locations for meterline jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every meterline job relies on. Times are wall clock without a zone,
# so the session zone is UTC: then no daylight-saving shift touches durations.
# Adaptive execution sizes shuffle partitions from measured data (start from a
# generous spark.sql.shuffle.partitions and let it coalesce), splits skewed
# join partitions, and turns joins with a measured-small side into broadcasts.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(app: str = "meterline", master: str | None = None, conf: dict | None = None):
    """A session with the job settings; the caller's settings win over the defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_wall_clock(spark)
    return spark


def use_wall_clock(spark: SparkSession) -> None:
    """Read and write zone-less trip times as wall clock (session zone UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by spark.checkpoint.dir.

    When the session names none (a local run), a fresh folder is made and
    registered as the checkpoint folder, so later calls agree. On a cluster the
    setting is required, since executors do not see the driver's own folders.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for one run's tables."""
    return f"{shared_dir(spark)}/meterline/{name}-{uuid.uuid4().hex[:12]}"
