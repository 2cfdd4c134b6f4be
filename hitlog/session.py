"""Session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "hitlog", **conf: str) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone.

    Adaptive execution sizes shuffle partitions from runtime statistics and
    splits skewed join partitions, which matters for logs where one client
    or URL can carry a large share of all rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_shared(spark: SparkSession, path: str) -> None:
    """Refuse a warehouse that was left at its machine-local default on a
    cluster, where every executor would write to a disk of its own.  A path that
    was set on purpose may be a mounted share and is trusted."""
    sc = spark.sparkContext
    default = not sc.getConf().contains("spark.sql.warehouse.dir") and "spark-warehouse" in path
    if default and not sc.master.startswith("local"):
        raise ValueError(f"{path} is local to each machine; set spark.sql.warehouse.dir and spark.checkpoint.dir to shared storage")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a folder below the warehouse is used.  Jobs that must
    cut lineage write below it, so the data survives the loss of any executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is shared storage on a cluster, so a folder below it
        # is reachable from every executor as well.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    require_shared(spark, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/hitlog/{purpose}/{uuid.uuid4().hex}"
