"""Session settings and the shared folder that jobs write their state to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library is planned for: UTC rendering of broker
# time stamps, adaptive execution (partition coalescing and skew-join
# splitting at run time) and Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "eventflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the cluster's shared folder.

    The root is the folder the cluster names in ``spark.checkpoint.dir`` (or
    one set with ``SparkContext.setCheckpointDir``); it must be storage every
    executor can reach.  A local session that has none uses its warehouse folder;
    on a cluster that is an error, since executors may not share that folder.
    """
    root = _checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_eventflow_checkpoints")
        root = _checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
