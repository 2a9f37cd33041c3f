"""Spark session settings the jobs expect, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the models rely on: UTC wall clock, adaptive execution (runtime broadcast
# choice, partition coalescing and skew-join splitting), Arrow for pandas batches, and
# streaming state outside the executors' heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "mrrlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and published tables.

    It is the cluster's ``spark.checkpoint.dir`` when set; otherwise a folder under
    the session's warehouse location is registered as the checkpoint folder. On a
    cluster a warehouse on a machine's own disk is refused: other machines can't read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = f"{warehouse}/_mrrlens_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def stash(df, purpose: str):
    """Write ``df`` to a fresh folder under the work root and read it back.

    This cuts lineage like a checkpoint, computes the plan once (an eager checkpoint
    of an unpersisted plan computes it twice), and survives lost executors.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
