"""Session construction and the shared working folder.

Jobs that must write (purged tables, exports, streaming checkpoints,
incremental state) put their files under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a
lost executor never takes written state with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date and timestamp maths, adaptive
# execution to size shuffles and split skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that remember every order id keep them on disk instead of in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(app_name: str = "retailscope", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    A session on a local master with no folder set gets a fresh folder of its
    own, since one machine's disk is shared by all its tasks. On a cluster an
    unset folder is an error: a machine-local folder would lose its files
    with the executor that wrote them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and _is_local(spark):
        spark.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="retailscope-", dir=os.environ.get("TMPDIR", "/tmp")))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    path = str(path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"


def stable(df):
    """Materialise ``df`` in the shared folder and cut its lineage.

    Used where a result is read several times (counts, samples and the final
    plan of a distributed rank), so every read sees the same rows and the
    input is scanned once. The checkpoint lives on shared storage, so it
    survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
