"""Session defaults and the shared work folder used for snapshots and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and ANSI arithmetic (so overflow raises instead of wrapping).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    # keyed stream state (seen event ids, remaining stock) lives on local disk, not the JVM heap
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "vitrine", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session with neither gets a fresh folder of its own, registered
    with ``setCheckpointDir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="vitrine-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one step of a job, made by whatever is written to it.

    All steps of an application lie below one folder of the shared checkpoint
    root, so that they can be removed or expire together.
    """
    return f"{checkpoint_root(spark)}/vitrine-work/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Write ``df`` as a parquet table under the shared checkpoint root and read it back.

    Cuts the lineage in one job (an eager ``checkpoint()`` of an unpersisted
    DataFrame computes it twice) and leaves a copy that survives the loss of
    any executor.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
