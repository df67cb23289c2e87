"""Session construction and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or stage intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage (HDFS, S3, ...); a machine-local temporary folder is only used in local mode when the
setting is absent, as in tests.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time, ANSI errors for real bugs, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast by measured size).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "tessera",
                shuffle_partitions: int | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults.

    ``shuffle_partitions`` should be sized so one shuffle partition holds roughly 128-256 MB at
    the target scale; AQE coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or an already set checkpoint folder).  Only in local mode,
    and only when nothing is configured, a fresh temporary folder is chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
        "so checkpoints and staged tables survive the loss of an executor")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below :func:`work_root` for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def release_unused(spark: SparkSession, pause: float = 0.0) -> None:
    """Let Spark delete the shuffle files and cached blocks that nothing refers to any more.

    It does so when the driver's memory is collected, which a driver with much free memory may put off
    until the disks are full.  Call this between large steps of one long job.

    Python tells Java only about once a second what it has dropped, so what was dropped just before may
    stay until the next call.  After the last step, ``pause`` for more than a second."""
    gc.collect()
    time.sleep(pause)
    spark.sparkContext._jvm.System.gc()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, which run caller functions.

    On a cluster the package is installed on the executors or passed with ``--py-files``; in
    local mode, when the driver runs from elsewhere, a zip of the package is added to the
    session once.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-py-"), "tessera.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate feeds several branches of a plan (a count table that is both
    ranked and summarised): the branches read the stored copy instead of recomputing it, and
    the lineage is cut, so a lost executor costs a re-read, not a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
