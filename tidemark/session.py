"""Session settings and the shared work folder.

Jobs that persist state (history tables, landing tables, stream checkpoints, published
warehouse runs) write below the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by all executors, so written tables survive the loss of any executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC session time, adaptive execution with skew-join
# splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Stream state that grows with the number of keys lies on the executors' disks, not in their heaps.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, conf[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    On a local master with no folder configured (unit tests) a private folder is created and
    registered; on a cluster an unset setting is an error, because a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams that start from now on keep their state in RocksDB; running and restarted ones keep theirs."""
    spark.conf.set(*STATE_STORE)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/tidemark/{purpose}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Jobs whose Python code runs on executors (the stateful stream functions) call this once per
    application; the zipped package is distributed by Spark with the job's other files.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = shutil.make_archive(os.path.join(archive_dir, "tidemark"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
