"""Session helpers: building a session for local runs and finding shared scratch space.

Every job that cuts lineage or keeps streaming state writes under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on storage every
executor can reach; a machine-local temporary folder would lose data when an
executor goes away. Only a session on a local master may do without the setting: it
then gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CONF = "spark.sql.shuffle.partitions"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def local_session(app: str = "tidecast", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC clock, AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session on a local master that names none gets a new local folder. On a cluster
    that is an error, because executors don't share local folders.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidecast-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/tidecast/{name}/{uuid.uuid4().hex}"


def start_available(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that processes what is available and then stops, with at most two tasks per core for shuffles and file listings.

    Adaptive execution doesn't merge small partitions of a stateful stream, and each has a state
    store that every batch opens and commits. For short scheduled runs the usual 200 partitions
    cost far more than the data. A stream with state keeps the number that it began with.

    A file stream lists the new files of a batch, and after a restart those of the batch before,
    usually in a task for each file. It reads that setting while it runs, so the session keeps it.
    """
    most = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_CONF, str(min(int(spark.conf.get(LISTING_CONF)), most)))
    usual = spark.conf.get(SHUFFLE_CONF)
    spark.conf.set(SHUFFLE_CONF, str(min(int(usual), most)))
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_CONF, usual)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session, once per application.

    Grouped-map stages run library functions on the executors; when the package is
    not installed there, it is zipped on the driver and sent with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidecast-py-")
    archive = os.path.join(folder, "tidecast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
