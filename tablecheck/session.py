"""Session helpers: recommended settings and the shared work folder.

Jobs that must survive the loss of an executor cut their lineage by writing
intermediate tables (or stream checkpoints) to a folder every node can read.
That folder is the one the cluster names in ``spark.checkpoint.dir``; it is
read from the running session and never invented on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a validation job wants on any cluster: adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting for hot keys),
# UTC timestamps, and RocksDB for streaming state (replay keys, open windows),
# which keeps state on local disk instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Target bytes per shuffle partition and per scan split on a large cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes``: enough initial shuffle
    partitions that each holds about ``PARTITION_BYTES`` (adaptive execution merges
    the small ones at run time), and scan splits of the same size."""
    partitions = max(1, -(-int(input_bytes) // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    }


_LOCAL_ROOTS: dict[int, str] = {}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings above to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` from the session's configuration, then the
    context's checkpoint folder. Only a local-mode session without either gets
    a fresh folder of its own (and it becomes that session's checkpoint dir).
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "intermediate tables and stream checkpoints"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="tablecheck-")
        sc.setCheckpointDir(root)
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one intermediate table."""
    return f"{work_root(spark)}/tablecheck/scratch/{name}-{uuid.uuid4().hex}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Each query that runs inside gives back the disk of its shuffles when it ends. Otherwise Spark keeps them
    until the driver happens to collect garbage, so those of all steps of a job add up."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


# Version of the layout of job folders: a layout change gets new folders instead of
# reading state that an earlier layout wrote.
LAYOUT_VERSION = "5"


def stable_path(spark: SparkSession, job: str, *identity: str) -> str:
    """A folder path that is the same for every run of ``job`` on the same inputs.

    Streams and incremental loads keep their progress here, so a rerun or a
    restart after a failure resumes instead of starting over.
    """
    digest = hashlib.sha1("\x00".join((LAYOUT_VERSION, *identity)).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/tablecheck/jobs/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of a single file ("" for a folder or a missing path):
    part of a job's identity when its input is one file that may be replaced whole."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return ""
    status = fs.getFileStatus(hpath)
    return "" if status.isDirectory() else f"{status.getLen()}:{status.getModificationTime()}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` (a parquet file or folder) in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
