"""Session helpers: a shared work folder for checkpoints, side outputs and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage that every executor and the driver can reach, so a missing
    setting is an error there. In local mode, where all of Spark runs in one process, a new temporary
    folder takes its place.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="petrel-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs "
            "that write side outputs or keep stream state"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system so that any URI scheme works."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, through the Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create a file in one step; an existing one is an error."""
    hpath, fs = _hadoop_path(spark, path)
    fs.create(hpath, False).close()


def ensure_writable(spark: SparkSession, path: str, overwrite: bool) -> str:
    """Fail when ``path`` exists and ``overwrite`` is false; return the write mode to use."""
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"output path exists: {path}; pass overwrite=True to replace it")
    return "overwrite" if overwrite else "errorifexists"
