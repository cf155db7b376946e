"""Where jobs keep intermediate and published data, and small file-system helpers."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when not yet set.

    Jobs cut long lineages with reliable checkpoints there, so a lost executor never
    forces recomputation from the raw extracts.  Raises when no folder is configured:
    a machine-local default would not survive executor loss on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``transitlake.work.dir`` if set, else the checkpoint folder."""
    configured = spark.conf.get("transitlake.work.dir", None)
    return (configured or checkpoint_root(spark)).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def new_version_name() -> str:
    """Folder name of a new table version; names sort in creation order."""
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a file or folder a new path, which must not exist yet."""
    fs, old = _fs_and_path(spark, path)
    if not fs.rename(old, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_path)):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small text file, used as a durable commit marker."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Full paths of the versions below ``root`` whose write finished (``_SUCCESS`` present), oldest first."""
    out = []
    for name in list_children(spark, root):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(f"{root}/{name}")
    return out
