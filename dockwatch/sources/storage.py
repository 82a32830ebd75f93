"""Shared storage for job outputs, stream checkpoints and file operations.

Jobs that write (reports, exports, stream sinks and checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. A local session (one machine) without that
setting gets a fresh temporary folder, registered as its checkpoint folder.
File moves go through the Hadoop FileSystem API so they work on any
Hadoop-compatible store.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; created for a local session when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockwatch-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return posixpath.join(shared_root(spark), job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the files directly in ``folder`` ending in ``suffix``."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(jpath)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    )


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (same file system), creating the parent of ``dst``."""
    fs, jsrc = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def list_dirs(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders directly in ``folder`` starting with ``prefix``."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(jpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    )
