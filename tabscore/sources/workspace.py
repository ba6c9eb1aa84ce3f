"""Where jobs keep what they write: models, reports, side tables, stream sinks and
stream checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that outputs survive the loss of any executor and
are visible from every node. Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT = "tabscore"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions when absent)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tabscore-")
    sc.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for a model registry entry."""
    return posixpath.join(checkpoint_root(spark), _ROOT, *parts)


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never reused path under the shared folder for one run of a job."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a table's files (recursively), their sizes and modification times.

    Used to key saved artifacts to the exact input they were learned from.
    """
    import hashlib

    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        s = files.next()
        parts.append(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
