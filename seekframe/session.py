"""The shared work folder.

Jobs that save tables, progress records or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared by all executors. When the setting is missing and Spark runs in local
mode (tests, a laptop), a fresh temporary folder serves the session instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``).

    Without that setting, the checkpoint folder the context already has is
    used; only a local session gets a new one.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="seekframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared work folder for one output."""
    return f"{shared_dir(spark)}/seekframe/{name}/{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    """Hadoop's file system for a path, so that any scheme works, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder, not a file."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table's write to ``path`` was completed, not only begun."""
    return path_exists(spark, f"{path}/_SUCCESS")
