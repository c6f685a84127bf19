"""Shared folders for the tables, checkpoints and staging areas a job writes.

Jobs write under the cluster's shared checkpoint folder, which the session
names in ``spark.checkpoint.dir``. Each run takes a new sub-folder of its own,
so runs never clear or overwrite each other's files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_SETTING = "ledgerline.local.workdir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is taken and set as the checkpoint folder. On a cluster the setting
    is required, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    chosen = spark.conf.get(_LOCAL_SETTING, None)
    if chosen:
        return chosen
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    chosen = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(chosen + "/checkpoints")
    spark.conf.set(_LOCAL_SETTING, chosen)
    return chosen


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for what one step needs only while it runs; it is removed afterwards."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
