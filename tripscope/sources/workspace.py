"""Where jobs keep their outputs and intermediate tables.

Jobs write into a fresh folder per run under the shared folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster nothing is written to a
machine-local temporary folder, and no run reuses or removes another run's files.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``.

    A local session, whose tasks all run on this machine, gets a new
    temporary folder when it names none.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder (for example "
            "on HDFS or object storage) where jobs may keep their outputs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name no other run uses, under the shared work folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{work_root(spark)}/tripscope/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; other storage errors are raised."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if it does not exist."""
    files, target = _file_system(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(target)] if files.exists(target) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run made itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


def table_path(data_dir: str, table: str) -> str:
    """Path of a stored table ``table`` inside the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
