"""Where jobs keep the tables and folders they write.

Jobs write under the shared folder the cluster names as its checkpoint
directory (``spark.checkpoint.dir``), never under a machine-local temporary
folder, so executors on every node see the same files and a lost executor's
work can be redone from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoWorkFolderError(RuntimeError):
    """The session names no shared checkpoint folder to write work tables into."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoWorkFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job``; a new one for every run unless ``run`` is given."""
    return f"{shared_root(spark)}/stowline/{job}/{run or uuid.uuid4().hex}"
