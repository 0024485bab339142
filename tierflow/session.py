"""Where jobs keep the tables and checkpoints they write.

Every job that stores a table or a streaming checkpoint writes below one shared root, taken
from the session's ``spark.checkpoint.dir`` setting, so that all executors of a cluster see
the same files. A local session without that setting gets a fresh temporary folder, which is
then registered as the checkpoint folder of the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master the setting may be missing; a new temporary folder is then created and
    set as the checkpoint folder. On a cluster a missing setting is an error, since a folder
    on one machine is not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_KEY} to a folder that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="tierflow-")
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared root, for one run of one job."""
    return f"{shared_root(spark)}/tierflow/{label}-{uuid.uuid4().hex[:12]}"
