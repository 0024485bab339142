"""Where jobs write: below the session's checkpoint folder, a new folder per run."""

from __future__ import annotations

from tierflow.session import shared_root, fresh_dir


def test_fresh_dirs_sit_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/tierflow/job-") and b.startswith(root + "/tierflow/job-")
