"""Session helpers: a configured session and per-run scratch folders.

Jobs that must write intermediate results (streaming checkpoints, lake
folders, snapshots, report folders) put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. When that is unset and Spark runs
in local mode, a fresh local folder is created and set for the session; on a
cluster an unset checkpoint folder is an error, since a machine-local folder
would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "airq", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC, AQE and no UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up in local mode when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="airq-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/airq/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI for a bare local path; other URIs unchanged."""
    return path if "://" in path or path.startswith("file:") else "file://" + os.path.abspath(path)
