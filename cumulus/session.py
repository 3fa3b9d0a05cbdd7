"""Where jobs keep state and outputs: the cluster's shared checkpoint folder.

Jobs that write tables, checkpoints or stream state put them under the folder
named by the session's `spark.checkpoint.dir` (visible to every executor), in a
sub-folder per job and input, so that reruns resume their own state.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if the cluster names none."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    return path.rstrip("/")


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir())


def job_dir(spark: SparkSession, job: str, source_folder: str) -> str:
    """A stable folder for one job over one input folder (same input, same folder)."""
    digest = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/cumulus/{job}/{digest}"


def fresh_name(prefix: str) -> str:
    """A new, unique folder name for one write attempt."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
