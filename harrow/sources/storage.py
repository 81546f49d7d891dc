"""Where jobs keep the tables, checkpoints and stream progress they write.

Everything a job writes goes below the shared folder that the cluster names in
``spark.checkpoint.dir``, so that any executor, and a restarted job, can read it.
Only a local-mode session without that setting gets a private folder, created
once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder: the value of ``spark.checkpoint.dir``.

    The configured folder itself is used (not the per-application subfolder
    Spark creates below it for RDD checkpoints), so a job started again in a
    new application finds the progress and tables of the earlier one. Without
    the setting, a folder given to ``setCheckpointDir`` is used the same way. When
    neither is there and Spark runs in local mode, a new private folder
    is created for this application; on a cluster a missing setting is an
    error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = sc.applicationId
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    given = sc.getCheckpointDir()
    if given:
        return given.rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (HDFS, S3, a shared mount)"
        )
    folder = tempfile.mkdtemp(prefix="harrow-")
    _LOCAL_FALLBACK[key] = folder
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, which cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for job ``name`` below the shared folder.

    Stable across runs, so a restarted job finds its own progress and tables.
    """
    return f"{shared_dir(spark)}/harrow/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{job_dir(spark, name)}/run-{uuid.uuid4().hex}"
