"""Working space that outlives any executor: the shared folder named in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from topicpulse.session import session_settings
from topicpulse.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, a local session uses a temporary directory and any other session raises.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="topicpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_path(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared directory for one run of `job`."""
    return f"{get_shared_dir(spark)}/topicpulse/{job}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[Folder]:
    """Yield a unique scratch directory under the shared directory, and delete it on exit."""
    scratch_dir = Folder(spark, new_run_path(spark, job))
    scratch_dir.create()
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory.

    Use this for results reused across plan branches or iterations: the input is scanned once, and
    losing an executor causes a re-read instead of a recomputation.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle and clean up the shuffle files.

    Spark deletes the files immediately instead of waiting for garbage collection.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting when it is created.
        cleanup_enabled_df = df.select("*")
    return materialize(cleanup_enabled_df)
