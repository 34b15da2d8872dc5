"""Reliable checkpoints of intermediate results, stored in a directory shared across the cluster."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from tastegrid.session import scoped_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if context.getCheckpointDir() is None:
        checkpoint_dir = checkpoint_dir or _get_local_checkpoint_dir(context.master)
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir or context.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tastegrid-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to storage that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class ScratchCheckpoints:
    """Tracks large checkpoints so their disk space can be freed without waiting for garbage collection."""

    def __init__(self) -> None:
        self._stored: list[DataFrame] = []

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Eagerly checkpoint a DataFrame and retain its files until :meth:`release`."""
        checkpointed = checkpoint(rows)
        self._stored.append(checkpointed)
        return checkpointed

    def release(self) -> None:
        """Delete the tracked checkpoints. DataFrames derived from them can no longer be read."""
        while self._stored:
            checkpointed = self._stored.pop()
            spark = checkpointed.sparkSession
            rdd = checkpointed._jdf.queryExecution().logical().rdd()
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                rdd.getCheckpointFile().get()
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager:
    """Return a context that deletes shuffle files after each query, so chained checkpoints do not fill the disk."""
    return scoped_settings(spark, SHUFFLE_CLEANUP_SETTINGS)


def with_pinned_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the columns, so later filters do not re-evaluate their expressions."""
    # Catalyst pushes a filter through a projection by inlining its expressions, but never through a generator.
    return rows.select(*rows.drop(*columns).columns, inline(array(struct(*columns))))
