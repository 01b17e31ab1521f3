"""Intermediate results, kept under ``spark.checkpoint.dir`` so that they outlive any executor."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rentatlas.storage import files


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rentatlas-"))
    return context.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


class ScratchFolder:
    """A new, empty shared folder with a random name, deleted on application exit or by calling ``remove``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = f"{get_shared_root(spark).rstrip('/')}/rentatlas-{purpose}-{uuid.uuid4().hex}"
        self.remove = files.create_temp_folder(spark, self.path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    return ScratchFolder(spark, purpose).path


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to truncate its lineage. For row-level data see :func:`materialize`."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_root(frame.sparkSession))
    return frame.checkpoint()


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so downstream reads get column pruning and size statistics."""
    spark = frame.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
