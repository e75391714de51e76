"""Intermediate results stored in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    return filesystem.make_temporary_folder(spark, shared_folder(spark), label)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this context when it exits.

    Otherwise they would accumulate in long-running applications such as streaming jobs.
    """
    with filesystem.temporary_folder(spark, shared_folder(spark), "block") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    return f"{_block_folder.get() or scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet, one file per non-empty partition, and read it back.

    Unlike a checkpoint, this allows column pruning downstream, gives Spark accurate size
    statistics for join planning, and can be cleaned up by ``short_lived_tables``.
    """
    path = table_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
