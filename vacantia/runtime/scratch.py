"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vacantia.runtime import folders
from vacantia.runtime.session import is_local

_pending_cleanup: ContextVar[list[folders.ManagedFolder]] = ContextVar("to_release")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_folder = folders.ManagedFolder(
        spark, f"{tempfile.gettempdir()}/vacantia-{uuid4().hex}"
    )
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder, removed when ``releasing_scratch`` or the application exits."""
    path = f"{get_scratch_root(spark).rstrip('/')}/vacantia-{label}-{uuid4().hex}"
    folder = folders.ManagedFolder(spark, path)
    folder.remove_at_exit()
    _pending_cleanup.get([]).append(folder)
    return path


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, remove the scratch folders created inside the block or decorated job.

    The job must write its outputs before exiting, and must not return anything backed by scratch.
    """
    created_folders: list[folders.ManagedFolder] = []
    token = _pending_cleanup.set(created_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics for choosing between broadcast and shuffle joins.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, label))


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and remove its intermediate scratch tables."""
    path = create_scratch_folder(spark, label)
    with releasing_scratch():
        return _write_and_read_back(compute(), path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
