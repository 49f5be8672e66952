"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import session_settings
from tillworks.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")
_folders_by_dataframe: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, folder: str | None, job_name: str
) -> str:
    """Return `folder` if given, otherwise a unique path for the job under the shared folder."""
    return (
        str(folder)
        if folder
        else f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared folder, deleted when the enclosing `scratch_scope` or application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back in `spark` (by default, its own session).

    Unlike a checkpoint, the table gives the planner accurate size statistics and supports column
    pruning. It is deleted by `drop_scratch_tables`, or when the enclosing `scratch_scope` or the
    application ends.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _folders_by_dataframe[materialized_df] = folder
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _folders_by_dataframe.pop(df).remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, so disk usage does not accumulate."""
    with session_settings(spark, {SHUFFLE_CLEANUP_SETTING: True}):
        yield


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint, preserving its ordering and partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
