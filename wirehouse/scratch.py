"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage and, unlike caching, survives executor loss.
"""

import atexit
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wirehouse.files import ManagedDirectory
from wirehouse.session import is_single_machine

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="wirehouse-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None)
    configured_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_single_machine(spark):
        raise ValueError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    return f"file://{_local_temp_dir().name}"


@contextmanager
def scope() -> Iterator[None]:
    """Remove the block's scratch directories on exit, invalidating any DataFrames backed by them.

    Directories created outside any scope are removed at process exit.
    """
    with ExitStack() as stack:
        stack.callback(_current_scope.reset, _current_scope.set(stack))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Run `cleanup` when the innermost `scope` exits, or at process exit if there is none."""
    if stack := _current_scope.get():
        stack.callback(cleanup)
    else:
        atexit.register(_run_cleanup_ignoring_errors, cleanup)


def _run_cleanup_ignoring_errors(cleanup: Callable[[], object]) -> None:
    # The session or Spark itself may already be stopped, which can raise many exception types.
    with suppress(Exception):
        cleanup()


def create_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create an empty shared directory that is removed when the current `scope` exits."""
    scratch_dir = ManagedDirectory(spark, shared_folder(spark), f"wirehouse-{label}")
    register_cleanup(scratch_dir.remove)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[ManagedDirectory]:
    """Yield an empty shared directory and remove it on exit."""
    temp_dir = ManagedDirectory(spark, shared_folder(spark), f"wirehouse-{label}")
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


def materialize(
    df: DataFrame, scratch_dir: ManagedDirectory | None = None
) -> DataFrame:
    """Write `df` to Parquet, in a new scratch directory by default, and read it back."""
    spark = df.sparkSession
    path = f"{(scratch_dir or create_scratch_dir(spark, 'table')).path}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
