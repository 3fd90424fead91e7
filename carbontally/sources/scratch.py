"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from carbontally.sources.files import SharedPath
from carbontally.sources.writers import write_with_metrics

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_step_exit_stack: ContextVar[ExitStack | None] = ContextVar("steps", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> SharedPath:
    """Return this library's directory under the session's checkpoint directory, which must be set on a cluster."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carbontally-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root) / "carbontally"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> SharedPath:
    """Return ``output_dir`` if given, otherwise a unique path under the shared root."""
    return (
        SharedPath(spark, output_dir)
        if output_dir
        else get_shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a temporary table in shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics
    for deciding whether to broadcast. The table is kept until the enclosing :func:`working_steps` block exits, or
    until the application ends if there is none.
    """
    return stored_and_measured(rows)[0]


def stored_and_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize like :func:`stored`, and also return the aggregate ``metrics`` observed during the write."""
    return _materialize_to_parquet(
        rows, _create_step_dir(rows.sparkSession, _step_exit_stack.get()), metrics
    )


@contextmanager
def working_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in this block on exit.

    Yields a variant of :func:`stored` for results that must outlive the block.
    """
    outer_stack = _step_exit_stack.get()
    with ExitStack() as exit_stack:
        exit_stack.callback(_step_exit_stack.reset, _step_exit_stack.set(exit_stack))
        yield lambda rows: _materialize_to_parquet(
            rows, _create_step_dir(rows.sparkSession, outer_stack), {}
        )[0]


def _create_step_dir(spark: SparkSession, exit_stack: ExitStack | None) -> SharedPath:
    root = get_shared_root(spark)
    return (
        exit_stack.enter_context(root.working_child("step"))
        if exit_stack
        else root.new_temporary_child("step")
    )


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Use instead of :func:`stored` when partitions and their order must be preserved."""
    spark = rows.sparkSession
    root = get_shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(root))
    return rows.checkpoint()


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of a block, so that a stream does not leak a table per batch."""
    with get_shared_root(rows.sparkSession).working_child("step") as step_dir:
        yield _materialize_to_parquet(rows, step_dir, {})[0]


def _materialize_to_parquet(
    rows: DataFrame, step_dir: SharedPath, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    spark = rows.sparkSession
    path = str(step_dir / "rows")
    metric_values = {}
    with _enable_shuffle_cleanup(spark):
        if metrics:
            metric_values = write_with_metrics(
                rows, lambda observed_df: observed_df.write.parquet(path), **metrics
            )
        else:
            rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), metric_values


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, rather than at a later garbage collection."""
    with ExitStack() as exit_stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            exit_stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_CONF)
        yield
