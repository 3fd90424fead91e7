"""Collect metrics during a write, avoiding a second scan just to count rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    histogram_numeric,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

# The histogram is exact as long as it has one bin per distinct value. Unused bins take no memory.
_MAX_TASKS = 2**30
# Truncate hashes to this many bits so that summing a trillion of them cannot overflow a bigint.
_CHECKSUM_BITS = 24


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], None], /, **metrics: Column
) -> dict[str, Any]:
    """Write ``rows`` with ``write_fn`` and return the aggregate ``metrics`` observed during the write.

    Metrics are computed by the write tasks. A retried task is counted once, provided ``write_fn`` does not shuffle.
    """
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return observation.get


@dataclass(frozen=True)
class WriteStats:
    """Per-task row counts and an order-independent checksum of the written rows."""

    rows_per_task: tuple[int, ...]
    checksum: int


def write_with_checksum(
    rows: DataFrame, checksum_column: str, write_fn: Callable[[DataFrame], None]
) -> WriteStats:
    """Write ``rows`` with ``write_fn`` and return per-task row counts and a checksum of ``checksum_column``."""
    metrics = write_with_metrics(
        rows.withColumn("_task", spark_partition_id()),
        lambda observed_df: write_fn(observed_df.drop("_task")),
        sizes=histogram_numeric("_task", lit(_MAX_TASKS)),
        checksum=F.sum(shiftright(xxhash64(checksum_column), 64 - _CHECKSUM_BITS)),
    )
    row_counts = Counter()
    # Driver-local rows are all attributed to task 0, with a separate bin for each task that wrote them.
    for task_id, count in metrics["sizes"] or []:
        row_counts[task_id] += int(count)
    return WriteStats(
        tuple(
            row_counts[task_id] for task_id in range(max(row_counts, default=-1) + 1)
        ),
        metrics["checksum"] or 0,
    )
