"""Helpers for running Arrow UDFs on text columns and joining documents without shuffling their text."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, count

from carbontally.operators.joins import lookup_join
from carbontally.session import get_broadcast_threshold
from carbontally.sources.scratch import get_shared_root, stored_and_measured

SLICE_BYTES = 2 << 20
MAX_BROADCAST_ROWS = 1_000_000

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, so it need not be installed there, and cap the Arrow batch size.

    Spark's default batches are tens of megabytes, and the JVM and the Python worker each hold several copies.
    A limit already set on the session is not overridden.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)
    sc = spark.sparkContext
    if sc in _shipped:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.write(source, source.relative_to(package_dir.parent))
        temp_dir = get_shared_root(spark).new_temporary_child("code")
        zip_path = temp_dir / f"{temp_dir.name}.zip"
        zip_path.write_bytes(archive.getvalue())
        sc.addPyFile(str(zip_path))
    _shipped.add(sc)


def slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, slice)`` for slices of whole texts totaling about ``slice_bytes``. Nulls become ``""``."""
    texts = texts.fill_null("").cast(pa.string())
    byte_offsets = texts_to_bytes(texts)[1][:-1]
    start_rows = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1).tolist(),
    ]
    for start, end in zip(start_rows, [*start_rows[1:], len(texts)]):
        yield start, texts[start:end]
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, passing it a few megabytes at a time to bound its memory usage."""
    prepare_workers(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for _, text_slice in slices(texts)])

    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text_col)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array(values)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width DataFrame if it is small, so joins avoid shuffling text.

    Above :data:`MAX_BROADCAST_ROWS`, or with broadcasting disabled, the join shuffles both sides.
    """
    return broadcast(df) if _can_broadcast(df.sparkSession, df.count()) else df


def _can_broadcast(spark: SparkSession, row_count: int) -> bool:
    return get_broadcast_threshold(spark) >= 0 and row_count <= MAX_BROADCAST_ROWS


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Materialize and join a fixed-width ``lookup`` table, broadcasting it if small and salting hot keys otherwise."""
    lookup, metrics = stored_and_measured(lookup, rows=count("*"))
    if _can_broadcast(df.sparkSession, metrics["rows"]):
        return df.join(broadcast(lookup), list(keys), how)
    return lookup_join(df, lookup, keys, how, salt_cols)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``ids`` on ``doc_id``, preserving column order."""
    return docs.join(
        broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "left_anti"
    )
