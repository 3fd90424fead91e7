"""Skew-resistant row numbers, running aggregates and lag over groups of any size.

A plain window sorts each group in one task, which stalls if a group holds a third of a large table.
:func:`with_window_columns` splits large groups into similarly sized chunks, runs the window within each chunk, and
carries one summary row per chunk forward. Chunk boundaries affect load balance, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from carbontally.functions.numbers import as_column, floor_div
from carbontally.session import get_shuffle_partitions
from carbontally.sources.scratch import checkpoint_df

_SAMPLE_ONE_IN = 100
_CHUNKS_PER_TASK = 4
_SAMPLED_ROWS_PER_CHUNK = 16
_UNSPLIT_CHUNK = -1
# The low bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be computed chunk by chunk."""

    inside: Callable[[WindowSpec], Column]
    """Evaluates the function within a single chunk."""
    summary: Callable[[Column], Column]
    """Aggregates a whole chunk to one value, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a chunk's carry-over from the summaries of the group's other chunks."""
    combine: Callable[[Column, Column], Column]
    """Combines the within-chunk value and the carry-over. Either may be null."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(inside: Column, carry: Column) -> Column:
    return coalesce(inside + carry, inside, carry)


def _prefix_aggregate(
    aggregate: Callable,
    combine: Callable,
    value: Column | str,
    frame: Callable = _cumulative_frame,
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        inside=lambda window: aggregate(value).over(frame(window)),
        summary=lambda _: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(_preceding_frame(window)),
        combine=combine,
    )


def running_sum(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative sum, including the current row."""
    return _prefix_aggregate(F.sum, _null_safe_add, value)


def running_min(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative minimum, including the current row."""
    return _prefix_aggregate(F.min, least, value)


def min_before(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative minimum, excluding the current row."""
    return _prefix_aggregate(F.min, least, value, _preceding_frame)


def running_max(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative maximum, including the current row."""
    return _prefix_aggregate(F.max, greatest, value)


def running_xor(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative bitwise XOR, including the current row. Values must not be null."""
    return _prefix_aggregate(
        bit_xor, lambda inside, carry: coalesce(inside.bitwiseXOR(carry), inside), value
    )


def row_number() -> ChunkedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> ChunkedWindowFunction:
    """Return the sum over the whole group."""
    return ChunkedWindowFunction(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda inside, carry: coalesce(carry, inside),
    )


def lag(value: Column | str) -> ChunkedWindowFunction:
    """Return the previous row's value, or null for a group's first row. Values must not be null."""
    return ChunkedWindowFunction(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **window_funcs: ChunkedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted by ``order`` ascending.

    Key and order columns must not be null, and ``order`` must be unique within a group. To sort
    integers descending, use ``bitwise_not``, which unlike negation cannot overflow. Without keys, the
    whole table is one group. ``rows`` is sampled eagerly, and the rows of large groups are read a second
    time, so materialize it first if it is expensive to compute.
    """
    order = [as_column(column) for column in order]
    # Without keys this is 0 for every row. Spark would optimize a literal away and warn of an unpartitioned window.
    group_id = xxhash64(*keys) if keys else order[0].isNull().cast("long")
    sort_key = struct(
        *[column.alias(f"_{index}") for index, column in enumerate([group_id, *order])]
    )
    sort_keys = rows.select(sort_key.alias("key"))
    boundaries = _sample_chunk_boundaries(sort_keys)
    if not boundaries:
        # The sample found no large groups, so a plain window is enough.
        window = Window.partitionBy(*keys or [group_id]).orderBy(*order)
        return rows.withColumns(
            {name: func.inside(window) for name, func in window_funcs.items()}
        )

    is_split = group_id.isin(
        sorted({boundary_group for boundary_group, _ in boundaries})
    )
    search_steps = _binary_search(
        [boundary_key for _, boundary_key in boundaries],
        sort_keys.schema["key"].dataType,
    )
    chunk_keys = [*keys, "_chunk"]
    carry_window = Window.partitionBy(*keys, "_group").orderBy("_chunk")
    # Safe to broadcast: at most two rows per boundary, and the shuffle partition count caps the number of boundaries.
    carries = (
        _with_chunk(rows.filter(is_split), sort_key, lit(True), search_steps)
        .groupBy(*chunk_keys, group_id.alias("_group"))
        .agg(
            *[func.summary(sort_key).alias(name) for name, func in window_funcs.items()]
        )
        .select(
            *chunk_keys,
            *[
                func.carry(col(name), carry_window).alias(f"_{name}")
                for name, func in window_funcs.items()
            ],
        )
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    return (
        _with_chunk(rows, sort_key, is_split, search_steps)
        .withColumns(
            {name: func.inside(chunk_window) for name, func in window_funcs.items()}
        )
        .join(broadcast(carries), chunk_keys, "left")
        .select(
            *rows.columns,
            *[
                func.combine(col(name), col(f"_{name}")).alias(name)
                for name, func in window_funcs.items()
            ],
        )
    )


def _sample_chunk_boundaries(sort_keys: DataFrame) -> list[tuple[int, str]]:
    """Return sorted ``(group id, JSON sort key)`` boundaries that split the large groups evenly.

    The sample keeps one row for each of a fixed number of hash buckets, so its size is independent of the data.
    """
    num_buckets = (
        get_shuffle_partitions(sort_keys.sparkSession)
        * _CHUNKS_PER_TASK
        * _SAMPLED_ROWS_PER_CHUNK
    )
    key_hash = xxhash64("key")
    sample = (
        sort_keys.filter(pmod(key_hash, lit(_SAMPLE_ONE_IN)) == 0)
        .groupBy(pmod(xxhash64(key_hash), lit(num_buckets)))
        .agg(min_by("key", key_hash).alias("key"))
        .orderBy("key")
        .limit(num_buckets)
        .select("key._0", to_json("key"))
        .collect()
    )
    step = _SAMPLED_ROWS_PER_CHUNK
    groups = groupby(sample, key=lambda row: row[0])
    return [
        tuple(row) for _, group_rows in groups for row in list(group_rows)[step::step]
    ]


def _binary_search(boundary_keys: list[str], key_type: DataType) -> list[Column]:
    """Build the steps that advance ``_chunk`` from 0 to the number of boundaries at or below ``_key``, one bit each.

    A negative initial value matches no pivot in any step, so it is left unchanged.
    """
    chunk, steps = col("_chunk"), []
    for bit in reversed(range(len(boundary_keys).bit_length())):
        stride = 1 << bit
        pivots_json = f"[{','.join(boundary_keys[stride - 1 :: 2 * stride])}]"
        pivot = get(
            from_json(lit(pivots_json), f"array<{key_type.simpleString()}>"),
            shiftright(chunk, bit + 1),
        )
        steps.append(when(pivot <= col("_key"), chunk + stride).otherwise(chunk))
    return steps


def _with_chunk(
    rows: DataFrame, sort_key: Column, is_split: Column, search_steps: list[Column]
) -> DataFrame:
    rows = rows.withColumns(
        {"_key": sort_key, "_chunk": when(is_split, 0).otherwise(_UNSPLIT_CHUNK)}
    )
    for step in search_steps:
        rows = rows.withColumn("_chunk", step)
    # The optimizer inlines a join key's source expressions, which would triple in size with each step above.
    # A generator acts as a barrier to that inlining.
    return rows.withColumn("_chunk", explode(array("_chunk"))).drop("_key")


def with_page_no(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], page_size: int
) -> DataFrame:
    """Paginate each group in ``order``, adding a 0-based ``page_no``. Only a group's last page may be partial."""
    if page_size < 1:
        raise ValueError("a page must be allowed at least one row")
    numbered = with_window_columns(rows, keys, order, page_no=row_number())
    return numbered.withColumn("page_no", floor_div(col("page_no") - 1, page_size))


def sort_with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order`` and add global 1-based row numbers, shuffling the rows only once.

    The sorted rows are checkpointed to fix the partition boundaries. A row's number is its position in its
    partition plus the sizes of the preceding partitions. Only those sizes are collected to the driver.
    """
    sorted_rows = checkpoint_df(rows.orderBy(*order))
    partition_id = spark_partition_id()
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return sorted_rows.withColumn(output_col, offset + row_index + 1)


def top_n_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order`` descending, numbered in ``row_no``."""
    top_rows = rows.orderBy(*[desc(name) for name in order]).limit(n)
    row_struct = struct(*order, *[name for name in rows.columns if name not in order])
    collected = top_rows.agg(
        sort_array(collect_list(row_struct), asc=False).alias("rows")
    )
    return collected.select(posexplode("rows")).select(
        *[col("col")[name].alias(name) for name in rows.columns],
        (col("pos") + 1).alias("row_no"),
    )


def first_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``output_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every
    map task before the shuffle, so a large group does not cause task skew.
    """
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_no).filter(col(output_col) <= n)
