"""Detect offset gaps and measure consumer group lag and latency.

A topic has a few very large partitions, so messages are pre-aggregated into offset blocks and only
the blocks and commits are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from carbontally.functions.clock import SECOND, day_of, epoch_micros
from carbontally.operators.joins import lookup_join, build_report_grid
from carbontally.operators.ordered import (
    min_before,
    lag,
    with_window_columns,
    running_min,
    running_sum,
)
from carbontally.schemas import MESSAGE_KEY
from carbontally.sources.scratch import stored

_GROUP = "consumer_group"
_PARTITION = "partition_id"
_POSITION = [_PARTITION, "next_offset"]

# Blocks hold 2**bits offsets.
_WORD_BITS = 6
_LAG_BLOCK_BITS = 12


def _block_start(offset: str, bits: int) -> Column:
    return shiftleft(shiftright(offset, bits), bits)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition.

    Offsets are packed into 64-bit words before the shuffle. Only the boundaries of a word's contiguous
    ranges can be adjacent to a gap, so only those are unpacked.
    """
    one = lit(1).cast("long")
    word = col("word")
    bit = col("bit")
    bitmaps = messages.groupBy(
        _PARTITION, _block_start("message_offset", _WORD_BITS).alias("start")
    ).agg(
        bit_or(
            call_function(
                "shiftleft", one, col("message_offset").bitwiseAND(63).cast("int")
            )
        ).alias("word")
    )
    interior_mask = shiftleft(word, 1).bitwiseAND(shiftrightunsigned(word, 1))
    boundaries = (
        bitmaps.withColumn("ends", word.bitwiseAND(bitwise_not(interior_mask)))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("ends", bit) == 1)
        .select(
            _PARTITION,
            (col("start") + bit).alias("offset"),
            (bit_get(shiftleft(word, 1), bit) == 0).alias("opens_stretch"),
        )
    )
    with_previous = with_window_columns(
        stored(boundaries), [_PARTITION], ["offset"], before=lag("offset")
    )
    offset = col("offset")
    previous_offset = col("before")
    return with_previous.filter(
        col("opens_stretch") & (offset > previous_offset + 1)
    ).select(
        _PARTITION,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, even if that commit is a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy(_GROUP, _PARTITION).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def collect_group_offsets(commits: DataFrame, group: str) -> dict[int, int]:
    """Collect a group's ``next_offset`` per partition to the driver; safe because a topic has few partitions."""
    return dict(
        get_committed_offsets(commits.filter(col(_GROUP) == group))
        .select(*_POSITION)
        .collect()
    )


def in_partitions(partition_spec: str) -> Column:
    """Build a partition filter from a spec: ``0,2`` lists partitions, and ``1/2`` selects ids equal to 1 modulo 2."""
    remainder, slash, modulus = partition_spec.partition("/")
    if not slash:
        return col("partition_id").isin(
            [int(partition_id) for partition_id in partition_spec.split(",")]
        )
    if not 0 <= int(remainder) < int(modulus):
        raise ValueError(f"no partition is in the share {partition_spec}")
    return pmod("partition_id", lit(int(modulus))) == int(remainder)


def at_or_after_offsets(start_offsets: Mapping[int, int]) -> Column:
    """Build a filter for messages at or after their partition's start offset, keeping unlisted partitions in full.

    The predicate compares against literals, so it is pushed down to the scan and skips consumed row groups.
    """
    partition = col(_PARTITION)
    predicates = [
        (partition == partition_id) & (col("message_offset") >= start)
        for partition_id, start in start_offsets.items()
    ]
    predicates.append(~partition.isin(list(start_offsets)))
    # Combine pairwise into a balanced tree; a chain of thousands of ORs would be too deep for the planner.
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return predicates[0]


def _summarize_offset_ranges(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate messages into offset ranges, with a range starting at each ``next_offset``.

    Messages are scanned once, regardless of the number of positions. Blocks containing a position keep
    one row per offset; every other block is aggregated to a single row.
    """
    split_blocks = positions.select(
        _PARTITION,
        _block_start("next_offset", _LAG_BLOCK_BITS).alias("block"),
        lit(True).alias("is_cut"),
    ).distinct()
    bucketed = messages.withColumn(
        "block", _block_start("message_offset", _LAG_BLOCK_BITS)
    )
    start = (
        when(col("is_cut"), col("message_offset"))
        .otherwise(col("block"))
        .alias("next_offset")
    )
    with_range = bucketed.join(split_blocks, [_PARTITION, "block"], "left").select(
        *MESSAGE_KEY, "appended_at", start
    )
    return stored(
        with_range.unionByName(positions.select(*_POSITION), allowMissingColumns=True)
        .groupBy(*_POSITION)
        .agg(
            count("message_offset").alias("messages"),
            F.min("appended_at").alias("oldest"),
            F.max("message_offset").alias("last_offset"),
        )
    )


def _with_remaining_counts(offset_ranges: DataFrame) -> DataFrame:
    """Compute the message count and earliest append time from each range's start to the end of its partition."""
    backlog = with_window_columns(
        offset_ranges,
        [_PARTITION],
        [bitwise_not("next_offset")],
        pending=running_sum("messages"),
        oldest_pending_at=running_min("oldest"),
    )
    return backlog.select(*_POSITION, "pending", "oldest_pending_at")


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the pending message count and oldest pending append time per consumer group and partition."""
    positions = stored(get_committed_offsets(commits))
    offset_ranges = _summarize_offset_ranges(messages, positions)
    partitions = (
        offset_ranges.filter(col("messages") > 0)
        .groupBy(_PARTITION)
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum("messages").alias("all_messages"),
            F.min("oldest").alias("oldest_of_all"),
        )
    )
    grid = build_report_grid(partitions, positions.select(_GROUP).distinct(), _GROUP)
    oldest = when(col("next_offset").isNull(), col("oldest_of_all")).otherwise(
        col("oldest_pending_at")
    )
    return grid.join(
        positions.join(_with_remaining_counts(offset_ranges), _POSITION),
        [_GROUP, _PARTITION],
        "left",
    ).select(
        _GROUP,
        _PARTITION,
        "next_offset",
        "end_offset",
        coalesce("pending", "all_messages").alias("pending"),
        oldest.alias("oldest_pending_at"),
    )


def find_consumer_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset, and count the retained messages each one replays.

    A consumer that increments totals without tracking processed batches double-counts those messages.
    Commits with the same timestamp are deduplicated to the highest offset.
    """
    keys = [_GROUP, _PARTITION]
    deduplicated = commits.groupBy(*keys, "committed_at").agg(
        F.max("next_offset").alias("to_offset")
    )
    transitions = with_window_columns(
        deduplicated, keys, [epoch_micros("committed_at")], from_offset=lag("to_offset")
    )
    rewinds = stored(transitions.filter(col("to_offset") < col("from_offset")))
    bounds = rewinds.select(
        _PARTITION, explode(array("from_offset", "to_offset")).alias("next_offset")
    )
    pending = stored(
        _with_remaining_counts(_summarize_offset_ranges(messages, bounds)).select(
            *_POSITION, "pending"
        )
    )
    for offset_col in ("from_offset", "to_offset"):
        pending_at_offset = pending.toDF(
            _PARTITION, offset_col, f"pending_{offset_col}"
        )
        rewinds = lookup_join(
            rewinds,
            pending_at_offset,
            [_PARTITION, offset_col],
            "inner",
            [*keys, "committed_at"],
        )
    replayed_count = col("pending_to_offset") - col("pending_from_offset")
    return rewinds.select(
        *keys,
        "committed_at",
        "from_offset",
        "to_offset",
        replayed_count.alias("repeated_messages"),
    )


def compute_consume_latency(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumed and pending message counts and append-to-commit latency per group and day.

    A message is consumed at the group's earliest commit past its offset. That time is constant between two
    commits, so commits are converted to offset intervals for a binned range join. Each interval maps to a few
    blocks sized to its length, and each message is joined on its block at every block size in use.
    """
    append_times = messages.select(
        *MESSAGE_KEY,
        day_of("appended_at").alias("appended_day"),
        epoch_micros("appended_at").alias("appended"),
    )
    intervals = stored(_committed_intervals(commits))
    block_bits = lit(
        [row.bits for row in intervals.select("bits").distinct().collect()]
    ).cast("array<int>")
    bucketed = append_times.withColumn("bits", explode(block_bits)).withColumn(
        "block", _block_index(col("message_offset"))
    )

    offset = col("message_offset")
    latency = greatest(col("done") - col("appended"), lit(0)) / SECOND
    latency_stats = (
        lookup_join(
            bucketed, intervals, [_PARTITION, "bits", "block"], "inner", MESSAGE_KEY
        )
        .filter((offset >= col("point")) & (offset < col("next_point")))
        .groupBy(_GROUP, "appended_day")
        .agg(
            count("*").alias("done"),
            avg(latency).alias("mean_seconds"),
            F.max(latency).alias("max_seconds"),
        )
    )
    daily_counts = append_times.groupBy("appended_day").agg(
        count("*").alias("messages")
    )
    grid = build_report_grid(daily_counts, commits.select(_GROUP).distinct(), _GROUP)
    return (
        grid.join(latency_stats, [_GROUP, "appended_day"], "left")
        .fillna(0, ["done"])
        .select(
            _GROUP,
            "appended_day",
            "done",
            (col("messages") - col("done")).alias("pending"),
            "mean_seconds",
            "max_seconds",
        )
    )


def _block_index(offset: Column) -> Column:
    return call_function("shiftright", offset, col("bits"))


def _committed_intervals(commits: DataFrame) -> DataFrame:
    """Return each group's offset intervals ``[point, next_point)`` and commit times (``done``), one row per ``block``.

    Blocks hold ``2**bits`` offsets, a power of 16 chosen so that an interval overlaps at most 33 blocks.
    """
    keys = [_GROUP, _PARTITION]
    boundary = col("point")
    committed = commits.select(
        *keys,
        col("next_offset").alias("point"),
        epoch_micros("committed_at").alias("at"),
    )
    start_sentinels = commits.select(*keys, lit(-(2**63)).alias("point"))
    boundaries = start_sentinels.unionByName(committed, allowMissingColumns=True)
    boundaries = boundaries.groupBy(*keys, boundary).agg(F.min("at").alias("at"))
    intervals = with_window_columns(
        boundaries,
        keys,
        [bitwise_not(boundary)],
        done=min_before("at"),
        next_point=lag("point"),
    )
    half_length = shiftright("next_point", 1) - shiftright(boundary, 1)
    sized_intervals = intervals.filter(col("done").isNotNull()).withColumn(
        "bits", 4 * (length(F.hex(half_length)) - 1)
    )
    blocks = explode(
        sequence(_block_index(boundary), _block_index(col("next_point") - 1))
    ).alias("block")
    return sized_intervals.select(*keys, "bits", blocks, "point", "next_point", "done")
