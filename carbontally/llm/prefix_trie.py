"""Build a trie of shared conversation prefixes and count the tokens saved by computing each prefix only once.

After sorting, conversations with a common prefix are adjacent, and the longest common prefix (LCP) of any two is the
minimum LCP of the adjacent pairs between them. Every prefix of every conversation is a candidate node. Its member
interval is found by two binary searches, left and right, in a sparse table of LCP minima, without a stack and
independently of other candidates. Every node statistic is a sum or minimum over that interval.

The data per task is bounded. The sorted list is split into blocks, and a node whose interval crosses a block boundary
is merged from partial aggregates. Long conversations are split into segments (``leg``), each sorted among the segments
that cover the same depths. Texts are never shuffled: each prefix is represented by a 128-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from carbontally.functions.numbers import floor_div
from carbontally.llm.runtime import prepare_workers, texts_to_bytes, texts_from_bytes
from carbontally.llm.sparse_table import SparseTable
from carbontally.llm.words import lengths_to_offsets, segment_sums
from carbontally.operators.joins import lookup_join
from carbontally.operators.ordered import (
    row_number,
    with_window_columns,
    running_sum,
    running_xor,
    sort_with_row_numbers,
)
from carbontally.session import get_shuffle_partitions
from carbontally.sources.scratch import stored, stored_and_measured, working_steps

_HASH_BYTES = 16
_IDS_PER_CHUNK = 10_000
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    *_COUNTS,
    "first_rank",
    "last_rank",
    "prefix",
]
_PARTIAL_NODE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NODE_COLUMNS[:-1])
    + ", prefix binary, parent binary, whole boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """The result of :func:`build_prefix_trie`."""

    nodes: DataFrame
    """One row per distinct prefix, identified by the ``prefix`` hash, which is stable across runs.

    ``conv_id`` is the node's minimum member id and ``parent_conv_id`` is its parent's. ``n_convs`` counts its members,
    ``n_children`` its children and ``n_leaves`` the leaves of its subtree. ``saved_tokens`` sums, over the
    subtree, the tokens of each node's last turn multiplied by ``n_convs - 1``.
    """
    members: DataFrame
    """Node membership, with columns ``rank``, ``conv_id`` and ``ends_at``.

    A node's members are the rows from its ``first_rank`` to its ``last_rank``. ``ends_at`` is set on one row per
    conversation and holds the hash of its final prefix.
    """


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    leg_turns: int = 128,
    block_legs: int = 4096,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns`` (columns ``conv_id``, ``turn``, ``role`` and ``text``).

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate rows count as separate
    turns. A null role or text is treated as empty, rows with a null ``conv_id`` are dropped, and other columns are
    ignored. ``conv_ids`` may list conversations that have no turns; these end at the root. With no conversations,
    the trie has no root. ``tokens`` is a turn's token count and defaults to its :func:`word_count`. A task holds at
    most ``block_legs`` (segments per block) times ``leg_turns`` (turns per segment) prefixes. Neither setting
    changes the nodes, only their ranks.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    with working_steps() as persist_result:
        prefixes = _compute_prefixes(
            turns, conv_ids, word_count() if tokens is None else tokens
        )
        segments, stats = stored_and_measured(
            _split_into_segments(prefixes, leg_turns),
            count=count("*"),
            deepest=F.max("leg"),
        )
        segments = sort_with_row_numbers(segments, ["leg", "path", "conv_id"], "rank")
        block_legs = min(
            block_legs, stats["count"] // get_shuffle_partitions(spark) + 1
        )

        if stats["deepest"]:
            with_totals = segments.join(
                stored(_aggregate_later_segments(segments, leg_turns, block_legs)),
                ["conv_id", "leg"],
                "left",
            )
        else:
            with_totals = segments.withColumns(
                dict.fromkeys(["later_leaves", "later_saved"], lit(None).cast("long"))
            )
        partial_nodes = _group_into_blocks(with_totals, block_legs).applyInArrow(
            lambda rows: _SegmentBlock(rows, leg_turns).pieces(), _PARTIAL_NODE_SCHEMA
        )

        ends_at = when(
            size("tokens") <= leg_turns, substring("path", -_HASH_BYTES, _HASH_BYTES)
        )
        return PrefixTrie(
            persist_result(_merge_partial_nodes(stored(partial_nodes))),
            persist_result(
                segments.select("rank", "conv_id", ends_at.alias("ends_at"))
            ),
        )


def _compute_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return ``conv_id``, ``depth``, ``prefix`` and the last turn's ``tokens`` for every prefix, including the empty one."""
    conv_id = col("conv_id").cast("long").alias("conv_id")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    hashed = turns.filter(col("conv_id").isNotNull()).select(
        conv_id,
        col("turn").isNotNull().alias("is_numbered"),
        coalesce(col("turn").cast("long"), lit(0)).alias("turn"),
        unhex(sha2(concat(length(role), lit(":"), role, text), 256)).alias("content"),
        coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
        monotonically_increasing_id().alias("row"),
    )
    hashed = stored(hashed)
    with_depth = with_window_columns(
        hashed,
        ["conv_id"],
        ["is_numbered", "turn", "content", "row"],
        depth=row_number(),
    )
    # A prefix's hash is the XOR of its turns' hashes, each salted with its depth, so it can be computed in chunks.
    hash_halves = {
        "high": substring("content", 1, 16),
        "low": substring("content", 17, 16),
    }
    running_xors = {
        name: running_xor(xxhash64("depth", half)) for name, half in hash_halves.items()
    }
    prefix_hashes = with_window_columns(
        stored(with_depth.select("conv_id", "depth", "content", "tokens")),
        ["conv_id"],
        ["depth"],
        **running_xors,
    )
    prefix = unhex(
        concat(*[lpad(F.hex(name), _HASH_BYTES, "0") for name in hash_halves])
    )

    all_conv_ids = (
        hashed.select(conv_id)
        if conv_ids is None
        else hashed.select(conv_id).union(conv_ids.select(conv_id))
    )
    roots = (
        all_conv_ids.dropna()
        .distinct()
        .select("conv_id", lit(0), lit(bytes(_HASH_BYTES)), lit(0))
    )
    return prefix_hashes.select(
        "conv_id", "depth", prefix.alias("prefix"), "tokens"
    ).union(roots)


def _split_into_segments(prefixes: DataFrame, leg_turns: int) -> DataFrame:
    """Split conversations into segments. Each ``path`` has up to ``leg_turns`` prefixes plus the next segment's first, if any."""
    segment_index = floor_div("depth", leg_turns)
    first_segment_index = greatest(floor_div(col("depth") - 1, leg_turns), lit(0))
    sorted_prefixes = sort_array(
        collect_list(struct("depth", "prefix", "tokens"))
    ).alias("steps")
    segments = (
        prefixes.withColumn(
            "leg", explode(sequence(first_segment_index, segment_index))
        )
        .groupBy("conv_id", "leg")
        .agg(sorted_prefixes)
    )
    path = unhex(
        array_join(transform("steps.prefix", lambda prefix: F.hex(prefix)), "")
    )
    return segments.select(
        "conv_id", "leg", path.alias("path"), col("steps.tokens").alias("tokens")
    )


def _group_into_blocks(segments: DataFrame, block_legs: int) -> GroupedData:
    """Group consecutive segments into blocks, with one segment of overlap on each side."""
    prev_block, own_block, next_block = (
        floor_div(col("rank") + offset, block_legs) for offset in (-1, 0, 1)
    )
    exploded = segments.withColumn("block", explode(sequence(prev_block, next_block)))
    return exploded.withColumn("is_own", col("block") == own_block).groupBy("block")


def _aggregate_later_segments(
    segments: DataFrame, leg_turns: int, block_legs: int
) -> DataFrame:
    """For each non-final segment of a conversation, sum the leaf counts and saved tokens of its later segments."""
    contributions = _group_into_blocks(
        segments.filter(col("leg") > 0), block_legs
    ).applyInArrow(
        lambda rows: _SegmentBlock(rows, leg_turns).shares(),
        "conv_id bigint, leg bigint, leaves bigint, saved bigint",
    )
    running_sums = {f"later_{name}": running_sum(name) for name in ("leaves", "saved")}
    suffix_sums = with_window_columns(
        stored(contributions), ["conv_id"], [bitwise_not("leg")], **running_sums
    )
    return suffix_sums.select("conv_id", (col("leg") - 1).alias("leg"), *running_sums)


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial node aggregates and resolve ``parent_conv_id`` for the children of the merged nodes."""
    merged = stored(
        partial_nodes.filter(~col("whole"))
        .groupBy("prefix", "depth")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("conv_id", "parent_conv_id", "parent", "first_rank")
            ],
            *[F.sum(name).alias(name) for name in _COUNTS],
            F.max("last_rank").alias("last_rank"),
        )
    )
    nodes = partial_nodes.filter("whole").drop("whole").unionByName(merged)
    parents = merged.select("prefix", "conv_id").toDF("parent", "parent_conv_id")
    unresolved = nodes.filter(col("parent").isNotNull()).drop("parent_conv_id")
    resolved = lookup_join(unresolved, parents, ["parent"], "inner", ["prefix"])
    return (
        nodes.filter(col("parent").isNull())
        .unionByName(resolved)
        .select(*_NODE_COLUMNS)
    )


class _SegmentBlock:
    """A block of consecutive segments in sorted order. Per-prefix arrays are flattened across all segments."""

    def __init__(self, rows: pa.Table, leg_turns: int):
        self.rows = rows.sort_by("rank")
        self.leg_turns = leg_turns
        self.own = np.flatnonzero(self.rows["is_own"].to_numpy())
        path_bytes, byte_offsets = texts_to_bytes(self.rows["path"].combine_chunks())
        self.hashes = path_bytes.reshape(-1, _HASH_BYTES)
        self.bounds = byte_offsets.astype(np.int64) // _HASH_BYTES
        starts = self.bounds[:-1]
        self.lengths = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(starts)), self.lengths)
        self.steps = np.arange(len(self.owners)) - starts[self.owners]
        self.tokens_before = lengths_to_offsets(
            self.rows["tokens"].combine_chunks().flatten().to_numpy()
        )

        comparable = (self.owners > 0) & (self.steps < self.lengths[self.owners - 1])
        prev_indices = np.where(comparable, starts[self.owners - 1] + self.steps, 0)
        matches_prev = comparable & (self.hashes == self.hashes[prev_indices]).all(
            axis=1
        )
        # Number of prefixes each segment shares with the previous one, followed by a sentinel 0.
        self.lcp = np.append(segment_sums(matches_prev, self.bounds), 0)
        # Attribute each leaf to the last segment that ends there, and saved tokens to every member except the first.
        self.leaves = (self.lengths <= leg_turns) & (self.lcp[1:] < self.lengths)
        self.saved = (
            self.tokens_before[starts + np.minimum(self.lcp[:-1], leg_turns)]
            - self.tokens_before[starts]
        )

    def _column(self, name: str) -> np.ndarray:
        return self.rows[name].fill_null(0).to_numpy()

    def _hashes_at(self, indices: np.ndarray) -> pa.Array:
        return texts_from_bytes(
            self.hashes[indices].tobytes(),
            np.arange(len(indices) + 1) * _HASH_BYTES,
            pa.binary(),
        )

    def shares(self) -> pa.Table:
        """Return the leaf count and saved tokens attributed to each segment the block owns."""
        contributions = {"leaves": self.leaves.astype(np.int64), "saved": self.saved}
        return pa.table(
            {"conv_id": self.rows["conv_id"], "leg": self.rows["leg"], **contributions}
        ).take(self.own)

    def _intervals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last owned segment containing each prefix, and whether it extends into an adjacent block."""
        lcp_table = SparseTable(self.lcp)
        min_lcp = self.steps + 1
        left = lcp_table.run_start(self.owners + 1, min_lcp) - 1
        right = lcp_table.run_end(self.owners + 1, min_lcp) - 1
        first = self.own.min(initial=len(self.lengths) - 1)
        last = self.own.max(initial=0)
        return (
            np.clip(left, first, last),
            np.clip(right, first, last),
            (left < first) | (right > last),
        )

    def pieces(self) -> pa.Table:
        """Return one row of partial aggregates per node, computed over the segments the block owns."""
        segment_indices = self.owners
        positions = self.steps
        conv_ids = self._column("conv_id")
        ranks = self._column("rank")
        left, right, spans_blocks = self._intervals()
        min_conv_ids = SparseTable(conv_ids).minimum(left, right)
        depths = self._column("leg")[segment_indices] * self.leg_turns + positions
        # At a segment boundary, the earlier segment supplies the node's parent and the later one everything else.
        is_boundary = positions == self.leg_turns
        is_complete = ~spans_blocks & ~is_boundary & ((positions > 0) | (depths == 0))

        def sum_over_intervals(segment_values: np.ndarray) -> np.ndarray:
            cumulative = lengths_to_offsets(segment_values)
            return cumulative[right + 1] - cumulative[left]

        starts_child = (
            np.isin(segment_indices, self.own)
            & (positions + 1 < self.lengths[segment_indices])
            & (self.lcp[segment_indices] <= positions + 1)
        )
        node_ids = self.bounds[left] + positions
        duplicate_counts = right - left + (self.lcp[left] > positions)
        ancestor_tokens = (
            self.tokens_before[:-1] - self.tokens_before[self.bounds[segment_indices]]
        )
        counts = {
            "n_convs": right - left + 1,
            "n_children": np.bincount(
                node_ids[starts_child], minlength=node_ids.max() + 1
            )[node_ids],
            "n_leaves": sum_over_intervals(self.leaves + self._column("later_leaves")),
            "saved_tokens": sum_over_intervals(self.saved + self._column("later_saved"))
            - self.saved[left] * (self.lcp[left] <= positions)
            - duplicate_counts * ancestor_tokens,
        }
        selected = np.flatnonzero(
            np.isin(segment_indices, self.own)
            & (conv_ids[segment_indices] == min_conv_ids)
        )
        has_parent = positions[selected] > 0
        is_parent_only = is_boundary[selected]
        unresolved_indices = pa.array(
            np.arange(len(selected)), mask=~has_parent | is_complete[selected - 1]
        )
        return pa.table(
            {
                "conv_id": min_conv_ids[selected],
                "depth": depths[selected],
                "parent_conv_id": pa.array(
                    min_conv_ids[selected - 1], mask=~has_parent
                ),
                **{
                    name: np.where(is_parent_only, 0, values[selected])
                    for name, values in counts.items()
                },
                "first_rank": pa.array(ranks[left[selected]], mask=is_parent_only),
                "last_rank": pa.array(ranks[right[selected]], mask=is_parent_only),
                "prefix": self._hashes_at(selected),
                "parent": self._hashes_at(selected - 1).take(unresolved_indices),
                "whole": is_complete[selected],
            }
        )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one digest per run of consecutive chunks with the same prefix. A run may span any number of batches."""
    output_schema = pa.schema({"prefix": pa.binary(), "ends_sha256": pa.string()})
    current_prefix, digest = None, None
    for batch in batches:
        completed = []
        for prefix, ids in zip(
            batch["prefix"].to_pylist(), batch["ids"].cast(pa.binary()).to_pylist()
        ):
            if prefix == current_prefix:
                digest.update(b"," + ids)
                continue
            if digest:
                completed.append(
                    {"prefix": current_prefix, "ends_sha256": digest.hexdigest()}
                )
            current_prefix = prefix
            digest = hashlib.sha256(ids)
        yield pa.RecordBatch.from_pylist(completed, output_schema)
    if digest:
        yield pa.RecordBatch.from_pylist(
            [{"prefix": current_prefix, "ends_sha256": digest.hexdigest()}],
            output_schema,
        )


def with_ending_digests(
    trie: PrefixTrie, ids_per_chunk: int = _IDS_PER_CHUNK
) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the ascending, comma-joined ids of conversations that end there.

    SHA-256 must be computed sequentially, so the ids are first concatenated into chunks in parallel. One task then
    streams a node's chunks through the hash without buffering them.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    chunks = (
        trie.members.filter(col("ends_at").isNotNull())
        .groupBy(
            col("ends_at").alias("prefix"),
            floor_div("rank", ids_per_chunk).alias("chunk"),
        )
        .agg(joined_ids.alias("ids"))
    )
    sorted_chunks = chunks.repartition("prefix").sortWithinPartitions("prefix", "chunk")
    digests = sorted_chunks.mapInArrow(
        _hash_chunks, "prefix binary, ends_sha256 string"
    )
    digest = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, "prefix", "left").select(
        *_NODE_COLUMNS[:7], digest, *_NODE_COLUMNS[7:]
    )
