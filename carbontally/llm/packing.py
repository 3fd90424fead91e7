"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of a fixed target size,
so each group is a representative sample of the lengths regardless of source. Each group is packed in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from carbontally.llm.bin_search import best_fit_decreasing, improve_packing
from carbontally.llm.runtime import (
    broadcast_if_small,
    prepare_workers,
    slices,
    texts_from_bytes,
)
from carbontally.llm.tokenizer import Tokenizer
from carbontally.llm.words import lengths_to_offsets
from carbontally.sources.scratch import stored

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _tokenize_and_split(
    tokenizer: Tokenizer, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start_row, texts in slices(batch["text"]):
            token_ids, doc_offsets = tokenizer.encode(texts, end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            encoded_ids = texts_from_bytes(
                token_ids.astype("<u4"), 4 * piece_offsets, pa.binary()
            )
            columns = [
                batch["doc_id"].take(start_row + doc_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
            ]
            yield pa.record_batch(
                [*columns, np.diff(piece_offsets), encoded_ids],
                ["doc_id", "piece", "start", "length", "ids"],
            )


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Token ids are encoded as little-endian unsigned 32-bit integers. ``start`` is the piece's token offset in the
    document. A null or empty text yields only the end id. Rows with a duplicate or null ``doc_id`` are processed normally.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, end_id), PIECE_SCHEMA
    )


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    group = group.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "length", "_row")]
    )
    lengths = group["length"].to_pylist()
    bins = improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)
    piece_indices = np.concatenate(bins)
    bin_ids = np.repeat(np.arange(len(bins)), [len(bin_items) for bin_items in bins])
    offsets = lengths_to_offsets(np.array(lengths)[piece_indices])[:-1]
    return pa.table(
        {
            "_row": group["_row"].take(piece_indices),
            "sequence_id": group["_group"][0].as_py() << 32 | bin_ids,
            "offset": offsets - offsets[np.searchsorted(bin_ids, bin_ids)],
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, group_size: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    The search uses only lengths, about ``group_size`` at a time, and stops once a group's unused capacity is less than
    one sequence. Other columns, such as ``ids``, pass through; existing ``sequence_id`` and ``offset`` columns are
    replaced. Pieces of equal length are placed in id order. Empty input returns no rows.
    """
    prepare_workers(pieces.sparkSession)
    # Make the name longer than any input column name to avoid a collision.
    row_id_col = "row".rjust(max(map(len, pieces.columns)) + 1, "_")
    pieces = stored(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    num_groups = max(1, -(-pieces.count() // group_size))
    # Partition by the materialized row id, since any number of rows may have a duplicate or null doc_id.
    group_id = pmod(xxhash64(row_id_col), lit(num_groups))
    assignments = (
        pieces.select(
            "doc_id",
            "piece",
            "length",
            col(row_id_col).alias("_row"),
            group_id.alias("_group"),
        )
        .groupBy("_group")
        .applyInArrow(
            lambda group: _pack_group(capacity, group),
            "_row bigint, sequence_id bigint, offset bigint",
        )
    )
    # Broadcasting to avoid a shuffle only pays off when the pieces include their token ids.
    assignments = (
        broadcast_if_small(stored(assignments))
        if "ids" in pieces.columns
        else stored(assignments)
    )
    return pieces.join(
        assignments.withColumnRenamed("_row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
