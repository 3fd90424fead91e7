"""Read and write token ids as ORC files sorted by document.

ORC stores the ids with integer run-length encoding, in stripes that tasks read independently. Row indexes and a
Bloom filter on ``doc_id`` let selective reads skip most of the data. Directory layout::

    shards/     ORC files of consecutive documents: doc_id, shard, shard_start, n_tokens, ids
    manifest/   one row per shard: its doc_id range, size and start offset in the global token stream
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from carbontally.llm.runtime import (
    broadcast_if_small,
    to_list_array,
    prepare_workers,
    slices,
)
from carbontally.llm.tokenizer import Tokenizer
from carbontally.sources.files import SharedPath

SHARD_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_id bigint, last_id bigint, documents bigint, n_tokens bigint, start bigint"
# Each row is a whole document, so the index stride and batch size are far below ORC's defaults.
_BATCH_ROWS = 1000


def _encode_shard(
    tokenizer: Tokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    written = 0
    for batch in batches:
        for start_row, texts in slices(batch["text"]):
            ids, offsets = tokenizer.encode(texts, end_id)
            rows = batch.slice(start_row, len(texts))
            columns = [
                rows["doc_id"],
                rows["shard"],
                written + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "shard_start", "n_tokens", "ids"]
            )
            written += len(ids)


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str | SharedPath,
    end_id: int = 1,
    stripe_bytes: int = 16 << 20,
) -> None:
    """Encode each text in full, append ``end_id`` and atomically write the result to a new directory at ``path``.

    Texts are sorted before encoding, so token ids are never shuffled. Null or empty text encodes to just ``end_id``.
    Every row is written: null document ids sort first, and rows with the same id are ordered by text hash.
    Extra columns are dropped regardless of name, and empty input produces a readable, empty dataset.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    path = SharedPath(spark, path)
    sort_keys = [col("doc_id"), xxhash64("text")]
    shards = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(partial(_encode_shard, tokenizer, end_id), SHARD_SCHEMA)
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1.0,
        "orc.rows.between.memory.checks": _BATCH_ROWS,
        "orc.row.index.stride": _BATCH_ROWS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with path.parent.new_child(path.name) as staging_dir:
        shards.write.options(**options).orc(str(staging_dir / "shards"))
        _manifest(_read_shards(spark, staging_dir)).write.parquet(
            str(staging_dir / "manifest")
        )


def _read_shards(spark: SparkSession, path: SharedPath) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(str(path / "shards"))


def _manifest(shards: DataFrame) -> DataFrame:
    shard_stats = shards.groupBy("shard").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # The running total runs in a single task, but over only one row per shard.
    cumulative_window = Window.partitionBy(col("shard").isNull()).orderBy("shard")
    return shard_stats.withColumn(
        "start", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )


def read_token_files(spark: SparkSession, path: str | SharedPath) -> DataFrame:
    """Read ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    path = SharedPath(spark, path)
    shard_offsets = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(str(path / "manifest"))
        .select("shard", "start")
    )
    joined = _read_shards(spark, path).join(broadcast_if_small(shard_offsets), "shard")
    return joined.select(
        "doc_id", (col("start") + col("shard_start")).alias("start"), "n_tokens", "ids"
    )
