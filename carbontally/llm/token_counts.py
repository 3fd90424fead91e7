"""Cached token counting that encodes each distinct text once across duplicates and repeated runs.

The cache is a Parquet directory partitioned by tokenizer version. Entries are keyed by content digest,
so concurrent appends are safe and duplicate rows are harmless.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from carbontally.llm.runtime import broadcast_if_small, per_text
from carbontally.llm.tokenizer import Tokenizer
from carbontally.operators.joins import lookup_join
from carbontally.sources.files import SharedPath
from carbontally.sources.scratch import stored

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def _count_text_tokens(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(tokenizer.encode(texts)[1]), pa.int64())


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_dir: str | SharedPath
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cached`` (in the cache before this call) per row.

    Cache lookups use only digests. For each missing digest, one document is re-read and encoded, and its count is
    appended to the cache. Null or empty text has zero bytes and tokens. Duplicate and null ids are counted normally.
    Extra columns are ignored regardless of name, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    partition_dir = str(
        (SharedPath(spark, cache_dir) / f"tokenizer={tokenizer.version}").make_folder()
    )
    digest = unhex(sha2(tokenizer.normalised(col("text")), 256)).alias("digest")
    # Use a hash of the id as the row key, since ids may be null.
    keyed = docs.select("doc_id", "text", digest, xxhash64("doc_id").alias("row"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    digests = stored(keyed.select("doc_id", "digest", "row", n_bytes))

    cached_counts = spark.read.schema(CACHE_SCHEMA).parquet(partition_dir)
    row_counts = digests.groupBy("digest", "row").count()
    first_rows = row_counts.groupBy("digest").agg(
        F.min("row").alias("row"), min_by("count", "row").alias("count")
    )
    misses = stored(first_rows.join(cached_counts, "digest", "left_anti"))
    if not misses.isEmpty():
        miss_keys = misses.select(xxhash64("digest", "row").alias("wanted"))
        texts = keyed.join(
            broadcast_if_small(miss_keys),
            xxhash64("digest", "row") == col("wanted"),
            "left_semi",
        )
        if not misses.filter(col("count") > 1).isEmpty():
            # Rows with the same digest and id can only be deduplicated with a shuffle.
            texts = texts.dropDuplicates(["digest"])
        entries = texts.select(
            "digest",
            per_text(partial(_count_text_tokens, tokenizer), "bigint").alias(
                "n_tokens"
            ),
        )
        entries.write.mode("append").parquet(partition_dir)

    counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(partition_dir)
        .join(digests.select("digest").distinct(), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
        .join(misses.select("digest", lit(False).alias("cached")), "digest", "left")
    )
    joined = lookup_join(digests, counts, ["digest"], "inner", ["row"])
    return joined.select(
        "doc_id", "n_bytes", "n_tokens", coalesce("cached", lit(True)).alias("cached")
    )
