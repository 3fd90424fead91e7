"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from carbontally.session import fits_broadcast, get_shuffle_partitions

_SAMPLE_ONE_IN = 100
_MIN_SAMPLED_ROWS = 8
# The Bloom filter has 2**21 cells of 64 bits, and a key sets four bits of one cell.
_BLOOM_CELL_BITS = 21
_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, salting hot keys if needed.

    If either side is small, Spark broadcasts it or has little to shuffle. Otherwise, hot keys are detected
    by sampling. Their rows are salted across all partitions with a hash of ``salt_cols``, which should
    uniquely identify a row, and only their lookup rows are replicated. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return df.join(lookup_df, keys, how)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    row_hash = xxhash64(*salt_cols)
    hot_keys = _find_hot_keys(df, key_hash, row_hash, num_partitions)
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    is_hot = key_hash.isin(hot_keys)
    salted = df.withColumn(
        "_salt",
        when(is_hot, pmod(row_hash, lit(num_partitions)).cast("int")).otherwise(0),
    )
    replicated = lookup_df.withColumn(
        "_salt",
        explode(sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    df: DataFrame, key_hash: Column, row_hash: Column, num_partitions: int
) -> list[int]:
    """Return hashes of the keys (fewer than ``2 * num_partitions``) with over half an average partition's rows."""
    sample = df.filter(pmod(xxhash64(row_hash), lit(_SAMPLE_ONE_IN)) == 0).select(
        key_hash.alias("key")
    )
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(2 * num_partitions + 1)
        .collect()
    )
    threshold = max(counts.pop(None, 0) / (2 * num_partitions), _MIN_SAMPLED_ROWS)
    return [key for key, count in counts.items() if count > threshold]


def flag_present(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``key`` exists in ``lookup_df``, where it must be unique."""
    joined = lookup_join(
        df, lookup_df.select(key, lit(True).alias(flag_col)), [key], "left", salt_cols
    )
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    Builds a Bloom filter from the keys and broadcasts its non-empty cells: at most two million pairs of numbers,
    regardless of key count. The false positive rate is 1 in 3,000 at four million keys and 1 in 30 at sixteen
    million, so follow it with an exact join.
    """
    key_hash = xxhash64(key)
    cell = shiftrightunsigned(key_hash, 64 - _BLOOM_CELL_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom_filter = keys_df.groupBy(cell.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    might_contain = (cell == col("_cell")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def build_report_grid(
    line_items: DataFrame, groups: DataFrame, group_key: str
) -> DataFrame:
    """Build the Cartesian product of a report's line items and its groups, such as consumer groups.

    Both sides must already be deduplicated by key, so that the cost is proportional to the report size.
    Groups are hash-partitioned across tasks, and neither side has to fit in a single task.
    """
    num_partitions = get_shuffle_partitions(line_items.sparkSession)
    bucketed = groups.withColumn("_share", pmod(F.hash(group_key), lit(num_partitions)))
    replicated = line_items.withColumn(
        "_share", explode(sequence(lit(0), lit(num_partitions - 1)))
    )
    return bucketed.join(replicated, "_share").drop("_share")
