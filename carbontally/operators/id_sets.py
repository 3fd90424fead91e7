"""Exact sets of integer ids stored as bitmaps, using about one bit per id when ids are sequential."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    conv,
    count,
    getbit,
    shiftright,
    substring,
    when,
)
from pyspark.sql.types import BinaryType

from carbontally.schemas import LONG, schema
from carbontally.session import get_broadcast_threshold
from carbontally.sources.scratch import stored_and_measured

ID_BITMAPS = schema(id_bucket=LONG, id_bitmap=BinaryType())
# Spark's bitmaps have 32,768 bits.
_BUCKET_BITS = 15
_BITMAP_BYTES = 2**_BUCKET_BITS // 8


def _bucket(key: str) -> Column:
    return shiftright(col(key).cast("long"), _BUCKET_BITS)


def _position(key: str) -> Column:
    return col(key).cast("long").bitwiseAND(2**_BUCKET_BITS - 1)


def _is_bit_set(bitmap: str, key: str) -> Column:
    position = _position(key).cast("int")
    byte = conv(F.hex(substring(bitmap, shiftright(position, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return getbit(byte, position.bitwiseAND(7)) == 1


def build_id_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap set from ``key``, which must not be null. Unioning two results gives the union of their sets."""
    return df.groupBy(_bucket(key).alias("id_bucket")).agg(
        bitmap_construct_agg(_position(key)).alias("id_bitmap")
    )


def anti_join_bitmaps(df: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``bitmaps``.

    First scans only the key column to find the buckets with new ids. Only those buckets are joined to ``df``,
    by broadcast if they are small enough, and predicate pushdown skips row groups below the first of them.
    """
    combined = build_id_bitmaps(df, key).unionByName(
        bitmaps.withColumn("known", col("id_bitmap")), allowMissingColumns=True
    )
    buckets = combined.groupBy("id_bucket").agg(
        bitmap_or_agg("known").alias("known"),
        bitmap_or_agg("id_bitmap").alias("either"),
    )
    known_ids = when(bitmap_count("known") > 0, col("known"))
    changed_buckets = buckets.filter(col("known") != col("either")).select(
        "id_bucket", known_ids.alias("id_bitmap")
    )
    changed_buckets, metrics = stored_and_measured(
        changed_buckets, buckets=count("*"), first=F.min("id_bucket")
    )
    if not metrics["buckets"]:
        return df.limit(0)
    # Bitmaps compress so well that file size is not a usable estimate of their size in memory.
    can_broadcast = metrics["buckets"] * _BITMAP_BYTES <= get_broadcast_threshold(
        df.sparkSession
    )
    return (
        df.filter(col(key) >= metrics["first"] << _BUCKET_BITS)
        .join(
            changed_buckets.hint("broadcast" if can_broadcast else "merge"),
            _bucket(key) == col("id_bucket"),
        )
        .filter(col("id_bitmap").isNull() | ~_is_bit_set("id_bitmap", key))
        .select(*df.columns)
    )
