"""Find duplicate organizations by fuzzy matching names within an edit distance of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    sqrt,
    substr,
    trim,
    xxhash64,
)

from carbontally.operators.graphs import connected_components
from carbontally.operators.joins import lookup_join
from carbontally.session import get_shuffle_partitions
from carbontally.sources.scratch import stored

_MIN_BLOCK_LENGTH = 64


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse repeated spaces and trim it."""
    return trim(regexp_replace(lower(name), " {2,}", " "))


def find_duplicate_groups(organizations: DataFrame) -> DataFrame:
    """Label each organization with the lowest id and the size of its duplicate group.

    Names match if they are equal or differ by one insertion, deletion or substitution; empty names
    never match. Names are deduplicated first, so exact duplicates add no fuzzy matching cost.
    """
    name = normalize_name("organization_name")
    normalized = organizations.select("organization_id", name.alias("name"))
    distinct_names = stored(
        normalized.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("organization_id").alias("node"), count("*").alias("copies"))
    )
    labeled = distinct_names.join(
        connected_components(build_one_edit_edges(distinct_names)), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    groups = labeled.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("copies").alias("group_size")
    )
    name_groups = lookup_join(labeled, groups, ["component"], "inner", ["node"]).select(
        "name", "group_id", "group_size"
    )
    return lookup_join(
        normalized, name_groups, ["name"], "left", ["organization_id"]
    ).select(
        "organization_id",
        coalesce("group_id", "organization_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges between distinct names' ``node`` ids, with the same connectivity as all one-edit pairs.

    A name's patterns are formed by replacing one character with a wildcard or inserting a wildcard. Two
    names are one edit apart if and only if they share a pattern. Each node is linked to the lowest id sharing
    the pattern, which avoids enumerating pairs. The alphabet size bounds the number of names per pattern.
    """
    min_node = F.min("node").over(Window.partitionBy("pattern_a", "pattern_b"))
    # Repartition explicitly: each name expands to about fifty patterns, so size on disk understates the work.
    repartitioned = names.repartition(
        get_shuffle_partitions(names.sparkSession), "node"
    )
    edges = _wildcard_patterns(repartitioned).select(
        col("node").alias("left"), min_node.alias("right")
    )
    return edges.filter(col("left") != col("right")).distinct()


def _wildcard_patterns(names: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint, split over two columns, for each wildcard pattern of a name.

    Hashing the whole name for each wildcard would take quadratic time. Patterns are split into blocks of
    about the square root of their length, and the text outside a block is hashed once per block.
    """
    name = col("name")
    replaced = col("replaced")
    block_size = col("size")
    start = col("start")
    length = F.length(name) + 1 - replaced
    variants = names.select(
        "node", name, explode(array(lit(0), lit(1))).alias("replaced")
    ).withColumns(
        {
            "length": length,
            "size": greatest(ceil(sqrt(length)).cast("int"), lit(_MIN_BLOCK_LENGTH)),
        }
    )
    blocks = variants.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, block_size))
    )
    width = least(block_size, col("length") - start)
    block_text_length = width - 1 + replaced
    prefix = substr(name, lit(1), start)
    suffix = substr(name, start + block_text_length + 1)
    hashed = blocks.select(
        "node",
        replaced,
        width.alias("width"),
        substr(name, start + 1, block_text_length).alias("block"),
        xxhash64(lit(0), start, prefix, suffix).alias("outside_a"),
        xxhash64(lit(1), suffix, prefix, start).alias("outside_b"),
    )
    block = col("block")
    wildcard_pos = col("place")
    head = substr(block, lit(1), wildcard_pos)
    tail = substr(block, wildcard_pos + replaced + 1)
    return hashed.withColumn(
        "place", explode(sequence(lit(0), col("width") - 1))
    ).select(
        "node",
        xxhash64("outside_a", wildcard_pos, head, tail).alias("pattern_a"),
        xxhash64("outside_b", tail, head, wildcard_pos).alias("pattern_b"),
    )
