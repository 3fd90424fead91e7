"""Near-duplicate detection with MinHash LSH, verifying candidate pairs on their full shingle sets.

1. Documents with identical shingle sets are linked immediately, and only the first is processed further.
2. Each bucket forms a star graph: members are compared only with its centre, so the pair count grows linearly.
3. A star misses members that are similar to each other but not to the centre. Where these still span several groups,
   an exact prefix-filter join on their rarest shingles, independent of the LSH bands, finds the remaining links.

No pair of documents has its sets compared twice. Only the banding is probabilistic: with the defaults, the false
negative rate for a pair at the threshold is 5 in a million.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    bitwise_not,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from carbontally.llm.components import smallest_reachable
from carbontally.llm.runtime import (
    broadcast_if_small,
    join_lookup_table,
    per_text,
    exclude_doc_ids,
)
from carbontally.llm.sketches import PARITY_WORDS, fingerprints, sets_with_parities
from carbontally.sources.scratch import stored, working_steps

_MEMBERS_PER_TASK = 500


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    bands: int = 32,
    band_rows: int = 4,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least ``percent``. Each connected
    component is identified by its smallest id, and that document is kept. Text that is null or has no words is never
    linked. Rows that share an id count as one document, which is linked if any of its texts is. A row with a null id
    has no component and is kept. Other columns are ignored regardless of name, and empty input yields an empty result.
    """
    docs = docs.select("doc_id", "text")
    signature_col = per_text(
        partial(fingerprints, shingle_words, bands, band_rows),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    shingle_set_col = per_text(
        partial(sets_with_parities, shingle_words),
        "shingles array<bigint>, parity array<bigint>",
    )
    with working_steps() as keep_result:
        signatures = stored(
            docs.select("doc_id", signature_col.alias("print")).select(
                "doc_id", "print.*"
            )
        )
        valid_signatures = signatures.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )

        exact_duplicates = stored(_find_exact_duplicates(valid_signatures))
        duplicate_keys = broadcast_if_small(exact_duplicates.select("doc_id", "digest"))
        members = stored(
            _get_bucket_members(
                valid_signatures.join(duplicate_keys, ["doc_id", "digest"], "left_anti")
            )
        )
        bucket_size_totals = _prepare_join_side(
            members.groupBy("doc_id").agg(F.sum("size").alias("company"))
        )
        candidates = docs.join(bucket_size_totals, "doc_id", "left_semi")
        sets = stored(
            candidates.select("doc_id", shingle_set_col.alias("set")).select(
                "doc_id", "set.*"
            )
        )

        bucket_edges = stored(_star_edges(members, bucket_size_totals))
        star_edges = stored(bucket_edges.drop("bucket").distinct())
        groups = smallest_reachable(
            _confirmed(star_edges, sets, percent).union(
                exact_duplicates.select("doc_id", "first_id")
            )
        )
        # Each centre has already been compared with its whole bucket, so only the other members can be missing a link.
        centres = bucket_edges.select(
            "bucket", col("other_id").alias("doc_id")
        ).distinct()
        non_centres = join_lookup_table(
            members, centres, ["bucket", "doc_id"], "left_anti", ["doc_id"]
        )
        remaining_edges = stored(
            _exclude_compared_edges(
                _find_cross_group_edges(non_centres, sets, groups, percent), star_edges
            )
        )
        if not remaining_edges.isEmpty():
            groups = smallest_reachable(
                groups.union(_confirmed(remaining_edges, sets, percent))
            )

        result = _with_group(
            signatures.select("doc_id", "n_shingles"), groups
        ).withColumnRenamed("group", "component_id")
        return keep_result(
            result.withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
        )


def _prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate for a join on document ids, and broadcast it if it is small."""
    return broadcast_if_small(stored(rows))


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that shares its ``digest`` with a smaller id, with the smallest as ``first_id``."""
    id_ranges = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    canonical_ids = id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")
    duplicates = join_lookup_table(
        signatures.select("doc_id", "digest"),
        canonical_ids,
        ["digest"],
        "inner",
        ["doc_id"],
    )
    return duplicates.filter(col("doc_id") > col("first_id"))


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members and ``size`` of each LSH ``bucket`` that has more than one member."""
    members = signatures.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return join_lookup_table(
        members, bucket_sizes.filter(col("size") > 1), ["bucket"], "inner", ["doc_id"]
    )


def _star_edges(members: DataFrame, company: DataFrame) -> DataFrame:
    """Return an edge from each bucket member to the bucket's centre.

    The centre is the member with the highest ``company``, the total size of all its buckets. It is closest to the
    content the others share, so its edges are the most likely to pass verification, and it tends to be the centre of
    their other buckets too.
    """
    rank = struct("company", bitwise_not("doc_id"))
    centres = (
        members.join(company, "doc_id")
        .groupBy("bucket")
        .agg(max_by("doc_id", rank).alias("other_id"))
    )
    edges = join_lookup_table(members, centres, ["bucket"], "inner", ["doc_id"]).filter(
        col("doc_id") != col("other_id")
    )
    return edges.select("bucket", "doc_id", "other_id")


def _exclude_compared_edges(edges: DataFrame, compared_edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop those already in ``compared_edges``, ignoring direction."""
    endpoints = [
        greatest("doc_id", "other_id").alias("doc_id"),
        least("doc_id", "other_id").alias("other_id"),
    ]
    return (
        edges.select(*endpoints)
        .distinct()
        .join(compared_edges.select(*endpoints), ["doc_id", "other_id"], "left_anti")
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether two sets with ``overlap`` shingles in common reach a Jaccard similarity of ``percent``."""
    return (100 + percent) * overlap >= percent * (size.cast("long") + other_size)


def _salt_count(members: Column) -> Column:
    return ceil(members / _MEMBERS_PER_TASK).alias("shares")


def _explode_salts() -> Column:
    return explode(sequence(lit(0).cast("long"), col("shares") - 1)).alias("share")


def _doc_salt() -> Column:
    return pmod(xxhash64("doc_id"), "shares").alias("share")


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter materialized ``doc_id``/``other_id`` edges by Jaccard similarity. Large stars are salted to avoid skew."""
    sets = sets.select("doc_id", "shingles")
    salt_counts = edges.groupBy("other_id").agg(_salt_count(count("*")))
    edges = _prepare_join_side(
        join_lookup_table(edges, salt_counts, ["other_id"], "inner", ["doc_id"]).select(
            "doc_id", "other_id", _doc_salt()
        )
    )
    centres = sets.toDF("other_id", "other_shingles").join(
        _prepare_join_side(edges.drop("doc_id").distinct()), "other_id"
    )
    pairs = sets.join(edges, "doc_id").join(centres, ["other_id", "share"])
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles"), F.size("other_shingles"), percent
    )
    return pairs.filter(is_similar).select("doc_id", "other_id")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each document's ``group``, defaulting to its own id if it has no links."""
    return rows.join(broadcast_if_small(groups), "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )


def _select_prefix_tokens(
    members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """For members of multi-group buckets, return each ``token`` that could be the rarest shared with a near duplicate.

    Only shingles that occur in several groups can be shared across them. Shingles found in exactly the same documents,
    such as those of a common passage, collapse into one token. ``rest`` counts a document's shingles from that token
    on, rarest first, so it is an upper bound on the overlap with any document that has none of the rarer ones.
    """
    has_multiple_groups = (F.min("group") < F.max("group")).alias("several")
    member_groups = _with_group(members.select("bucket", "doc_id"), groups)
    mixed_buckets = (
        member_groups.groupBy("bucket")
        .agg(has_multiple_groups)
        .filter("several")
        .select("bucket")
    )
    candidates = (
        join_lookup_table(
            member_groups, mixed_buckets, ["bucket"], "left_semi", ["doc_id"]
        )
        .select("doc_id", "group")
        .distinct()
    )
    # Rows that share an id may have different shingle sets, so distinguish them by fingerprint.
    shingles = sets.join(_prepare_join_side(candidates), "doc_id").select(
        "doc_id",
        "group",
        _set_fingerprint(),
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    token = xxhash64(count("*"), bit_xor(xxhash64("doc_id"))).alias("token")
    tokens = shingles.groupBy("shingle").agg(
        has_multiple_groups, count("*").alias("docs"), token
    )
    cross_group_shingles = join_lookup_table(
        shingles,
        tokens.filter("several").drop("several"),
        ["shingle"],
        "inner",
        ["doc_id"],
    )
    frequency_window = Window.partitionBy("doc_id", "set").orderBy(
        desc("docs"), desc("token")
    )
    token_counts = cross_group_shingles.groupBy(
        "doc_id", "set", "group", "size", "docs", "token"
    ).count()
    ranked = token_counts.withColumn(
        "rest", F.sum("count").over(frequency_window)
    ).drop("docs", "count")
    return stored(
        ranked.filter(100 * col("rest") >= percent * col("size").cast("long"))
    )


def _set_fingerprint() -> Column:
    return F.hash("parity").alias("set")


def _meetings(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Self-join documents on prefix tokens (Xiao et al., 2008), with the matched document in ``other_`` columns.

    The smaller of two similar sets shares a larger fraction of its shingles, so its prefix is shorter. The larger set
    must have enough shingles remaining to match the smallest set with that token. Members of a token's largest group
    are never paired with each other, so a huge cluster adds only its size in pairs for each document outside it.
    Frequent tokens are salted to avoid skew.
    """
    size, max_overlap = col("size"), col("rest")
    can_be_smaller = _meets_jaccard_threshold(max_overlap, size, size, percent)
    group_stats = prefixes.groupBy("token", "group").agg(
        count("*").alias("members"), F.min(when(can_be_smaller, size)).alias("smallest")
    )
    token_stats = group_stats.groupBy("token").agg(
        count("*").alias("groups"),
        max_by("group", struct("members", "group")).alias("largest_group"),
        F.min("smallest").alias("smallest"),
        _salt_count(F.sum("members")),
    )
    candidates = join_lookup_table(
        prefixes, token_stats.filter(col("groups") > 1), ["token"], "inner", ["doc_id"]
    )
    candidates = candidates.filter(
        (size >= col("smallest"))
        & _meets_jaccard_threshold(max_overlap, size, col("smallest"), percent)
    )
    candidates = stored(
        candidates.join(
            sets.select("doc_id", _set_fingerprint(), "parity").distinct(),
            ["doc_id", "set"],
        )
    )

    # On both sides, the is_insider join key says whether the larger document is in the token's largest group.
    # A smaller document in that group only joins to documents outside it.
    in_largest_group = col("group") == col("largest_group")
    join_flags = when(in_largest_group, lit([False])).otherwise(lit([False, True]))
    other_columns = [
        col(name).alias(f"other_{name}")
        for name in ("doc_id", "group", "size", "rest", "parity")
    ]
    smaller_docs = candidates.filter(can_be_smaller).withColumn(
        "is_insider", explode(join_flags)
    )
    larger_docs = candidates.select(
        "*", _doc_salt(), in_largest_group.alias("is_insider")
    )
    join_keys = ["token", "is_insider"]
    return larger_docs.join(
        smaller_docs.select(*join_keys, _explode_salts(), *other_columns),
        [*join_keys, "share"],
    )


def _find_cross_group_edges(
    members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return candidate edges that cover every near-duplicate pair in the same bucket but in different groups.

    Positional filtering and parity bitmaps prune nearly all dissimilar pairs during the join, at a cost of a few
    instructions per pair and before any output row is built.
    """
    size = col("size")
    other_size = col("other_size")
    hamming_distance = sum(
        bit_count(col("parity")[idx].bitwiseXOR(col("other_parity")[idx]))
        for idx in range(PARITY_WORDS)
    )
    is_larger = (size > other_size) | (
        (size == other_size) & (col("doc_id") > col("other_doc_id"))
    )
    candidate_pairs = _meetings(
        _select_prefix_tokens(members, sets, groups, percent), sets, percent
    ).filter(
        is_larger
        & (col("group") != col("other_group"))
        & _meets_jaccard_threshold(
            least("rest", "other_rest"), size, other_size, percent
        )
        & _meets_jaccard_threshold(
            shiftright(size.cast("long") + other_size - hamming_distance, 1),
            size,
            other_size,
            percent,
        )
    )
    return candidate_pairs.select("doc_id", col("other_doc_id").alias("other_id"))


def deduplicate_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ``docs`` rows marked as kept in ``groups``, unchanged. Duplicate ids keep the text that sorts last."""
    doc_status = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = stored(
        doc_status.filter(
            col("doc_id").isNotNull() & (~col("kept") | (col("rows") > 1))
        )
    )
    unique_docs = exclude_doc_ids(docs, affected_ids.select("doc_id"))
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.select("doc_id", "text", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        max_by("row", coalesce("text", lit(""))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
