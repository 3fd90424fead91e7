"""Tests for Orchard's nearest-neighbor search and product quantization against brute-force search."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from carbontally.llm import queries
from carbontally.llm.orchard import OrchardIndex
from carbontally.llm.vector_codes import fit_codebooks
from tests.llm.corpus import write_table
from tests.support import collect_sorted_tuples


def find_nearest_brute_force(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def compute_reference_codes(vectors, codebook_size=256, dtype=np.int64):
    """Return the expected codes, quantization errors and codebooks. Vectors must be sorted by ID."""
    fixed_point = np.array(
        [[math.floor(1024 * Fraction(x)) for x in vector] for vector in vectors], dtype
    )
    codes, errors, codebooks = [], 0, []
    for points in np.split(fixed_point, 4, axis=1):
        centroids = points[:codebook_size].copy()
        for _ in range(4):
            nearest = find_nearest_brute_force(points, centroids)[0]
            for index in set(nearest):
                centroids[index] = points[nearest == index].sum(axis=0) // int(
                    (nearest == index).sum()
                )
        nearest, distances = find_nearest_brute_force(points, centroids)
        codes = [*codes, nearest.tolist()]
        errors = errors + distances
        codebooks = [*codebooks, centroids.tolist()]
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks


def embeddings(spark, rows, tasks=3):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).repartition(tasks)
    return df.withColumns({name: lit("extra") for name in ("vector", "code", "sums")})


def encoded(df, codebooks):
    return df.select("vec_id", codebooks.encode().alias("encoded")).select(
        "vec_id", "encoded.*"
    )


@pytest.mark.parametrize(
    ("size", "width", "spread"),
    [(1, 3, 9), (9, 1, 4), (256, 2, 3), (256, 16, 500), (5, 0, 1)],
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    size, width, spread
):
    rng = np.random.default_rng(size)
    centroids = 2 * rng.integers(-spread, spread, (size, width))
    points = rng.integers(-3 * spread, 3 * spread, (3000, width))
    assert np.array_equal(
        OrchardIndex(centroids).nearest(points),
        find_nearest_brute_force(points, centroids),
    )


@pytest.mark.parametrize("bits", [9, 10, 11, 12, 24, 25, 26, 27])
def test_distances_are_exact_around_float_precision_limits(bits):
    rng = np.random.default_rng(bits)
    centroids = np.column_stack(
        [np.full(40, 2**bits - 9), rng.integers(-4, 5, (40, 2))]
    )
    points = np.column_stack([np.full(500, 9 - 2**bits), rng.integers(-4, 5, (500, 2))])
    assert np.array_equal(
        OrchardIndex(centroids).nearest(points),
        find_nearest_brute_force(points, centroids),
    )


def test_initial_guess_finds_exact_centroid_match():
    centroids = np.random.default_rng(0).permutation(256 * 16).reshape(256, 16)
    index = OrchardIndex(centroids)
    assert (
        index.nearest(centroids)[0].tolist() == list(range(256)) and index.compared == 0
    )


def test_search_never_revisits_centroids_and_prunes_most_in_low_dimensions():
    rng = np.random.default_rng(1)
    for width, max_comparisons in [(2, 80), (64, 255)]:
        index = OrchardIndex(rng.integers(-1000, 1000, (256, width)))
        index.nearest(rng.integers(-1000, 1000, (1000, width)))
        assert index.compared <= 1000 * max_comparisons


def test_vector_codes_match_brute_force_and_skip_invalid_embeddings(
    spark, data_root, tmp_path
):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    rows = table.to_pylist()
    for row in rows[::7]:
        row["label"] = None
    invalid_vectors = [None, [None] * 64, [math.nan] * 64, [0.0] * 63 + [-math.inf]]
    invalid_rows = [
        {"vec_id": -1 - index, "embedding": vector, "label": 1}
        for index, vector in enumerate(invalid_vectors)
    ]
    data_dir = write_table(
        tmp_path,
        "embeddings",
        pa.Table.from_pylist([*rows[::-1], *invalid_rows], table.schema),
    )

    codes, errors, codebooks = compute_reference_codes(
        [row["embedding"] for row in rows]
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    assert collect_sorted_tuples(queries.vector_codes(spark, data_dir)) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


def test_large_components_stay_exact_when_partial_sums_merge_on_executors(
    spark, monkeypatch
):
    monkeypatch.setattr("carbontally.llm.vector_codes._SUMS_AT_ONCE", 2)
    vectors = np.random.default_rng(2).normal(size=(60, 8))
    vectors[[1, 30, 31]] *= [[1e308 / 9], [3e38], [1e6]]
    codes, errors, centroids = compute_reference_codes(vectors.tolist(), 5, object)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()), tasks=5)
    codebooks = fit_codebooks(embeddings_df, entries=5)
    assert codebooks.entries.tolist() == centroids
    expected_errors = [error if error < 2**63 else None for error in errors]
    assert collect_sorted_tuples(encoded(embeddings_df, codebooks)) == list(
        zip(range(60), codes, expected_errors)
    )


def test_small_input_encodes_losslessly_and_invalid_vectors_get_null_codes(spark):
    vector_a = [0.5, -0.25, 1.0, 0.0, 3.0]
    vector_b = [-1.0, 2.0, 0.75, 8.0, -0.5]
    embeddings_df = embeddings(
        spark,
        [
            (None, vector_a),
            (2, vector_a),
            (2, vector_a),
            (1, vector_b),
            (3, [1.0]),
            (4, None),
            (5, []),
        ],
    )
    codebooks = fit_codebooks(embeddings_df)
    decoded_df = encoded(embeddings_df, codebooks).withColumn(
        "decoded", codebooks.decode()
    )
    assert collect_sorted_tuples(decoded_df) == [
        (None, b"\1\1\1\0", 0, vector_a),
        (1, b"\0\0\0\0", 0, vector_b),
        *[(2, b"\1\1\1\0", 0, vector_a)] * 2,
        *[(vec_id, None, None, None) for vec_id in (3, 4, 5)],
    ]
    empty_codebooks = fit_codebooks(embeddings(spark, []))
    assert empty_codebooks.sha256() == hashlib.sha256().hexdigest() and set(
        collect_sorted_tuples(encoded(embeddings_df, empty_codebooks), "code")
    ) == {(None,)}
