"""Test cover trees and embedding duplicate groups against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from carbontally.llm import embedding_duplicates, queries
from carbontally.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    DualTraversal,
    normalize_vectors,
    cosine_to_distance,
    level_radius,
)
from carbontally.llm.embedding_duplicates import embedding_duplicate_groups
from tests.support import collect_sorted_tuples


def generate_gaussian_mixture(seed, num_clusters, cluster_size, dim, spreads):
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        normalize_vectors(rng.normal(size=(num_clusters, dim))), cluster_size, axis=0
    )
    noise_std = np.repeat(rng.choice(spreads, num_clusters), cluster_size)[
        :, None
    ] / np.sqrt(dim)
    scales = rng.uniform(0.1, 9, (len(centres), 1))
    return rng.permutation(
        (centres + noise_std * rng.normal(size=centres.shape)) * scales
    )


VECTOR_GENERATORS = {
    "sphere": lambda: generate_gaussian_mixture(1, 900, 1, 5, [0]),
    "clusters": lambda: generate_gaussian_mixture(
        2, 12, 80, 32, [1e-9, 0.02, 0.33, 0.5]
    ),
    "noise": lambda: generate_gaussian_mixture(3, 300, 2, 64, [0.1, 0.33, 3]),
}


def find_groups_brute_force(ids, vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = np.array(ids)
    while (
        (min_labels := np.where(adjacency, components, components.max()).min(axis=1))
        != components
    ).any():
        components = min_labels
    return sorted(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            components.tolist(),
            (components == ids).tolist(),
        )
    )


def embeddings(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in ("vector", "cell", "digest", "kept", "n_links")}
    )


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(shape):
    tree = CoverTree.of(VECTOR_GENERATORS[shape](), 0.01)
    points = normalize_vectors(tree.vectors)
    for node in np.flatnonzero(np.diff(tree.children)):
        child_nodes = np.arange(tree.children[node], tree.children[node + 1])
        start, end = tree.starts[node], tree.ends[node]
        assert [*tree.starts[child_nodes], end] == [start, *tree.ends[child_nodes]]
        assert (
            cosine_to_distance(points[start:end] @ points[start]).max()
            <= tree.radii[node] + TOLERANCE
        )
        if end - start > 8 and tree.radii[node] > 0.01:
            half_radius = level_radius(tree.radii[node] - TOLERANCE) / 2
            centres = points[tree.starts[child_nodes]]
            assert tree.radii[child_nodes].max() <= half_radius + TOLERANCE
            assert (
                cosine_to_distance(centres @ centres.T)[
                    np.triu_indices(len(child_nodes), 1)
                ].min()
                > half_radius - TOLERANCE
            )


@pytest.mark.parametrize("threshold", [0.9, 0.0, 0.99])
@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_the_traversal_gives_each_close_pair_exactly_once(shape, threshold):
    left, right = (
        CoverTree.of(half, 0.01)
        for half in np.array_split(VECTOR_GENERATORS[shape](), 2)
    )
    pair_counts = np.zeros((len(left.order), len(right.order)), int)
    for left_nodes, right_nodes, linked in DualTraversal(
        left, right, threshold
    ).linked_nodes():
        for row, column in zip(*np.nonzero(linked)):
            left_node = left_nodes[row]
            right_node = right_nodes[column]
            pair_counts[
                left.starts[left_node] : left.ends[left_node],
                right.starts[right_node] : right.ends[right_node],
            ] += 1
    assert (
        pair_counts
        == (
            normalize_vectors(left.vectors) @ normalize_vectors(right.vectors).T
            >= threshold
        )
    ).all() and pair_counts.any()


def test_splitting_large_levels_preserves_all_pairs(monkeypatch):
    monkeypatch.setattr("carbontally.llm.cover_tree._PAIRS_AT_ONCE", 500)
    for shape in VECTOR_GENERATORS:
        test_the_traversal_gives_each_close_pair_exactly_once(shape, 0.9)


def test_traversal_prunes_distant_clusters_and_links_tight_clusters_in_bulk():
    tree = CoverTree.of(generate_gaussian_mixture(4, 20, 200, 64, [0.05]), 0.01)
    traversal = DualTraversal(tree, tree, 0.9)
    assert (
        sum(linked.sum() for _, _, linked in traversal.linked_nodes()) == 20
        and traversal.compared < 1000
    )


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_groups_match_brute_force_with_small_tiles_and_batches(
    spark, no_broadcast, monkeypatch, shape
):
    monkeypatch.setattr(embedding_duplicates, "_MOST_SHELF_TILES", 2)
    vectors = VECTOR_GENERATORS[shape]()
    vectors = np.concatenate([vectors, np.repeat(vectors[:2], [400, 1], axis=0)])
    ids = np.random.default_rng(5).permutation(len(vectors)).tolist()
    groups_df = embedding_duplicate_groups(
        embeddings(spark, zip(ids, vectors.tolist())), tile_vectors=100
    )
    assert collect_sorted_tuples(groups_df) == find_groups_brute_force(ids, vectors)


@pytest.mark.parametrize("most_shelf_tiles", [3, 8])
def test_tile_is_shuffled_once_per_batch_of_paired_tiles(
    spark, monkeypatch, most_shelf_tiles
):
    monkeypatch.setattr(embedding_duplicates, "_MOST_SHELF_TILES", most_shelf_tiles)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    vectors = np.concatenate(
        [VECTOR_GENERATORS["noise"](), generate_gaussian_mixture(7, 2, 150, 64, [0.33])]
    )
    original_requested_tiles = embedding_duplicates._requested_tiles
    batch_sizes = []

    def record_batch_sizes(pairs, tiles_per_batch):
        requests_df = original_requested_tiles(pairs, tiles_per_batch)
        batch_sizes.extend(
            size
            for (size,) in collect_sorted_tuples(
                requests_df.groupBy("pair", "is_other").count(), "count"
            )
        )
        return requests_df

    monkeypatch.setattr(embedding_duplicates, "_requested_tiles", record_batch_sizes)
    groups_df = embedding_duplicate_groups(
        embeddings(spark, enumerate(vectors.tolist())), tile_vectors=40
    )
    assert collect_sorted_tuples(groups_df) == find_groups_brute_force(
        list(range(len(vectors))), vectors
    )
    assert most_shelf_tiles / 2 < max(batch_sizes) <= most_shelf_tiles


def test_large_tight_clusters_are_linked_without_tile_comparisons(spark, monkeypatch):
    vectors = generate_gaussian_mixture(6, 4, 500, 32, [0.03])
    tile_pair_counts = []
    original_links_of_tiles = embedding_duplicates._links_of_tiles

    def record_tile_pair_count(points, cells, pairs, threshold):
        tile_pair_counts.append(pairs.count())
        return original_links_of_tiles(points, cells, pairs, threshold)

    monkeypatch.setattr(embedding_duplicates, "_links_of_tiles", record_tile_pair_count)
    groups_df = embedding_duplicate_groups(
        embeddings(spark, enumerate(vectors.tolist())), tile_vectors=200
    )
    assert collect_sorted_tuples(groups_df) == find_groups_brute_force(
        list(range(2000)), vectors
    ) and tile_pair_counts == [0]


def test_handles_edge_case_rows_and_empty_input(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        # Cosine similarity to the first vector is exactly 0.9 for the second and just below 0.9 for the third.
        *[
            (1, [1.0, 0.0, 0.0, 0.0]),
            (2, [9.0, 3.0, 3.0, 1.0]),
            (3, [9.0, -3.0, -3.0, -1.000000001]),
        ],
        *[
            (4, [1e300, 0.0]),
            (5, [5e-324, 0.0]),
            (5, [5e-324, 0.0]),
            (None, [1.0, 0.0]),
        ],
        *enumerate(invalid_vectors, 10),
    ]
    assert collect_sorted_tuples(
        embedding_duplicate_groups(embeddings(spark, rows))
    ) == [
        (None, 0, None, True),
        *[(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
        *[(4, 2, 4, True), (5, 2, 4, False), (5, 2, 4, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    ]
    assert (
        collect_sorted_tuples(embedding_duplicate_groups(embeddings(spark, []))) == []
    )


def test_query_matches_brute_force_on_sample_dataset(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    expected = find_groups_brute_force(
        table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist())
    )
    assert (
        collect_sorted_tuples(
            queries.embedding_duplicates(spark, str(data_root / "sf0.1"))
        )
        == expected
    )
