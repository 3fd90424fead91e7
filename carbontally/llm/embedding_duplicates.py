"""Exact near-duplicate grouping of embeddings by cosine similarity, using dual-tree traversal of cover trees.

1. Deduplicate identical vectors, keeping a count of the copies.
2. Build the top levels of the tree in Spark. A cell with too many vectors for one task is split by building a cover
   tree on one of its tiles: the large nodes become child cells and are assigned the vectors they cover. Candidate
   cell pairs are expanded at each level, and pruned when the gap between their covering balls exceeds the threshold.
3. For cell pairs that lie entirely within the threshold, compute edge counts from the cell counts alone.
4. Split the remaining cells into tiles, each with its own tree, and batch the tiles into groups (``shelf`` in column
   names). Each task traverses all tree pairs across two groups, so a tile is shuffled only once per partner group.

Pruning depends on the data. Clustered data and data of low intrinsic dimension are cheap. Vectors distributed
uniformly over many dimensions leave little for any exact method to prune, and take quadratic time.
"""

from __future__ import annotations

import io
import math
from dataclasses import fields
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from carbontally.llm.components import union_components, smallest_reachable
from carbontally.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    DualTraversal,
    normalize_vectors,
    cosine_to_distance,
    level_radius,
)
from carbontally.llm.runtime import to_list_array, prepare_workers, release_memory
from carbontally.llm.vectors import is_valid_vector, to_matrix
from carbontally.llm.words import lengths_to_offsets
from carbontally.operators.joins import lookup_join
from carbontally.session import get_shuffle_partitions
from carbontally.sources.scratch import stored, stored_and_measured, working_steps

_MAX_BRANCHES = 256
_MAX_TILE_COMPONENTS = 1 << 20
_MOST_SHELF_TILES = 8
_EDGE_COUNTS_SCHEMA = "digest struct<high: bigint, low: bigint>, vec_id bigint, n_links bigint, other_id bigint"
_POINT_COLUMNS = ["vec_id", "copies", "digest", "vector"]


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    vector: str = "embedding",
    tile_vectors: int = 4096,
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. Each connected
    component is identified by its smallest id, and that row is kept. Vectors that are null, empty or zero, or contain
    a null or non-finite element, have no links, and vectors of different dimensions are never linked to each other.
    Rows that share an id each count as a link and belong to the same component. A row with a null id has no links and
    no component, and is kept. Other columns are ignored, and empty input gives an empty result. A task holds at most
    16 tiles of about ``tile_vectors`` vectors each (fewer in high dimensions); tile size does not affect the result.
    """
    prepare_workers(embeddings.sparkSession)
    max_distance = float(cosine_to_distance(threshold))
    is_valid = (
        col("vec_id").isNotNull()
        & is_valid_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    digest = when(
        is_valid,
        struct(
            xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
        ),
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), digest.alias("digest"), col(vector).alias("vector")
    )
    with working_steps() as materialize_result:
        points = (
            rows.where(col("digest").isNotNull())
            .groupBy("digest", "vector")
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        points, cells, pairs = _partition_into_cells(points, max_distance, tile_vectors)
        is_fully_connected = col("apart") + col("radii") <= max_distance - TOLERANCE
        edge_counts = stored(
            _count_fully_connected_edges(points, cells, pairs.where(is_fully_connected))
        )
        edge_counts = edge_counts.unionByName(
            _links_of_tiles(points, cells, pairs.where(~is_fully_connected), threshold)
        )
        duplicate_counts = points.where(col("copies") > 1).select(
            "digest", "vec_id", (col("copies") - 1).alias("n_links")
        )
        digest_degrees = stored(
            edge_counts.drop("other_id")
            .unionByName(duplicate_counts)
            .groupBy("digest")
            .agg(F.min("vec_id").alias("first_id"), F.sum("n_links").alias("n_links"))
        )
        row_degrees = stored(
            lookup_join(
                rows.drop("vector"), digest_degrees, ["digest"], "left", ["vec_id"]
            ).drop("digest")
        )
        edges = edge_counts.select("vec_id", "other_id").union(
            row_degrees.select("vec_id", "first_id")
        )
        components = smallest_reachable(
            edges.where(col("vec_id") != col("other_id"))
        ).toDF("vec_id", "group")
        component_id = coalesce("group", "vec_id")
        return materialize_result(
            row_degrees.join(components, "vec_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _partition_into_cells(
    points: DataFrame, max_distance: float, tile_vectors: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign each point a ``cell``, and return the points, the cells and the candidate cell pairs.

    There is one root cell per vector dimensionality, centred on the origin. A cell is split again only if it is at
    most half the size of its parent, so the number of iterations is logarithmic at worst.
    """
    root_columns = {"cell": size("vector").cast("long"), "distance": lit(1.0)}
    points = stored(points.select(*_POINT_COLUMNS).withColumns(root_columns))
    origin = array_repeat(lit(0.0), col("cell").cast("int"))
    cells = _compute_cell_stats(points).withColumns(
        {"centre": origin, "parent": col("cell"), "parent_size": 2 * col("size")}
    )
    pairs = None
    while True:
        capacity = least(lit(tile_vectors), ceil(_MAX_TILE_COMPONENTS / size("centre")))
        cells = cells.withColumn("tiles", ceil(col("size") / capacity))
        should_split = (
            (col("tiles") > 1)
            & (2 * col("size") <= col("parent_size"))
            & (2 * col("radius") > max_distance)
        )
        cells, metrics = stored_and_measured(cells, crowded=count_if(should_split))
        pairs = stored(
            _expand_cell_pairs(
                pairs or cells.select("cell", col("cell").alias("other_cell")),
                cells,
                max_distance,
            )
        )
        if not metrics["crowded"]:
            return points, cells, pairs

        cells_to_split = cells.where(should_split).select("cell", "tiles")
        tiled_points = _assign_tiles(points, cells_to_split)
        branches = (
            tiled_points.where(col("tile") == 0)
            .groupBy("cell")
            .applyInArrow(
                lambda tile: _find_large_branches(tile, max_distance),
                "cell bigint, number bigint, centre array<double>, cover double",
            )
        )
        branches = stored(
            branches.withColumn("branch", xxhash64("cell", "number", "centre"))
        )
        if branches.isEmpty():
            return points, cells, pairs

        tile_branches = (
            branches.join(cells_to_split, "cell")
            .withColumn("tile", explode(_index_range("tiles")))
            .drop("tiles")
        )
        cogrouped = tiled_points.groupBy("cell", "tile").cogroup(
            tile_branches.groupBy("cell", "tile")
        )
        reassigned = cogrouped.applyInArrow(_assign_to_branches, points.schema)
        points = stored(
            lookup_join(
                points, cells_to_split, ["cell"], "left_anti", ["digest"]
            ).unionByName(reassigned)
        )
        parents = cells.select(
            col("cell").alias("parent"), col("size").alias("parent_size")
        )
        centres = branches.select("branch", "cell", "centre").union(
            cells.select("cell", "cell", "centre")
        )
        cells = (
            _compute_cell_stats(points)
            .join(centres.toDF("cell", "parent", "centre"), "cell")
            .join(parents, "parent")
        )


def _compute_cell_stats(points: DataFrame) -> DataFrame:
    return points.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.sum("copies").alias("weight"),
        F.max("distance").alias("radius"),
        F.min("vec_id").alias("first_id"),
    )


def _index_range(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _assign_tiles(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Hash-partition the points of the given cells into each cell's number of ``tiles``."""
    cell_points = lookup_join(
        points, cells.select("cell", "tiles"), ["cell"], "inner", ["digest"]
    )
    return cell_points.withColumn("tile", pmod(xxhash64("cell", "digest"), "tiles"))


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"other_{name}" for name in rows.columns])


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand parent cell pairs into distinct child pairs, pruning those ruled out by their covering radii."""
    balls = cells.select("parent", "cell", "centre", "radius")
    parent_pairs = pairs.select("cell", "other_cell").toDF("parent", "other_parent")
    squared_diffs = zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y))
    centre_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        parent_pairs.join(balls, "parent")
        .join(_with_other_prefix(balls), "other_parent")
        .where(
            (col("parent") != col("other_parent")) | (col("cell") <= col("other_cell"))
        )
        .select(
            "cell",
            "other_cell",
            centre_distance.alias("apart"),
            (col("radius") + col("other_radius")).alias("radii"),
        )
        .where(col("apart") <= col("radii") + max_distance + TOLERANCE)
    )


def _find_large_branches(tile: pa.Table, max_distance: float) -> pa.Table:
    """Return the nodes of a sample tile's cover tree estimated to cover at least half a tile of the cell's points."""
    tree = CoverTree.of(to_matrix(tile["vector"]), max_distance / 2)
    nodes = tree.heavy_nodes(
        len(tile) // min(2 * tile["tiles"][0].as_py(), _MAX_BRANCHES)
    )
    centres = normalize_vectors(tree.vectors)[tree.starts[nodes]]
    return pa.table(
        {
            "cell": np.full(len(nodes), tile["cell"][0].as_py()),
            "number": nodes,
            "centre": to_list_array(
                centres.ravel(), np.arange(len(nodes) + 1) * centres.shape[1]
            ),
            "cover": level_radius(tree.radii[nodes]),
        }
    )


def _assign_to_branches(tile: pa.Table, branches: pa.Table) -> pa.Table:
    """Assign each point to the nearest branch that covers it. Uncovered points stay in their current cell."""
    points = tile.select([*_POINT_COLUMNS, "cell", "distance"])
    if not len(tile) or not len(branches):
        return points
    distances = cosine_to_distance(
        normalize_vectors(to_matrix(tile["vector"])) @ to_matrix(branches["centre"]).T
    )
    distances[distances > branches["cover"].to_numpy()] = np.inf
    nearest = distances.argmin(axis=1)
    distance = distances.min(axis=1)
    is_covered = np.isfinite(distance)
    cell = np.where(
        is_covered, branches["branch"].to_numpy()[nearest], tile["cell"].to_numpy()
    )
    distance = np.where(is_covered, distance, tile["distance"].to_numpy())
    return (
        points.select(_POINT_COLUMNS)
        .append_column("cell", [cell])
        .append_column("distance", [distance])
    )


def _count_fully_connected_edges(
    points: DataFrame, cells: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each point's edge count over fully connected cell pairs, with an id from the same component."""
    cross_cell_pairs = pairs.where(col("cell") != col("other_cell"))
    symmetric_pairs = pairs.select("cell", "other_cell").union(
        cross_cell_pairs.select("other_cell", "cell")
    )
    neighbours = symmetric_pairs.join(
        _with_other_prefix(cells.select("cell", "weight", "first_id")), "other_cell"
    )
    is_self_pair = col("cell") == col("other_cell")
    neighbour_stats = stored(
        neighbours.groupBy("cell").agg(
            F.sum("other_weight").alias("weight"),
            bool_or(is_self_pair).alias("includes_own"),
            F.min("other_first_id").alias("other_id"),
        )
    )
    n_links = col("weight") - when(col("includes_own"), col("copies")).otherwise(0)
    point_stats = lookup_join(points, neighbour_stats, ["cell"], "inner", ["digest"])
    # Connect every point to one neighbouring cell, and each cell's first point to all neighbouring cells.
    cell_edges = (
        neighbours.join(cells, "cell")
        .select("first_id", "other_first_id")
        .toDF("vec_id", "other_id")
    )
    point_edges = point_stats.select(
        "digest", "vec_id", n_links.alias("n_links"), "other_id"
    )
    return point_edges.unionByName(cell_edges, allowMissingColumns=True)


def _links_of_tiles(
    points: DataFrame, cells: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Count edges in the remaining cell pairs, with one row per point and tile group pair in which it has edges."""
    spark = points.sparkSession
    tile_counts = cells.select("cell", "tiles")
    pairs_per_tile = when(
        col("cell") == col("other_cell"), (col("tiles") + 1) / 2
    ).otherwise(col("other_tiles"))
    pairs, pair_metrics = stored_and_measured(
        pairs.join(tile_counts, "cell").join(
            _with_other_prefix(tile_counts), "other_cell"
        ),
        tile_pairs=F.sum(col("tiles") * pairs_per_tile),
    )
    # Use the largest tile groups that still give every core a pair of groups to process.
    pairs_per_core = (
        int(pair_metrics["tile_pairs"] or 0) // spark.sparkContext.defaultParallelism
    )
    shelf_tiles = min(max(math.isqrt(pairs_per_core), 1), _MOST_SHELF_TILES)
    requests, request_metrics = stored_and_measured(
        _requested_tiles(pairs, shelf_tiles), count=F.count("*")
    )

    paired_cells = cells.join(
        pairs.select(explode(array("cell", "other_cell")).alias("cell")),
        "cell",
        "left_semi",
    )
    min_radius = float(cosine_to_distance(threshold)) / 4
    trees, tree_metrics = stored_and_measured(
        _assign_tiles(points, paired_cells)
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda tile: _build_tile_tree(tile, min_radius),
            "cell bigint, tile bigint, tree binary",
        ),
        count=F.count("*"),
    )
    # Shuffle the tiles in batches, each about twice the total size of all tiles.
    n_partitions = max(
        get_shuffle_partitions(spark), tree_metrics["count"] // _MOST_SHELF_TILES
    )
    n_batches = request_metrics["count"] // (2 * n_partitions * _MOST_SHELF_TILES) + 1

    def process_batch(batch: int) -> DataFrame:
        batch_trees = requests.where(pmod(xxhash64("pair"), n_batches) == batch).join(
            trees.hint("merge"), ["cell", "tile"]
        )
        by_pair = batch_trees.repartition(n_partitions, "pair").groupBy("pair")
        return stored(
            by_pair.applyInArrow(
                lambda tile_groups: _count_tile_group_edges(tile_groups, threshold),
                _EDGE_COUNTS_SCHEMA,
            )
        )

    return reduce(DataFrame.union, map(process_batch, range(n_batches)))


def _requested_tiles(pairs: DataFrame, shelf_tiles: int) -> DataFrame:
    """Expand cell pairs into one row per tile group ``pair`` and tile. ``is_other`` flags the second group's tiles."""
    group_counts = {
        f"{prefix}shelves": ceil(col(f"{prefix}tiles") / shelf_tiles)
        for prefix in ("", "other_")
    }
    group_pairs = (
        pairs.withColumns(group_counts)
        .withColumn("shelf", explode(_index_range("shelves")))
        .repartition(get_shuffle_partitions(pairs.sparkSession), "cell", "shelf")
        .withColumn("other_shelf", explode(_index_range("other_shelves")))
        .where(
            (col("cell") != col("other_cell")) | (col("shelf") <= col("other_shelf"))
        )
    )
    names = ["cell", "shelf", "shelves", "tiles"]
    sides = array(
        struct(*names), struct(*[col(f"other_{name}").alias(name) for name in names])
    )
    pair = struct("cell", "shelf", "other_cell", "other_shelf").alias("pair")
    tiles = sequence("side.shelf", col("side.tiles") - 1, "side.shelves")
    return group_pairs.select(
        pair, posexplode(array_distinct(sides)).alias("place", "side")
    ).select(
        "pair",
        (col("place") > 0).alias("is_other"),
        "side.cell",
        explode(tiles).alias("tile"),
    )


def _build_tile_tree(tile: pa.Table, min_radius: float) -> pa.Table:
    """Build a tile's cover tree and serialize it to one row, with the ids, copy counts and digests in tree order."""
    tree = CoverTree.of(to_matrix(tile["vector"]), min_radius)
    high, low = tile["digest"].flatten()
    columns = {
        "vec_id": tile["vec_id"],
        "copies": tile["copies"],
        "high": high,
        "low": low,
    }
    arrays = vars(tree) | {
        name: values.to_numpy()[tree.order] for name, values in columns.items()
    }
    arrays["vectors"] = tree.vectors.astype(
        tile["vector"].type.value_type.to_pandas_dtype()
    )
    np.savez(buffer := io.BytesIO(), **arrays)
    return tile.select(["cell", "tile"])[:1].append_column(
        "tree", pa.array([buffer.getvalue()])
    )


def _deserialize_tile_tree(
    serialized: bytes,
) -> tuple[CoverTree, dict[str, np.ndarray]]:
    arrays = dict(np.load(io.BytesIO(serialized)))
    arrays["vectors"] = arrays["vectors"].astype(np.float64)
    return CoverTree(*[arrays.pop(field.name) for field in fields(CoverTree)]), arrays


def _count_tile_group_edges(tile_groups: pa.Table, threshold: float) -> pa.Table:
    """Return each point's edge count between two tile groups, or within one, and its local component's root id."""
    trees, points = zip(
        *[_deserialize_tile_tree(tree.as_py()) for tree in tile_groups["tree"]]
    )
    points = {
        name: np.concatenate([tile[name] for tile in points]) for name in points[0]
    }
    n_links = np.zeros_like(points["copies"])
    roots = np.arange(len(points["copies"]))
    indices_by_tile = np.split(
        roots.copy(), np.cumsum([len(tree.order) for tree in trees])
    )
    left_tiles, right_tiles = (
        np.flatnonzero(tile_groups["is_other"].to_numpy() == side)
        for side in (False, True)
    )
    for tiles in (
        product(left_tiles, right_tiles)
        if len(right_tiles)
        else [*combinations(left_tiles, 1), *combinations(left_tiles, 2)]
    ):
        indices = np.concatenate([indices_by_tile[tile] for tile in tiles])
        counts, local_roots = _traverse_tile_trees(
            [trees[tile] for tile in tiles], points["copies"][indices], threshold
        )
        n_links[indices] += counts
        roots = union_components(roots, indices, indices[local_roots])

    digests = pa.StructArray.from_arrays(
        [points["high"], points["low"]], ["high", "low"]
    )
    release_memory()
    columns = {
        "digest": digests,
        "vec_id": points["vec_id"],
        "n_links": n_links,
        "other_id": points["vec_id"][roots],
    }
    return pa.table(columns).filter(n_links > 0)


def _traverse_tile_trees(
    trees: list[CoverTree], copies: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Count edges and merge components between two tiles, or within one, without enumerating point pairs.

    Points are indexed consecutively across both tiles. An update to all points under a node is recorded in a
    difference array at the ends of the node's range, then applied with a prefix sum.
    """
    left, right = trees[0], trees[-1]
    right_offset = len(copies) - len(right.order)
    cumulative_copies = lengths_to_offsets(copies)
    count_deltas, merge_deltas = np.zeros((2, len(copies) + 1), np.int64)
    roots = np.arange(len(copies))
    for rows, columns, adjacency in DualTraversal(
        left, right, threshold
    ).linked_nodes():
        ranges = [
            (left.starts[rows], left.ends[rows]),
            (right.starts[columns] + right_offset, right.ends[columns] + right_offset),
        ]
        # Within a single tile the traversal visits every pair in both directions, so only update one side.
        for (starts, ends), (other_starts, other_ends), matrix in zip(
            ranges[: len(trees)], ranges[::-1], (adjacency, adjacency.T)
        ):
            increments = matrix @ (
                cumulative_copies[other_ends] - cumulative_copies[other_starts]
            )
            np.add.at(
                count_deltas,
                np.concatenate([starts, ends]),
                np.concatenate([increments, -increments]),
            )
            np.add.at(
                merge_deltas,
                np.concatenate([starts + 1, ends]),
                np.repeat([1, -1], len(starts)),
            )
        left_roots = roots[ranges[0][0]]
        right_roots = roots[ranges[1][0]]
        row_indices, column_indices = np.nonzero(
            adjacency & (left_roots[:, None] != right_roots)
        )
        roots = union_components(
            roots, left_roots[row_indices], right_roots[column_indices]
        )

    merge_indices = np.flatnonzero(np.cumsum(merge_deltas) > 0)
    return np.cumsum(count_deltas)[:-1] - copies * (len(trees) == 1), union_components(
        roots, merge_indices - 1, merge_indices
    )
