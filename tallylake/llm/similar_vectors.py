"""Exact near-duplicate search over embeddings, using dual-tree traversal of cover trees.

The top of the tree is shared. Its centres are the largest nodes of a cover tree built on a sample. Each vector is
assigned to its nearest centre and to one of several nested balls whose radii halve at each level. Ball pairs are
pruned or matched in bulk based on their measured radii. The remaining balls are partitioned into cells of bounded
size, each with its own cover tree, and each cell pair is traversed in a task. Tasks return match counts and a spanning
forest, never the pairs themselves.

The sample affects only the tree structure, so the result is exact. Pruning depends on the data: if vectors are spread
uniformly across all dimensions, every cell pair must be traversed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import cover_tree, ragged
from tallylake.llm.corpus import read_table, deterministic_uniform
from tallylake.llm.cover_tree import CoverTree
from tallylake.operators.graphs import connected_components
from tallylake.operators.joins import lookup_join
from tallylake.runtime import folders
from tallylake.runtime.settings import eager_shuffle_cleanup
from tallylake.runtime.workspace import (
    materialize,
    materialize_result,
    passing_tables,
    get_workspace,
)
from tallylake.sources import task_files

_TREE_DEPTH = 4
_PAIRS_PER_TASK, _TASKS_PER_CORE = 200, 4
_LINKS_SCHEMA = "node bigint, links bigint, peer bigint"


@dataclass(frozen=True)
class TreeSettings:
    """Size limits that bound memory without affecting results. A task holds two cells of about ``cell_rows`` vectors."""

    cell_rows: int = 8192
    sample_rows: int = 4096
    centres: int = 512


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's ``vec_id``, match count ``n_links`` and ``component_id``, the smallest id in its component.

    Rows match if the cosine similarity of their ``embedding`` values, in double precision, is at least ``threshold``.
    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing. Vectors of different
    lengths never match. Duplicate rows match each other. A component id is null only if all its ids are null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine is between -1 and 1.")
    vector = F.col("embedding").cast("array<double>")
    vectors_df = embeddings.select(
        "vec_id", F.when(_is_finite_nonzero(vector), vector).alias("vector")
    )
    with passing_tables(), eager_shuffle_cleanup(embeddings.sparkSession):
        valid_df = vectors_df.where(F.col("vector").isNotNull())
        distinct_df = valid_df.groupBy("vector").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        centres = _choose_centres(valid_df, threshold, settings)
        assigned_df = distinct_df.withColumn("place", _assign_nearest_centre(centres))
        points = materialize(
            assigned_df.select(
                F.monotonically_increasing_id().alias("node"),
                *distinct_df.columns,
                "place.*",
            )
        )

        edges = _find_links(points, centres, threshold, settings)
        components = connected_components(
            edges.select(F.col("node").alias("src"), F.col("peer").alias("dst"))
        )
        # Subtract one to exclude each vector's match with itself.
        match_counts = edges.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
        nodes = points.join(match_counts, "node").join(
            components.withColumnRenamed("id", "node"), "node", "left"
        )
        nodes = nodes.select(
            _fingerprint(),
            "first_id",
            "n_links",
            F.coalesce("component", "node").alias("component"),
        )
        min_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        results = materialize_result(
            lookup_join(nodes, min_ids, ["component"]).select(
                "fingerprint", "n_links", "component_id"
            )
        )
    return lookup_join(
        vectors_df.select("vec_id", _fingerprint()), results, ["fingerprint"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and component at cosine similarity >= 0.9. ``kept`` flags the canonical one."""
    grouped = group_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return grouped.withColumn("kept", F.equal_null("vec_id", "component_id"))


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _fingerprint() -> Column:
    hashes = (F.xxhash64(F.lit(name), "vector").alias(name) for name in ("high", "low"))
    return F.struct(*hashes).alias("fingerprint")


def _normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = ragged.from_lists(column)[0].reshape(len(column), -1)
    # Rescale first so that squaring very large or very small values doesn't overflow or underflow.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _choose_centres(
    valid_df: DataFrame, threshold: float, settings: TreeSettings
) -> np.ndarray:
    """Choose about one centre per cell from the most populated small-radius nodes of a sample's cover tree.

    Only vectors of the most common length are considered.
    """
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    length, count = length_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    sample_key = deterministic_uniform(0, "vec_id", "vector")
    sampled_df = valid_df.where(
        (F.size("vector") == length) & (sample_key * count < 2 * settings.sample_rows)
    )
    sample = (
        sampled_df.orderBy(sample_key).limit(settings.sample_rows).toArrow()["vector"]
    )
    if not len(sample):
        return np.eye(1, length)
    vectors = _normalize_vectors(sample)
    order, first_levels = cover_tree.build_tree_order(vectors, _TREE_DEPTH)
    starts = np.flatnonzero(
        first_levels <= _level_covering(cover_tree.distance(threshold)) + 1
    )
    largest_first = np.argsort(-np.diff(starts, append=len(order)), kind="stable")
    return vectors[
        order[
            starts[
                largest_first[
                    : min(math.ceil(count / settings.cell_rows), settings.centres)
                ]
            ]
        ]
    ]


def _level_covering(distances: np.ndarray) -> np.ndarray:
    """Return the deepest level whose covering radius is at least each distance."""
    return sum(
        distances <= cover_tree.covering_radius(level)
        for level in range(1, _TREE_DEPTH + 1)
    )


def _assign_nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of each vector's nearest ``centre``, the distance to it (``gap``) and the covering ``level``.

    Vectors whose length differs from the centres' get their negated length as the centre id, and the maximum distance.
    """

    @F.arrow_udf("centre bigint, gap double, level bigint")
    def find_nearest_centre(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy().astype(np.int64)
        centre_ids = -lengths
        distances = np.full(len(column), 2.0)
        same_length = lengths == centres.shape[1]
        if same_length.any():
            cosines = _normalize_vectors(column.filter(same_length)) @ centres.T
            centre_ids[same_length], distances[same_length] = cosines.argmax(
                axis=1
            ), cover_tree.distance(cosines.max(axis=1))
        return pa.StructArray.from_arrays(
            [centre_ids, distances, _level_covering(distances)],
            ["centre", "gap", "level"],
        )

    return find_nearest_centre.asNondeterministic()("vector")


def _find_links(
    points: DataFrame, centres: np.ndarray, threshold: float, settings: TreeSettings
) -> DataFrame:
    """Return edges from each ``node`` to a ``peer`` in its component, with a partial match count in ``links``.

    The collected and broadcast data has one row per centre and level, plus one per mismatched vector length.
    """
    spark = points.sparkSession
    shell_aggs = [F.count("*"), F.sum("copies"), F.max("gap"), F.min("node")]
    shells = (
        points.groupBy("centre", "level")
        .agg(*shell_aggs)
        .toDF("centre", "level", "nodes", "copies", "radius", "hub")
    )
    shells = _assign_ball_ids(shells.toArrow().to_pandas(), settings.cell_rows)
    ball_aggs = {
        "centre": "min",
        "nodes": "sum",
        "copies": "sum",
        "radius": "max",
        "hub": "min",
    }
    balls = shells.groupby("ball").agg(ball_aggs)
    balls["cells"] = -(-balls["nodes"] // settings.cell_rows)

    centre_ids = balls["centre"].to_numpy()
    radii = balls["radius"].to_numpy()
    ball_centres = centres[centre_ids.clip(min=0)]
    length_class = centre_ids.clip(max=0)
    may_match, all_match = cover_tree.check_similarity_bounds(
        ball_centres @ ball_centres.T, radii + radii[:, None], threshold
    )
    same_length = length_class == length_class[:, None]
    balls["links"] = (all_match & same_length) @ balls["copies"].to_numpy()

    def create_bigint_df(**columns: np.ndarray | pd.Series) -> DataFrame:
        return spark.createDataFrame(
            pa.table(
                {name: pa.array(values, pa.int64()) for name, values in columns.items()}
            )
        )

    ball_lookup = shells[["centre", "level", "ball"]].join(
        balls[["cells", "links", "hub"]], on="ball"
    )
    members = points.join(
        F.broadcast(create_bigint_df(**ball_lookup)), ["centre", "level"]
    )
    hubs = balls["hub"].to_numpy()
    n_cells = balls["cells"].to_numpy()
    left, right = np.nonzero(np.triu(all_match & same_length, 1))
    hub_edges = create_bigint_df(
        node=hubs[left], links=np.zeros_like(left), peer=hubs[right]
    )
    bulk_edges = members.where(F.col("links") > 0).select("node", "links", "hub")

    left, right = np.nonzero(np.triu(may_match & same_length & ~all_match))
    candidate_pairs = create_bigint_df(
        left=left, right=right, left_cells=n_cells[left], right_cells=n_cells[right]
    )
    traversal_edges = _traverse_cells(
        members, candidate_pairs, int(n_cells[left] @ n_cells[right]), threshold
    )
    return traversal_edges.union(bulk_edges).union(hub_edges)


def _assign_ball_ids(shells: pd.DataFrame, cell_rows: int) -> pd.DataFrame:
    """Assign ball ids outwards from each centre, starting a new ball once the current one fills half a cell."""
    shells = shells.sort_values(["centre", "level"], ascending=[True, False])
    ball_ids = []
    ball_id = -1
    centre_id = None
    ball_size = 0
    for shell in shells.itertuples():
        if shell.centre != centre_id or 2 * ball_size >= cell_rows:
            ball_id = ball_id + 1
            centre_id = shell.centre
            ball_size = 0
        ball_ids.append(ball_id)
        ball_size += shell.nodes
    return shells.assign(ball=np.array(ball_ids, np.int64))


def _traverse_cells(
    members: DataFrame, ball_pairs: DataFrame, n_cell_pairs: int, threshold: float
) -> DataFrame:
    """Build and write each cell's tree once, then traverse each cell pair in a task that reads its two trees.

    Shuffling a tree to all of its pairs would use space proportional to the number of pairs rather than vectors.
    """
    spark = members.sparkSession

    def build_tree(cell: pa.Table) -> pa.Table:
        vectors = _normalize_vectors(cell["vector"])
        order, first_levels = cover_tree.build_tree_order(vectors, _TREE_DEPTH)
        columns = {name: cell[name].to_numpy()[order] for name in ("node", "copies")}
        columns |= {"vectors": vectors[order], "first_levels": first_levels}
        return pa.table(
            {
                "cell": cell["cell"][:1],
                **{name: [values.tobytes()] for name, values in columns.items()},
            }
        )

    def traverse_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = task_files.resolve_arrow_path(trees_dir)
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            tables = (
                pq.read_table(f"{root}/cell={cell_id}", filesystem=file_system)
                for cell_id in set(pair.values())
            )
            yield from _link_trees(
                [table.to_pylist()[0] for table in tables], threshold
            ).to_batches()

    def make_cell_id(ball_col: str, cell_index: Column) -> Column:
        return F.shiftleft(ball_col, 32) + cell_index

    with_cell_ids = members.withColumn(
        "cell", make_cell_id("ball", F.pmod(F.xxhash64("node"), "cells"))
    )
    by_cell = with_cell_ids.select("cell", "node", "copies", "vector").groupBy("cell")
    trees = by_cell.applyInArrow(
        build_tree,
        "cell bigint, node binary, copies binary, vectors binary, first_levels binary",
    )

    pairs = ball_pairs
    for side in ("left", "right"):
        cell_ids = F.sequence(
            make_cell_id(side, F.lit(0)), make_cell_id(side, F.col(f"{side}_cells") - 1)
        )
        pairs = pairs.withColumn(side, F.explode(cell_ids))
    # Each pair is only a few bytes but expensive to process, so the partition count can't be based on data size.
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        n_cell_pairs // _PAIRS_PER_TASK, min(n_cell_pairs, _TASKS_PER_CORE * n_cores), 1
    )
    pairs = (
        pairs.where(F.col("left") <= F.col("right"))
        .select("left", "right")
        .repartition(n_tasks)
    )
    with folders.scratch_folder(spark, get_workspace(spark), "trees") as trees_dir:
        trees.write.partitionBy("cell").parquet(
            trees_dir, mode="append", compression="none"
        )
        return materialize(pairs.mapInArrow(traverse_pairs, _LINKS_SCHEMA))


def _link_trees(cells: list[dict], threshold: float) -> pa.Table:
    """Return match counts and a spanning forest of the matches between two cells, or within a single cell."""
    nodes, row_counts = (
        np.frombuffer(b"".join(cell[name] for cell in cells), np.int64)
        for name in ("node", "copies")
    )
    cell_levels = [np.frombuffer(cell["first_levels"], np.int8) for cell in cells]
    trees = [
        CoverTree(np.frombuffer(cell["vectors"]).reshape(len(levels), -1), levels)
        for cell, levels in zip(cells, cell_levels)
    ]

    # Update whole ranges with difference arrays: add at the start of a range and subtract at its end.
    prefix_sums = np.append(0, np.cumsum(row_counts))
    roots = np.arange(len(nodes))
    match_deltas, range_deltas = np.zeros((2, len(nodes) + 1), np.int64)
    for ranges in cover_tree.find_similar_ranges(trees[0], trees[-1], threshold):
        left = ranges[:2]
        right = ranges[2:] + len(nodes) - len(cell_levels[-1])
        for src, dst in [(left, right), (right, left)][: len(cells)]:
            n_matches = prefix_sums[dst[1]] - prefix_sums[dst[0]]
            np.add.at(match_deltas, src, [n_matches, -n_matches])
            np.add.at(range_deltas, src[0], 1)
            np.add.at(range_deltas, src[1] - 1, -1)
        cover_tree.union_components(roots, left[0], right[0])
    connected_to_next = np.flatnonzero(np.cumsum(range_deltas))
    cover_tree.union_components(roots, connected_to_next, connected_to_next + 1)
    match_counts = np.cumsum(match_deltas[:-1])
    return pa.table(
        {"node": nodes, "links": match_counts, "peer": nodes[roots]}
    ).filter(match_counts > 0)
