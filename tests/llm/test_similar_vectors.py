"""Tests for near-duplicate embedding detection, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm import cover_tree
from tallylake.llm.similar_vectors import (
    TreeSettings,
    embedding_duplicates,
    group_similar_vectors,
)
from tallylake.runtime.actions import create_local_df
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_data_dir, session_settings

_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def _make_clustered_vectors(seed: int, dimensions: int, count: int) -> np.ndarray:
    """Generate unit vectors in clusters with zero to high variance, placing a third in one tight cluster."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.where(np.arange(count) % 3, rng.integers(12, size=count), 1)
    noise_scales = np.array([0, 0.02, 0.1, 0.3, 0.4, 2.0] * 2)[cluster_ids, None]
    vectors = rng.normal(size=(12, dimensions))[
        cluster_ids
    ] + noise_scales * rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_cover_tree(vectors: np.ndarray) -> cover_tree.CoverTree:
    order, first_levels = cover_tree.build_tree_order(vectors, depth=5)
    return cover_tree.CoverTree(vectors[order], first_levels)


def test_levels_are_nested_and_their_radii_halve():
    levels = _build_cover_tree(_make_clustered_vectors(0, 8, 500)).levels
    for depth, (level, child_level) in enumerate(zip(levels, levels[1:])):
        assert set(level.starts) <= set(child_level.starts)
        assert level.radii.max() <= cover_tree.covering_radius(depth) + 1e-9
    assert len(levels[0].starts) == 1 and len(levels[-1].starts) == 500


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.9, 0.999])
def test_traversal_finds_each_similar_pair_once(dimensions, threshold):
    left, right = map(
        _build_cover_tree,
        np.split(_make_clustered_vectors(dimensions, dimensions, 700), [400]),
    )
    match_counts = np.zeros((400, 300), int)
    for ranges in cover_tree.find_similar_ranges(left, right, threshold):
        for left_start, left_end, right_start, right_end in ranges.T:
            match_counts[left_start:left_end, right_start:right_end] += 1
    assert (match_counts == (left.vectors @ right.vectors.T >= threshold)).all()


def test_tight_cluster_matches_as_one_range_without_enumerating_pairs():
    tree = _build_cover_tree(_make_clustered_vectors(1, 64, 3000)[::3])
    assert [
        ranges.T.tolist() for ranges in cover_tree.find_similar_ranges(tree, tree, 0.9)
    ] == [[[0, 1000, 0, 1000]]]


@pytest.mark.parametrize(
    "shape",
    [TreeSettings(), TreeSettings(cell_rows=40, sample_rows=100)],
    ids=["one cell", "many"],
)
def test_degrees_and_components_match_brute_force(spark, shape):
    vectors = _make_clustered_vectors(2, 12, 900)
    adjacency = vectors @ vectors.T >= 0.9
    component_ids = reference_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )
    scaled = vectors * np.random.default_rng(0).choice([1.0, 4.0], size=(900, 1))
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        groups_df = group_similar_vectors(
            create_local_df(spark, enumerate(scaled.tolist()), _EMBEDDING_SCHEMA),
            0.9,
            shape,
        )
        assert_rows(
            groups_df,
            [
                (vec_id, int(row.sum()) - 1, component_ids[vec_id])
                for vec_id, row in enumerate(adjacency)
            ],
        )


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (21, [1e-300, -0.0]),
        (None, [4.0, 3.0]),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (31, [2.0, 0.1, 0.0]),
        (32, [0.0, 0.0, 1.0]),
        (40, [1.0]),
        (None, [-1.0, 0.0]),
    ]
    embeddings_df = with_clashing_columns(
        create_local_df(spark, rows, _EMBEDDING_SCHEMA)
    ).withColumn("vector", F.lit("theirs"))
    expected = [(vec_id, 0, vec_id) for vec_id in (*range(12), 32, 40, None)] + [
        (30, 1, 30),
        (31, 1, 30),
    ]
    # The cosine similarity between [4.0, 3.0] (null ID) and the first axis is exactly the threshold.
    assert_rows(
        group_similar_vectors(embeddings_df, 0.8),
        expected + [(vec_id, 3, 20) for vec_id in (20, 21, 21, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(
        create_local_df(spark, [], _EMBEDDING_SCHEMA)
    ).isEmpty()


def test_sample_has_no_near_duplicates(spark):
    groups_df = embedding_duplicates(spark, sample_data_dir("sf0.01"))
    assert_rows(groups_df, [(vec_id, 0, vec_id, True) for vec_id in range(500)])
