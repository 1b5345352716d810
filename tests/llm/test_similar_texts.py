"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from tallylake.llm.corpus import read_table
from tallylake.llm.shingle_sets import SimilaritySettings, build_shingle_sets
from tallylake.llm.similar_texts import (
    drop_similar_texts,
    group_similar_texts,
    text_duplicates,
)
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    assert_clashing_columns_preserved,
    documents,
    make_keyed_documents,
    random_words,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_data_dir, session_settings


def _brute_force(texts: dict[int, str], width: int, threshold_pct: int) -> list[tuple]:
    def build_shingles(text: str) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        return {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    shingles_by_id = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        shingles_by_id,
        [
            pair
            for pair in combinations(shingles_by_id, 2)
            if is_similar(*map(shingles_by_id.get, pair))
        ],
    )
    return [
        (doc_id, len(shingles_by_id[doc_id]), component_ids[doc_id])
        for doc_id in shingles_by_id
    ]


def _make_near_duplicates(seed: int) -> list[str]:
    """Generate chains of edited copies above and below any threshold, with a large cluster and a common passage."""
    rng = random.Random(seed)
    common_passage, texts = random_words(rng, 30), []
    for cluster_size in (150, 60, 20, 9, 5, 3, 2, 2, *[1] * 30):
        cluster = [
            random_words(rng, rng.choice([3, 20, 64, 70, 130]))
            + common_passage * rng.randint(0, 1)
        ]
        while len(cluster) < cluster_size:
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["x", "y", "Y"], k=rng.randint(0, 2)
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(2, 70, bitmap_bits=64, tile_rows=7, crowd=1),
        SimilaritySettings(4, 85, tile_rows=16, crowd=999),
    ],
    ids=["defaults", "tiny tiles and quota", "no pivots"],
)
def test_groups_match_brute_force(spark, similarity):
    texts = _make_near_duplicates(similarity.percent)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        groups_df = group_similar_texts(documents(spark, texts), similarity)
    assert_rows(
        groups_df,
        _brute_force(dict(enumerate(texts)), similarity.shingle, similarity.percent),
    )


def test_sample_groups_match_brute_force(spark):
    data_dir = sample_data_dir("sf0.001")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows(text_duplicates(spark, data_dir), _brute_force(texts, 4, 85))


def test_groups_short_long_and_borderline_texts(spark):
    base_words = random_words(random.Random(1), 23)
    long_doc_words = random_words(random.Random(2), 120_000)
    texts = [
        None,
        "",
        " \t",
        "One two",
        "one\vTWO ",
        "one two three",
        "é",
        "É",
        "one two",
    ]
    # Of the 20 base shingles, the first slice keeps 17 (exactly 85%) and the second keeps 16.
    texts += map(
        " ".join,
        [
            base_words,
            base_words[:20],
            base_words[4:],
            long_doc_words,
            [*long_doc_words, "end"],
            long_doc_words[:60_000] + long_doc_words[:59_999:-1],
        ],
    )
    rows = (
        group_similar_texts(documents(spark, texts), SimilaritySettings(4, 85))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in rows] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        20,
        17,
        16,
        119_997,
        119_998,
        119_997,
    ]
    assert [row.component_id for row in rows] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
    ]


def test_keeps_one_document_per_group_regardless_of_ids_and_columns(spark):
    rows = [
        (4, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a b"),
        (None, "alone"),
        (2, "other"),
        (7, None),
        (8, None),
    ]
    docs_df = with_clashing_columns(make_keyed_documents(spark, rows))
    deduplicated_df = drop_similar_texts(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A b"), (None, "alone"), (2, "other"), (7, None), (8, None)],
    )
    assert_clashing_columns_preserved(deduplicated_df)


def test_prefixes_exclude_passage_shared_by_all_documents(spark):
    rng = random.Random(3)
    common_passage = random_words(rng, 60)
    duplicate_texts = [
        " ".join(random_words(rng, 40) + common_passage) for _ in range(100)
    ] * 2
    slot_counts_df = (
        build_shingle_sets(documents(spark, duplicate_texts), SimilaritySettings())
        .selectExpr("inline(prefix)")
        .groupBy("slot")
        .count()
    )
    assert {row["count"] for row in slot_counts_df.collect()} == {2}


def test_empty_input_returns_no_rows(spark):
    assert group_similar_texts(documents(spark, [])).isEmpty()
