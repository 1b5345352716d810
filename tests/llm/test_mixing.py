"""Tests for source mixing, checked against target sizes computed by iterative reallocation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallylake.llm.mixing import (
    sample_copy_counts,
    compute_document_sizes,
    mix_sources,
    source_mix,
)
from tallylake.runtime.actions import create_local_df
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    assert_clashing_columns_preserved,
    make_keyed_documents,
    with_clashing_columns,
)
from tests.support import assert_rows, physical_plan, sample_data_dir, session_settings


def _expected_target_sizes(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in shares
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped, weights = capped | newly_capped, {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def _assert_meets_targets(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in _expected_target_sizes(sizes).items():
        source_rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sample_mix_meets_targets_without_python_udfs(spark):
    mix_df = source_mix(spark, sample_data_dir("sf0.01"))
    _assert_meets_targets(mix_df.collect())
    assert not any(
        keyword in physical_plan(mix_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark, tmp_path):
    rng = random.Random(0)
    sources = (
        ["big"] * 300
        + ["Z", "", "é", "😀", "～"] * 30
        + [None] * 12
        + ["tiny", "small", "small"]
    )
    rows = [
        (doc_id, "w\t" * rng.randint(0, 50), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "a b c", None, "big")] * 3 + [
        (900, None, None, "wordless"),
        (901, "w " * 200_000, None, "big"),
    ]
    with_clashing_columns(make_keyed_documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        mix_rows = source_mix(spark, str(tmp_path)).collect()
    _assert_meets_targets(mix_rows)
    assert_rows(
        [row[:2] for row in mix_rows],
        [(row[0], len((row[1] or "").encode().split())) for row in rows],
    )
    assert_rows(source_mix(spark, str(tmp_path)), mix_rows)


def test_sampling_offset_depends_on_seed(spark):
    docs_df = make_keyed_documents(
        spark, [(doc_id, "word", None, str(doc_id)) for doc_id in range(400)]
    )
    sizes_df = compute_document_sizes(docs_df)
    targets_df = docs_df.selectExpr("source", "1L AS source_size", "0.25D AS target")
    samples = [
        set(
            sample_copy_counts(sizes_df, targets_df, seed)
            .where("copies = 1")
            .select("source")
            .collect()
        )
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1] and all(
        70 < len(sample) < 130 for sample in samples
    )


def test_emits_one_row_per_copy_using_weights_table(spark):
    rows = [
        (1, "a b", None, "up"),
        (1, "a b", None, "up"),
        (None, "a b c d", None, None),
        (3, "w " * 8, None, "out"),
    ]
    weights_df = create_local_df(
        spark,
        [("up", 9.0), (None, 1.0), ("absent", 5.0)],
        "source string, weight double",
    )
    docs_df = with_clashing_columns(make_keyed_documents(spark, rows))
    mixed_df = mix_sources(docs_df, weights_df)
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert Counter(mixed_df.select("doc_id", "copy").collect()) == Counter(
        [(None, 1), *((1, n) for n in range(1, 7))]
    )
    assert_clashing_columns_preserved(mixed_df)


def test_texts_are_shuffled_once(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        plan = physical_plan(mix_sources(make_keyed_documents(spark, [(1, "a b")])))
    assert plan.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_keyed_documents(spark, [])).isEmpty()
