"""Tests for benchmark decontamination, checked against a brute-force n-gram matcher."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallylake.llm import decontamination
from tallylake.llm.corpus import read_table
from tallylake.llm.decontamination import (
    OverlapSettings,
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from tallylake.runtime.actions import create_local_df
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    assert_clashing_columns_preserved,
    documents,
    make_keyed_documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_data_dir, session_settings

_ITEM_SCHEMA = "item_id bigint, text string"


def _tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def _brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = _tokenize(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tokens[start : start + 10]].add(str(item_id))
    expected = []
    for doc_id, text in docs:
        tokens = _tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + 10, len(tokens)) + 1):
                if tokens[start:end] in ngram_index:
                    matched_positions.update(range(start, end))
                    matched_item_ids |= ngram_index[tokens[start:end]]
        digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                bool(matched_positions),
            )
        )
    return expected


def _assert_matches_brute_force(spark, data_dir: str) -> None:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = _brute_force(
        docs,
        read_table(spark, data_dir, "benchmark").select("item_id", "text").collect(),
    )
    assert {row[-1] for row in expected} == {False, True}
    assert_rows(benchmark_overlap(spark, data_dir), expected)


def test_overlap_matches_brute_force_on_sample_data(spark):
    _assert_matches_brute_force(spark, sample_data_dir("sf0.01"))


@pytest.mark.parametrize(
    "filter_cells",
    [range(1 << 10, 1 << 23), range(1, 2)],
    ids=["roomy filter", "full filter"],
)
def test_overlap_matches_brute_force_on_varied_item_lengths_and_edge_cases(
    spark, tmp_path, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_FILTER_CELLS", filter_cells)
    rng = random.Random(0)

    def random_text(num_tokens: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "7"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(num_tokens)
        )

    items = [(item_id, random_text(4 + item_id % 14)) for item_id in range(28)]
    items += [
        (100, "Lone"),
        (101, "two words"),
        (102, None),
        (103, "?!"),
        (104, items[9][1]),
        items[8],
    ]
    docs = [(doc_id, random_text(rng.randint(0, 40))) for doc_id in range(150)] + [
        (None, items[12][1])
    ] * 2
    docs += [
        (200, None),
        (201, "two"),
        (202, "words, LONE É"),
        (202, "other"),
        (203, "z " * 200_000 + items[13][1]),
    ]
    with_clashing_columns(make_keyed_documents(spark, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with_clashing_columns(create_local_df(spark, items, _ITEM_SCHEMA)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        _assert_matches_brute_force(spark, str(tmp_path))


def test_merges_spans_and_detects_edited_passages_at_lower_containment(spark):
    tokens = random_words(random.Random(1), 12)
    texts = [
        ["x", *tokens, "y", *tokens[:10]],
        [*tokens[:5], "edit", *tokens[6:10]],
        [*tokens[:5], "two", "edits", *tokens[7:10]],
    ]
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = create_local_df(spark, [(1, " ".join(tokens))], _ITEM_SCHEMA)

    def collect_spans(settings: OverlapSettings) -> list[list[tuple]]:
        rows = (
            find_contamination(docs_df, benchmark_df, settings)
            .orderBy("doc_id")
            .collect()
        )
        return [list(map(tuple, row.spans)) for row in rows]

    assert collect_spans(OverlapSettings()) == [[(1, 13), (14, 24)], [], []]
    assert collect_spans(OverlapSettings(shingle=1, containment=0.9))[1:] == [
        [(0, 10)],
        [],
    ]


def test_drops_contaminated_documents_and_preserves_clean_ones(spark):
    rows = [
        (1, "a secret answer"),
        (1, "clean"),
        (None, "Secret, answer!"),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    docs_df = with_clashing_columns(make_keyed_documents(spark, rows))
    clean_df = drop_contaminated(
        docs_df, create_local_df(spark, [(None, "secret answer")], _ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [(1, "clean"), (None, None), (2, "clean"), (2, "clean")],
    )
    assert_clashing_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), create_local_df(spark, [(1, "a b")], _ITEM_SCHEMA)
    ).isEmpty()
    assert_rows(
        find_contamination(
            documents(spark, ["a b"]), create_local_df(spark, [], _ITEM_SCHEMA)
        ),
        [(0, 2, 0, [], [])],
    )
