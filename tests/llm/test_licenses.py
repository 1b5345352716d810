"""Tests for license scanning, checked against brute-force sliding-window containment."""

import random
from itertools import pairwise

import pytest

from tallylake.llm.corpus import read_table
from tallylake.llm.license_texts import standard_templates
from tallylake.llm.licenses import min_lsh_bands, license_notices, scan_licenses
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_keyed_documents,
    random_words,
    with_clashing_columns,
)
from tests.support import sample_data_dir


def _scan(spark, texts, *args) -> list[list]:
    return [
        row.licenses
        for row in scan_licenses(documents(spark, texts), *args)
        .orderBy("doc_id")
        .collect()
    ]


def _best_containment(words: list[str], template: list[str]) -> float:
    bigrams = list(pairwise(words))
    template_bigrams = set(pairwise(template))
    window_size = int(1.25 * (len(template) - 1))
    return max(
        len(template_bigrams.intersection(bigrams[i : i + window_size]))
        for i in range(len(bigrams))
    ) / len(template_bigrams)


def test_each_standard_template_matches_only_its_own_license(spark):
    names, license_texts = zip(*standard_templates())
    results = _scan(
        spark,
        [
            f"Some words before.\n# {text.upper()}\nSome after."
            for text in license_texts
        ],
    )
    assert [
        [(match.license, match.containment) for match in matches] for matches in results
    ] == [[(name, 1)] for name in names]


def test_edited_notices_match_brute_force_at_any_offset(spark):
    rng = random.Random(0)
    templates = {
        f"size {size}": random_words(rng, size) for size in (3, 8, 14, 27, 60, 150)
    }
    cases = []
    for name in [*templates] * 80:
        notice = list(templates[name])
        for _ in range(rng.randint(0, len(notice) // 7)):
            pos = rng.randrange(len(notice))
            notice[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 3))
        cases.append(
            (
                name,
                random_words(rng, rng.randint(0, 300))
                + notice
                + random_words(rng, rng.randint(0, 3)),
            )
        )
    results = _scan(
        spark,
        [" ".join(words) for _, words in cases],
        [(n, " ".join(t)) for n, t in templates.items()],
    )
    best_matches = [
        (name, _best_containment(words, templates[name])) for name, words in cases
    ]
    expected = [[match] if match[1] >= 0.85 else [] for match in best_matches]
    assert 100 < sum(map(bool, expected)) < len(cases) - 50
    assert [
        [(match.license, match.containment) for match in matches] for matches in results
    ] == expected


@pytest.mark.parametrize("similarity", [0.1, 0.2, 0.4])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    bands = min_lsh_bands(similarity, 1e-4)
    assert (1 - similarity**2) ** bands <= 1e-4 < (1 - similarity**2) ** (bands - 1)


def test_spans_use_character_offsets_throughout_long_text(spark):
    text = "Ünï 😀 — “All rights reserved”. " + "füllwort " * 150_000 + "CC BY-NC 4.0"
    _, matches = _scan(spark, ["é" * 7, text])
    assert [text[match.start : match.end] for match in matches] == [
        "All rights reserved",
        "CC BY-NC 4.0",
    ]


def test_no_matches_across_document_boundaries_or_in_empty_documents(spark):
    assert (
        _scan(spark, ["all rights", "reserved", None, "", "all", "rights reserved"])
        == [[]] * 6
    )
    assert _scan(spark, []) == []


def test_breaks_ties_by_license_name(spark):
    ((match,),) = _scan(
        spark, ["free for all"], [("B", "Free for all"), ("A", "free, for all")]
    )
    assert match.license == "A"
    with pytest.raises(ValueError, match="fewer than 2 words"):
        _scan(spark, [], [("A", "free")])


def test_preserves_duplicate_rows_and_extra_columns(spark):
    scanned_df = scan_licenses(
        with_clashing_columns(
            make_keyed_documents(spark, [(None, "The MIT License")] * 2)
        )
    )
    assert [row.licenses[0].license for row in scanned_df.collect()] == ["MIT"] * 2
    assert_clashing_columns_preserved(scanned_df)


def test_detects_sample_notices_without_false_positives(spark):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    data_dir = sample_data_dir("sf0.01")
    rows = (
        license_notices(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert sum(row.n_notices for row in rows) > 20
    for row in rows:
        text = " ".join(row.text.split())
        assert row.licenses == ",".join(
            name for name, phrase in phrases.items() if phrase in text
        )
