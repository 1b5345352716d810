"""Tests for toxicity scoring: holdout accuracy, term interactions and edge cases. The abusive text is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallylake.llm.corpus import in_fold, read_table
from tallylake.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from tallylake.runtime.actions import create_local_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_keyed_documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_data_dir

_LABEL_SCHEMA = "doc_id bigint, toxic int"
_VOCABULARY = random_words(random.Random(0), 200)


def _random_text(seed: int, count: int = 12) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=count))


def _score_texts(spark, model, texts) -> list[float]:
    return [
        row.toxicity
        for row in score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        _random_text(doc_id) + " nitwit" * (doc_id % 5 == 0) for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (300, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    return train_toxicity(
        with_clashing_columns(documents(spark, [*texts, None])),
        create_local_df(spark, labels, _LABEL_SCHEMA),
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    held_out = (
        toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in held_out) >= 0.97 * len(held_out)
    assert sum(row.predicted and row.toxic for row in held_out) >= 0.8 * sum(
        row.toxic for row in held_out
    )
    assert all(row.predicted == (row.score >= 0.5) for row in held_out)


def test_learns_term_interactions_that_a_linear_model_misses(spark):
    # For each of the four terms, exactly half of the texts containing it are toxic.
    phrases = {"rusty robots": 1, "rusty ships": 0, "slimy robots": 0, "slimy ships": 1}
    cases = [
        (f"{_random_text(seed)} {phrase}", label)
        for seed, (phrase, label) in enumerate([*phrases.items()] * 200)
    ]
    texts, labels = zip(*cases)
    docs_df = documents(spark, texts[:600])
    labels_df = create_local_df(spark, enumerate(labels[:600]), _LABEL_SCHEMA)

    def compute_accuracy(rank: int) -> float:
        scores = _score_texts(
            spark,
            train_toxicity(docs_df, labels_df, ToxicitySettings(rank=rank)),
            texts[600:],
        )
        return (
            sum((score >= 0.5) == label for score, label in zip(scores, labels[600:]))
            / 200
        )

    assert compute_accuracy(rank=4) > 0.95
    assert compute_accuracy(rank=0) < 0.65


def test_slurs_and_group_terms_are_toxic_only_in_combination(spark):
    rng = random.Random(1)
    slurs = random_words(rng, 6)
    group_terms = random_words(rng, 4)
    counts = [(rng.choice([0, 0, 1, 4]), rng.choice([0, 0, 1, 3])) for _ in range(2300)]
    texts = [
        " ".join(
            [
                _random_text(seed),
                *rng.sample(slurs, n_slurs),
                *rng.sample(group_terms, n_groups),
            ]
        )
        for seed, (n_slurs, n_groups) in enumerate(counts)
    ]
    labels_df = create_local_df(
        spark,
        [
            (doc_id, int(all(doc_counts)))
            for doc_id, doc_counts in enumerate(counts[:2000])
        ],
        _LABEL_SCHEMA,
    )
    scores = _score_texts(
        spark, train_toxicity(documents(spark, texts), labels_df), texts[2000:]
    )
    assert (
        sum(
            (score >= 0.5) == all(doc_counts)
            for score, doc_counts in zip(scores, counts[2000:])
        )
        >= 297
    )


def test_detects_single_insult_when_inflected_or_at_end_of_long_text(spark, model):
    long_text = _random_text(1, 150_000)
    scores = _score_texts(
        spark, model, [long_text, f"{long_text} nitwit", "“NITWITS”, all of them"]
    )
    assert [score >= 0.5 for score in scores] == [False, True, True]


def test_null_and_empty_texts_get_baseline_score(spark, model):
    (score,) = set(_score_texts(spark, model, [None, "", " ?! "]))
    assert 0 < score < 0.5


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    docs_df = with_clashing_columns(
        make_keyed_documents(spark, [(None, "fine")] * 2 + [(1, "nitwit")] * 2)
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), [(None, "fine")] * 2)
    assert_clashing_columns_preserved(score_toxicity(docs_df, model))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([(0, 0), (1, 0)], 1 / 5), ([(0, 1), (1, 1)], 3 / 5)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    model = train_toxicity(
        documents(spark, ["a b", "a c"][: len(labels)]),
        create_local_df(spark, labels, _LABEL_SCHEMA),
    )
    assert _score_texts(spark, model, ["a b", None]) == pytest.approx([score, score])
    assert _score_texts(spark, model, []) == []
