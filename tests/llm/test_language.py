"""Tests for language identification: holdout accuracy, rejection and edge cases."""

import random

import pytest
from pyspark.sql import functions as F

from tallylake.llm import language
from tallylake.llm.corpus import in_fold, labelled_sample, read_table
from tallylake.llm.language import (
    drop_unidentified,
    identify_languages,
    language_predictions,
    train_language_id_with_holdout,
    train_languages,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_keyed_documents,
    random_words,
    with_clashing_columns,
)
from tests.support import sample_data_dir

# Synthetic languages. "bb" is written in two scripts.
_ALPHABETS = [("aa", "aeikmnt"), ("bb", "ousrdlp"), ("bb", "оусрдлп")]


def _random_text(seed: int, letters: str, count: int = 40) -> str:
    return " ".join(random_words(random.Random(seed), count, letters))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (doc_id, _random_text(doc_id, letters), lang)
        for doc_id, (lang, letters) in enumerate(_ALPHABETS * 30)
    ]
    return make_keyed_documents(
        spark,
        [*rows, (900, None, "aa"), (901, "12 34", "digits"), (None, "tinka", None)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_languages(corpus)


def _predict_languages(spark, model, texts):
    predictions_df = identify_languages(documents(spark, texts), model).orderBy(
        "doc_id"
    )
    return predictions_df.select("lang_pred", "lang_rejected", "lang_score").collect()


def test_predicts_language_of_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    predictions = (
        language_predictions(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == 1000 and 150 < len(held_out) < 250
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in predictions) <= 5
    assert all(0 <= row.score <= 1 for row in predictions)


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    predictions = _predict_languages(
        spark, model, [_random_text(-1, letters) for _, letters in _ALPHABETS]
    )
    assert [row[:2] for row in predictions] == [
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]
    assert min(row.lang_score for row in predictions) > 0.9 * predictions[0].lang_score


def test_text_far_from_every_centroid_is_rejected(spark, model):
    predictions = _predict_languages(
        spark,
        model,
        [_random_text(1, "αβγδεζη"), _random_text(2, "cfjqvwxyz"), "漢字だけの文"],
    )
    assert all(
        row.lang_rejected and row.lang_pred in ("aa", "bb") for row in predictions
    )


def test_accepts_short_long_and_alphanumeric_texts(spark, model):
    long_text = (
        _random_text(3, "ousrdlp", 50) + " " + _random_text(4, "aeikmnt", 150_000)
    )
    predictions = _predict_languages(
        spark, model, ["Tinka.", "MINTE KANE", "mika tena q7z9xw3vq8jf4cy5", long_text]
    )
    assert [row[:2] for row in predictions] == [("aa", False)] * 4


def test_scores_are_independent_of_chunk_size(model, monkeypatch):
    texts = [f"{_random_text(5, 'aeikmnt')} x1 {'o' * 99}".encode(), b"", b"tinka"]
    unchunked_scores = model.verdicts(texts)["lang_score"]
    monkeypatch.setattr(language, "_STRETCH", 16)
    assert (model.verdicts(texts)["lang_score"] == unchunked_scores).all()


def test_text_without_letters_is_undetermined(spark, model):
    assert model.languages == ["aa", "bb"]
    assert set(
        map(tuple, _predict_languages(spark, model, [None, "", " \n", "12 + 3"]))
    ) == {("und", True, 0.0)}


def test_breaks_ties_by_language_name(spark):
    tied_model = train_languages(
        make_keyed_documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    assert _predict_languages(spark, tied_model, ["same words"])[0].lang_pred == "yy"


def test_held_out_rows_do_not_leak_into_training(corpus):
    corrupted_columns = {
        name: F.when(in_fold(5, 0), "zz").otherwise(F.col(name))
        for name in ("text", "lang")
    }
    baseline = train_language_id_with_holdout(corpus)
    retrained = train_language_id_with_holdout(
        corpus.withColumns(corrupted_columns).repartition(3)
    )
    assert (baseline.idf == retrained.idf).all() and (
        baseline.centroids == retrained.centroids
    ).all()


def test_sample_size_is_capped_per_label(corpus):
    sample_df = labelled_sample(
        corpus.union(corpus), corpus, "lang", rows_per_label=10, seed=0
    )
    counts_df = sample_df.groupBy("label", "weight").count()
    assert set(counts_df.collect()) == {
        ("aa", 3.1, 10),
        ("bb", 6, 10),
        ("digits", 1, 1),
    }


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    docs_df = with_clashing_columns(
        make_keyed_documents(spark, [(None, "tinka mine")] * 2 + [(1, None)])
    )
    filtered_df = drop_unidentified(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 2
    assert_clashing_columns_preserved(identify_languages(docs_df, model))


def test_model_trained_on_empty_corpus_rejects_only_text_without_letters(spark):
    empty_df = documents(spark, [])
    model = train_languages(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert list(map(tuple, _predict_languages(spark, model, ["word", "1"]))) == [
        ("und", False, 0.0),
        ("und", True, 0.0),
    ]
