"""Tests for quality scoring: holdout accuracy, the discriminant formula and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm.corpus import in_fold, read_table
from tallylake.llm.quality import (
    QualitySettings,
    quality_scores,
    score_quality,
    text_statistics,
    train_quality,
)
from tallylake.runtime.actions import create_local_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_keyed_documents,
    with_clashing_columns,
)
from tests.support import sample_data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return [
        read_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return train_quality(with_clashing_columns(docs_df), labels_df)


def _score_texts(spark, model, texts) -> list[float]:
    return [
        row.quality_score
        for row in score_quality(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_predicts_held_out_labels_without_leakage(spark, tables, tmp_path):
    docs_df, labels_df = tables
    flipped_df = labels_df.withColumn(
        "quality",
        F.when(in_fold(3, 1), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        quality_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 100 and sum(
        row.predicted == row.quality for row in held_out
    ) >= 0.97 * len(held_out)


def test_log_densities_match_shrunk_covariance_formula(tables, model):
    rows = tables[0].join(tables[1], "doc_id").collect()
    settings = QualitySettings()
    features = text_statistics([row.text.encode() for row in rows])
    labels = np.array([row.quality for row in rows])
    features_by_class = [features[labels == label] for label in (0, 1)]
    covariances = [
        np.cov(class_features.T, bias=True) for class_features in features_by_class
    ]
    pooled = np.average(
        covariances,
        axis=0,
        weights=[len(class_features) + 1 for class_features in features_by_class],
    )
    for class_features, covariance, class_model in zip(
        features_by_class, covariances, (model.bad, model.good)
    ):
        blended = covariance + settings.pooling * (pooled - covariance)
        shrunk = (
            blended
            + settings.shrinkage * (np.diag(np.diag(pooled)) - blended)
            + 1e-4 * np.eye(len(pooled))
        )
        centered = features - class_features.mean(axis=0)
        squared_distances = (centered * np.linalg.solve(shrunk, centered.T).T).sum(
            axis=1
        )
        expected = (
            np.log(len(class_features) + 1)
            - (np.linalg.slogdet(shrunk)[1] + squared_distances) / 2
        )
        assert class_model.log_density(features) == pytest.approx(expected, abs=1e-6)


def test_scores_long_text_without_truncation(spark, tables, model):
    good_text = (
        tables[0]
        .join(tables[1], "doc_id")
        .where("quality = 1")
        .orderBy(F.desc("n_chars"))
        .first()
        .text
    )
    # The appended spam is synthetic.
    assert [
        score >= 0.5
        for score in _score_texts(
            spark, model, [good_text, good_text + " BUY!! NOW$$$" * 80_000]
        )
    ] == [True, False]


def test_texts_without_words_score_zero(spark, model):
    assert _score_texts(spark, model, [None, "", " \n\t"]) == [0.0] * 3


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    scored_df = score_quality(
        with_clashing_columns(
            make_keyed_documents(spark, [(None, "It is a day.")] * 2)
        ),
        model,
    )
    assert (
        scored_df.count() == 2
        and scored_df.select("quality_score").distinct().count() == 1
    )
    assert_clashing_columns_preserved(scored_df)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(0, 1), (1, None), (None, 0)], 2 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, ["One.", None, "Two."][: len(labels)])
    model = train_quality(
        docs_df, create_local_df(spark, labels, "doc_id bigint, quality int")
    )
    assert _score_texts(spark, model, ["Some words.", "!!!"]) == pytest.approx(
        [score, score]
    )
    assert _score_texts(spark, model, []) == []
