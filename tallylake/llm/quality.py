"""Text quality scoring with regularized QDA (Friedman, "Regularized discriminant analysis", 1989).

Good and bad texts are each modelled as a Gaussian over a few text features. Good prose clusters tightly while bad
text is widely dispersed around it, so the decision boundary is quadratic and needs a separate covariance per class.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import ragged, words
from tallylake.llm.corpus import in_fold, labelled_sample, read_table, with_text_metrics
from tallylake.runtime.workspace import passing_tables

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "short_words",
    "distinct_words",
    "repeated_words",
    "repeated_phrases",
)

_CHAR_CLASSES = _SYMBOL, _SMALL, _CAPITAL, _DIGIT, _BLANK, _LINE_END, _SENTENCE_MARK = (
    range(7)
)
# Sentence punctuation, apostrophes and quotes in Latin, East Asian, Arabic and Indic scripts.
_SENTENCE_MARKS = ".,;:?'\"’“”«»。、，？،؟।"
# Ratios are smoothed with a prior of this many typical words, so short texts don't get extreme values.
_PRIOR_WORDS = 8
_PRIOR_WORD_LENGTH = 6


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The model is fitted on at most ``rows_per_label`` documents per class.

    ``pooling`` blends each class covariance with the pooled covariance, and ``shrinkage`` shrinks the result
    towards the pooled diagonal.
    """

    rows_per_label: int = 20_000
    pooling: float = 0.02
    shrinkage: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Gaussian:
    """Distribution of one class. ``whitening`` is the covariance's inverse Cholesky factor, computed at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = (((features - self.mean) @ self.whitening.T) ** 2).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(self.whitening.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted feature distributions for ``bad`` and ``good`` texts."""

    bad: Gaussian
    good: Gaussian

    def scores(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Return the probability that each text is good. Texts with no words score 0."""
        features = text_statistics(texts)
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return {
            "quality_score": np.where(
                features[:, 0] > 0, (1 + np.tanh(log_odds / 2)) / 2, 0.0
            )
        }


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute the :data:`STATISTICS` features for each text.

    To stabilize variance, sizes are log-transformed and ratios use the arcsine square root transform.
    """
    code_points, lengths = words.code_points(texts)
    bin_ids = ragged.group_ids(lengths) * len(_CHAR_CLASSES) + words.map_code_points(
        _classify_character, code_points
    )
    char_counts = (
        np.bincount(bin_ids, minlength=len(texts) * len(_CHAR_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    n_visible = lengths - char_counts[_BLANK] - char_counts[_LINE_END]

    tokens = words.split_words(texts)
    hashes, n_words = tokens.hashes(), tokens.counts
    is_repeat = (hashes == np.roll(hashes, 1)) & (ragged.ranks(n_words) > 0)
    trigrams, n_trigrams = words.shingles(hashes, n_words, 3)

    def encode_ratio(
        count: np.ndarray,
        total: np.ndarray,
        prior_rate: float,
        prior_weight: float = _PRIOR_WORDS,
    ) -> np.ndarray:
        return np.arcsin(
            np.sqrt((count + prior_rate * prior_weight) / (total + prior_weight))
        )

    prior_characters = _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    statistics = {
        "words": np.log1p(n_words),
        "word_length": np.log(
            (n_visible + prior_characters) / (n_words + _PRIOR_WORDS)
        ),
        "words_per_line": np.log(n_words / (char_counts[_LINE_END] + 1) + _PRIOR_WORDS),
        "capitals": encode_ratio(
            char_counts[_CAPITAL], n_visible, 0.03, prior_characters
        ),
        "digits": encode_ratio(char_counts[_DIGIT], n_visible, 0.01, prior_characters),
        "symbols": encode_ratio(char_counts[_SYMBOL], n_visible, 0.0, prior_characters),
        "sentence_marks": encode_ratio(
            char_counts[_SENTENCE_MARK], n_visible, 0.03, prior_characters
        ),
        "short_words": encode_ratio(
            ragged.group_sums(tokens.lengths <= 3, n_words), n_words, 0.35
        ),
        "distinct_words": encode_ratio(
            ragged.sorted_unique(hashes, n_words)[1], n_words, 0.9
        ),
        "repeated_words": encode_ratio(
            ragged.group_sums(is_repeat, n_words), n_words, 0.0
        ),
        "repeated_phrases": encode_ratio(
            n_trigrams - ragged.sorted_unique(trigrams, n_trigrams)[1], n_trigrams, 0.0
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Only aggregated moments are collected to the driver. Other labels and nulls are ignored. If either class is
    missing, every text with words gets the same score: the smoothed fraction of good labels, or 0.5 with no labels.
    """
    binary_labels = labels.select("doc_id", F.col("quality").cast("int")).where(
        F.col("quality").isin(0, 1)
    )
    with passing_tables():
        sample = labelled_sample(
            docs, binary_labels, "quality", settings.rows_per_label, settings.seed
        )
        partial_sums = sample.mapInArrow(_sum_moments, "cell bigint, total double")
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
    moments = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()

    priors = moments[:, 0, 0] + 1
    if priors.min() == 1:
        moments[:] = np.eye(1 + len(STATISTICS))
    moments /= moments[:, :1, :1]
    means = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    pooled_cov = np.average(covariances, axis=0, weights=priors)
    blended_covs = (1 - settings.pooling) * covariances + settings.pooling * pooled_cov
    shrunk_covs = (1 - settings.shrinkage) * blended_covs + np.diag(
        settings.shrinkage * pooled_cov.diagonal() + 1e-4
    )
    return QualityModel(
        *map(
            Gaussian,
            means,
            np.linalg.inv(np.linalg.cholesky(shrunk_covs)),
            np.log(priors),
        )
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` column between 0 and 1, computed from each document's full text.

    Rows are scored independently, so duplicate rows get the same score. Null, empty or blank text scores 0.
    """
    return with_text_metrics(docs, "text", model.scores, "quality_score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return each document's ``held_out`` flag, ``score`` and ``predicted`` (1 if score >= 0.5)."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    score = F.col("quality_score")
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return in_fold(3, 1)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else _BLANK
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if character.isdecimal():
        return _DIGIT
    return _SENTENCE_MARK if character in _SENTENCE_MARKS else _SYMBOL


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate the weighted Gram matrix of ``[1, *features]`` per label: count, sums and sums of products."""
    moments = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
    for batch in batches:
        features = np.vstack(
            [text_statistics(chunk) for chunk in words.iter_text_chunks(batch["text"])]
        )
        features = np.column_stack([np.ones(len(features)), features])
        for label in (0, 1):
            moments[label] += (
                features.T
                * np.where(np.equal(batch["label"], label), batch["weight"], 0.0)
                @ features
            )
    yield pa.record_batch(
        {"cell": np.flatnonzero(moments), "total": moments[moments != 0]}
    )
