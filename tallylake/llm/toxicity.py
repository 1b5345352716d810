"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

A text is represented as the set of its words and their stems. Each term has a weight and a latent vector, and each
pair of terms in a text contributes the inner product of their vectors. Unlike a linear model, this can learn that
two harmless terms are abusive in combination, such as a comparison and the name of a group.

Every second latent dimension has a negative sign (as in Blondel, Fujino and Ueda, 2015). Otherwise terms that
interact with the same group name would also interact with each other, and a text with several of them would score
as toxic without mentioning the group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import ragged, words
from tallylake.llm.corpus import (
    in_fold,
    labelled_sample,
    compute_text_metrics,
    read_table,
    with_text_metrics,
)
from tallylake.runtime.workspace import materialize, passing_tables

_STEM_BYTES = (4, 6, 8)
_BATCH_ROWS = 256
_WEIGHT_RATE, _FACTOR_RATE = 0.15, 0.015
_MOMENTUM, _SMOOTHING, _DAMPING = 0.9, 0.99, 1e-3
# In a large vocabulary, some terms correlate with the label by chance. Their log-likelihood ratios rarely reach this.
_STRONG_EVIDENCE_THRESHOLD = 20.0
_SCORE_SCHEMA = "toxicity double"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. Training holds ``2 * rows_per_label * terms`` bits, regardless of corpus size.

    ``terms`` is the vocabulary size. An eighth goes to the most frequent terms, which may matter only in
    interactions, and the rest to those most associated with the label. ``weight_cost`` and ``factor_cost`` are L1
    penalties added to the summed log loss.
    """

    rows_per_label: int = 20_000
    terms: int = 2048
    rank: int = 4
    steps: int = 1000
    weight_cost: float = 0.2
    factor_cost: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: a ``bias``, plus a weight and a row of ``factors`` for each of the sorted hashed ``terms``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Return the probability that each text is toxic. Pairwise interactions take one pass over the terms."""
        indices, counts = _lookup_term_indices(texts, self.terms)
        adjusted_weights = self.weights - _half_signed_square_sum(self.factors)
        interactions = _half_signed_square_sum(
            ragged.group_sums(self.factors[indices], counts)
        )
        return {
            "toxicity": _sigmoid(
                self.bias
                + ragged.group_sums(adjusted_weights[indices], counts)
                + interactions
            )
        }


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Other labels and nulls are ignored. Unless both classes are present, every text gets the same score: the
    smoothed fraction of toxic labels, which is one third if there are no labels at all.
    """
    binary_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    with passing_tables():
        sample = materialize(
            labelled_sample(
                docs, binary_labels, "toxic", settings.rows_per_label, settings.seed
            )
        )
        terms, llr_scores = _select_vocabulary(sample, settings.terms)

        def encode(texts: list[bytes]) -> dict[str, list[bytes]]:
            indices, counts = _lookup_term_indices(texts, terms)
            matrix = np.zeros((len(texts), len(terms)), bool)
            matrix[ragged.group_ids(counts), indices] = True
            return {"bits": [row.tobytes() for row in np.packbits(matrix, axis=1)]}

        examples = (
            with_text_metrics(sample, "text", encode, "bits binary")
            .drop("text")
            .toArrow()
        )

    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    y = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    log_odds = np.log((sample_weights @ y + 1) / (sample_weights @ (1 - y) + 2))
    if not len(terms):
        return ToxicityModel(terms, log_odds, np.zeros(0), np.zeros((0, settings.rank)))
    packed_features = np.frombuffer(
        b"".join(examples["bits"].to_pylist()), np.uint8
    ).reshape(len(y), -1)
    return ToxicityModel(
        terms, *_fit(packed_features, llr_scores, y, sample_weights, log_odds, settings)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed over each document's full text.

    Rows are scored independently, so duplicates get the same score. A null or empty text has no terms and is
    scored from the bias alone.
    """
    return with_text_metrics(docs, "text", model.scores, _SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, with the schema unchanged."""
    return docs.where(
        compute_text_metrics("text", model.scores, _SCORE_SCHEMA)["toxicity"]
        < threshold
    )


def train_toxicity_with_holdout(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a model on the ``labels`` table, holding out a fifth of the documents for testing."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``held_out`` flag, ``score`` and ``predicted`` label (1 if the score is at least 0.5)."""
    docs = read_table(spark, data_dir, "documents")
    score = F.col("toxicity")
    return score_toxicity(
        docs, train_toxicity_with_holdout(spark, docs, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return in_fold(5, 0)


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word and stem hashes. Stems let the model generalize across word forms."""
    tokens = words.split_normalized_words(texts)
    word_hashes = tokens.hashes()
    stems = (
        np.where(tokens.lengths >= size, tokens.stem_hashes(size), word_hashes)
        for size in _STEM_BYTES
    )
    terms = np.column_stack([word_hashes, *stems])
    return ragged.sorted_unique(terms.ravel(), tokens.counts * terms.shape[1])


def _lookup_term_indices(
    texts: list[bytes], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    terms, counts = _extract_terms(texts)
    positions, indices = words.find(vocabulary, terms)
    return indices, np.diff(positions.searchsorted(counts.cumsum()), prepend=0)


def _select_vocabulary(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and each term's log-likelihood ratio (LLR) for association with the label.

    The vocabulary is empty unless the sample contains both classes.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in np.unique(batch["label"]):
                texts = batch["text"].filter(np.equal(batch["label"], label))
                terms = np.concatenate(
                    [
                        _extract_terms(chunk)[0]
                        for chunk in words.iter_text_chunks(texts)
                    ]
                )
                terms, doc_counts = np.unique(terms.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {"term": terms, "bearers": doc_counts, "toxic": doc_counts * label}
                )

    num_rows, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_toxic in (0, num_rows):
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = sample.select("label", "text").mapInArrow(
        count_terms, "term bigint, bearers bigint, toxic bigint"
    )
    totals = counts.groupBy("term").agg(
        F.sum("bearers").alias("bearers"), F.sum("toxic").alias("toxic")
    )
    totals = materialize(totals.where(F.col("bearers") > 1))

    def compute_class_llr(observed: Column, prior: float) -> Column:
        return F.zeroifnull(observed * F.log(observed / (F.col("bearers") * prior)))

    toxic_count = F.col("toxic")
    prior = num_toxic / num_rows
    llr = compute_class_llr(toxic_count, prior) + compute_class_llr(
        F.col("bearers") - toxic_count, 1 - prior
    )
    totals = totals.withColumn("evidence", llr)
    top_by_llr = totals.orderBy(F.desc("evidence"), "term").limit(
        max_terms - max_terms // 8
    )
    selected = top_by_llr.union(
        totals.orderBy(F.desc("bearers"), "term").limit(max_terms // 8)
    ).toArrow()
    terms, first_indices = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    return terms, selected["evidence"].to_numpy()[first_indices]


def _fit(
    packed_features: np.ndarray,
    llr_scores: np.ndarray,
    y: np.ndarray,
    sample_weights: np.ndarray,
    bias: float,
    settings: ToxicitySettings,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the bias, weights and factors by minimizing log loss with Adam, soft-thresholding after each update.

    Soft-thresholding zeroes most parameters, so the many harmless terms in a long text cannot outweigh a single
    insult. The penalty is strongest for the weights of terms with a low log-likelihood ratio (adaptive lasso).
    """
    rng = np.random.default_rng(settings.seed)
    num_terms = len(llr_scores)
    confidence = np.clip(llr_scores / _STRONG_EVIDENCE_THRESHOLD, 0.1, 1)

    def build_param_matrix(weight_values, factor_values) -> np.ndarray:
        matrix = np.empty((num_terms, 1 + settings.rank), np.float32)
        matrix[:, 0], matrix[:, 1:] = weight_values, factor_values
        return matrix

    penalties = build_param_matrix(
        settings.weight_cost / confidence**2, settings.factor_cost
    ) / len(y)
    learning_rates = build_param_matrix(_WEIGHT_RATE, _FACTOR_RATE)
    parameters = build_param_matrix(0, rng.normal(0, 0.02, (num_terms, settings.rank)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    batches = rng.choice(
        len(y), (settings.steps, _BATCH_ROWS), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches, start=1):
        features = np.unpackbits(
            packed_features[batch], axis=1, count=num_terms
        ).astype(np.float32)
        bias_gradient, gradient = _gradients(features, y[batch], bias, parameters)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        progress = step / settings.steps
        lr_scale = min(1.0, 2.01 - 2 * progress)
        step_size = (
            lr_scale
            * learning_rates
            / (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + _DAMPING)
        )
        bias -= lr_scale * bias_gradient
        parameters -= step_size * first_moment
        # Factors at zero have no gradient, so warm up their penalty to give useful ones time to grow.
        threshold = (
            step_size * penalties * build_param_matrix(1, min(1.0, 4 * progress))
        )
        parameters -= parameters.clip(-threshold, threshold)
    return float(bias), parameters[:, 0].astype(float), parameters[:, 1:].astype(float)


def _gradients(
    features: np.ndarray, y: np.ndarray, bias: float, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gradients of a batch's mean log loss with respect to the bias and the parameter matrix."""
    weights = parameters[:, 0]
    factors = parameters[:, 1:]
    factor_sums = features @ factors
    logits = (
        bias
        + features @ (weights - _half_signed_square_sum(factors))
        + _half_signed_square_sum(factor_sums)
    )
    errors = ((_sigmoid(logits) - y) / len(y)).astype(np.float32)[:, None]
    gradient = features.T @ np.hstack([errors, errors * factor_sums])
    gradient[:, 1:] = _alternate_signs(gradient[:, 1:] - gradient[:, :1] * factors)
    return errors.sum(), gradient


def _alternate_signs(vectors: np.ndarray) -> np.ndarray:
    return vectors * np.resize(np.float32([1, -1]), vectors.shape[1])


def _half_signed_square_sum(vectors: np.ndarray) -> np.ndarray:
    return (_alternate_signs(vectors) * vectors).sum(axis=1) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
