"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's training
sample is clustered to cover multiple scripts, registers or topics. A text is assigned the language of the centroid
with the highest cosine similarity, and is rejected if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from tallylake.operators.joins import lookup_join
from tallylake.runtime.workspace import materialize, passing_tables

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_STRETCH = 1 << 19
_KMEANS_ITERATIONS = 5
_MAX_MODEL_BYTES = 512 << 20
# Rejection thresholds are calibrated per size class: the base-2 logarithm of a text's n-gram count.
_SIZE_CLASSES = np.arange(32)
_TEXTS_PER_SIZE = 15
# An odd multiplier near 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, lang_score double, lang_rejected boolean"


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Centroids are fitted on at most ``rows_per_language`` texts, in one task per language.

    A text is rejected if its cosine similarity is at most ``tolerance`` times the median for similarly sized texts
    in that language. The model uses ``4 * centroids * 2 ** feature_bits`` bytes per language.
    """

    rows_per_language: int = 2000
    centroids: int = 4
    feature_bits: int = 16
    tolerance: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Normalized ``centroids`` by (feature, language, cluster) and rejection thresholds by (language, size class)."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    least_cosines: np.ndarray

    def verdicts(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Return the predicted language, cosine similarity and rejection flag for each text."""
        code_points, lengths = words.normalize_texts(texts)
        has_letter = (
            ragged.group_sums(words.map_code_points(str.isalpha, code_points), lengths)
            > 0
        )
        labels = np.full(len(texts), UNDETERMINED)
        scores = np.zeros(len(texts))
        rejected = False
        if self.languages:
            features, term_freqs, counts = _count_ngrams(
                code_points, lengths, len(self.idf)
            )
            vectors = _Vectors.of(features, term_freqs, counts, self.idf)
            cosines = vectors.dot(self.centroids.reshape(len(self.idf), -1))
            nearest = cosines.argmax(axis=1) // self.centroids.shape[2]
            scores = cosines.max(axis=1).astype(float)
            labels = np.where(
                has_letter, np.array(self.languages, object)[nearest], UNDETERMINED
            )
            rejected = (
                scores
                <= self.least_cosines[
                    nearest,
                    _size_class(ragged.group_sums(term_freqs, counts)).astype(int),
                ]
            )
        return {
            "lang_pred": labels,
            "lang_score": np.where(has_letter, scores.clip(0, 1), 0.0),
            "lang_rejected": rejected | ~has_letter,
        }


@passing_tables()
def train_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang``. IDF is computed over all of them, not just the sample."""
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).where(
        F.col("lang").isNotNull()
    )
    idf = _compute_idf(labelled, 1 << settings.feature_bits)

    def fit_group(sample: pa.Table) -> pa.Table:
        centroids, median_cosines = _fit_language(
            sample.sort_by("doc_id")["text"], idf, settings
        )
        return pa.table(
            {
                "lang": sample["label"][:1],
                "centroids": [centroids.ravel()],
                "typical": [median_cosines],
            }
        )

    sample = labelled_sample(
        labelled, labelled, "lang", settings.rows_per_language, settings.seed
    )
    fitted = sample.groupBy("label").applyInArrow(
        fit_group, "lang string, centroids array<float>, typical array<double>"
    )
    fitted = materialize(fitted.where(F.array_max("typical") > 0))
    if fitted.count() * settings.centroids * idf.nbytes > _MAX_MODEL_BYTES:
        raise ValueError(
            "The model is too large to send to every task: lower feature_bits or centroids."
        )

    table = fitted.toArrow().sort_by("lang")
    centroids = ragged.from_lists(table["centroids"])[0].reshape(
        len(table), len(idf), settings.centroids
    )
    median_cosines = ragged.from_lists(table["typical"])[0].reshape(
        len(table), len(_SIZE_CLASSES)
    )
    return LanguageModel(
        table["lang"].to_pylist(),
        idf,
        centroids.swapaxes(0, 1).copy(),
        settings.tolerance * median_cosines,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (cosine similarity) and ``lang_rejected``, computed from the full text.

    Rejected texts still report their nearest language, with ties broken alphabetically. Texts that are null or have
    no letters are labelled ``und``, scored 0 and rejected. A model with no languages labels every text ``und`` and
    rejects only those without letters. Rows are scored independently, so duplicates get the same prediction.
    """
    return with_text_metrics(docs, "text", model.verdicts, _PREDICTION_SCHEMA)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out documents rejected by the model, leaving the schema unchanged."""
    return docs.where(
        ~compute_text_metrics("text", model.verdicts, _PREDICTION_SCHEMA)[
            "lang_rejected"
        ]
    )


def train_language_id_with_holdout(docs: DataFrame) -> LanguageModel:
    """Train a model on the ``lang`` labels, holding out 20% of the documents for testing."""
    return train_languages(docs.where(~_is_held_out()))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``held_out`` flag, ``lang_pred``, ``score`` and ``rejected`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = identify_languages(docs, train_language_id_with_holdout(docs))
    predictions = scored.select(
        "doc_id", _is_held_out(), "lang_pred", "lang_score", "lang_rejected"
    )
    return predictions.toDF("doc_id", "held_out", "lang_pred", "score", "rejected")


@dataclass(frozen=True)
class _Vectors:
    """A batch of sparse L2-normalized vectors, stored as ragged arrays."""

    features: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        term_freqs: np.ndarray,
        counts: np.ndarray,
        idf: np.ndarray,
    ) -> "_Vectors":
        weights = (1 + np.log(term_freqs, dtype=np.float32)) * idf[features]
        return cls(
            features,
            weights / np.repeat(np.sqrt(ragged.group_sums(weights**2, counts)), counts),
            counts,
        )

    def dot(self, columns: np.ndarray) -> np.ndarray:
        rows = zip(
            ragged.groups(self.features, self.counts),
            ragged.groups(self.weights, self.counts),
        )
        return np.array(
            [weights @ columns.take(features, axis=0) for features, weights in rows]
        )

    def sums_by(self, clusters: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        flat_indices = self.features.astype(np.int64) * shape[1] + np.repeat(
            clusters, self.counts
        )
        return (
            np.bincount(flat_indices, self.weights, shape[0] * shape[1])
            .reshape(shape)
            .astype(np.float32)
        )


def _is_held_out() -> Column:
    return in_fold(5, 0)


def _count_ngrams(
    code_points: np.ndarray, lengths: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's hashed n-grams. Very long texts are processed in chunks split at word boundaries."""
    if lengths.max() <= _STRETCH:
        return ragged.value_counts(*_hash_ngrams(code_points, lengths, num_features))
    ngram_counts = []
    for text in ragged.groups(code_points, lengths):
        word_ends = np.flatnonzero(text == words.SPACE) + 1
        chunks = np.split(text, word_ends[:-1][np.diff(word_ends // _STRETCH) > 0])
        chunk_hashes = (
            _hash_ngrams(chunk, np.array([len(chunk)]), num_features)[0]
            for chunk in chunks
        )
        term_freqs = sum(
            np.bincount(hashes, minlength=num_features) for hashes in chunk_hashes
        )
        ngram_counts.append(
            (
                np.flatnonzero(term_freqs),
                term_freqs[term_freqs > 0],
                [np.count_nonzero(term_freqs)],
            )
        )
    return tuple(map(np.concatenate, zip(*ngram_counts)))


def _hash_ngrams(
    code_points: np.ndarray, lengths: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams within words, including word boundaries, and the n-gram count per text.

    Words containing a digit are skipped: they are numbers or codes and carry no language signal.
    """
    code_points = np.append(np.uint32(words.SPACE), code_points)
    spaces = np.flatnonzero(code_points == words.SPACE)
    digit_words = np.unique(
        spaces.searchsorted(np.flatnonzero(code_points - np.uint32(ord("0")) < 10))
    )
    code_points[
        ragged.spread(
            spaces[digit_words - 1], spaces[digit_words] - spaces[digit_words - 1]
        )
    ] = words.SPACE

    in_word = code_points != words.SPACE
    hashes = np.zeros((len(code_points) - 1, _MAX_NGRAM_LENGTH), np.uint32)
    valid = np.zeros(hashes.shape, bool)
    state = np.zeros(len(hashes), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        limit = min(len(code_points) - offset, len(hashes))
        state = (
            state[:limit] ^ (state[:limit] >> 15) ^ code_points[offset : offset + limit]
        ) * _HASH_MULTIPLIER
        hashes[:limit, offset] = state >> 33 - num_features.bit_length()
        valid[:limit, offset] = (
            in_word[offset // 2 :][:limit] | in_word[(offset + 1) // 2 :][:limit]
        )
    return hashes[valid], ragged.group_sums(valid.ravel(), lengths * _MAX_NGRAM_LENGTH)


def _size_class(num_ngrams: np.ndarray) -> np.ndarray:
    return np.log2(num_ngrams + 1).clip(max=_SIZE_CLASSES[-1])


def _compute_idf(docs: DataFrame, num_features: int) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency, weighting all languages equally.

    Otherwise the majority language's n-grams would get the lowest weights, biasing mixed-language texts against it.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunk_hashes = (
                    _count_ngrams(*words.normalize_texts(chunk), num_features)[0]
                    for chunk in words.iter_text_chunks(texts)
                )
                # Store the document count as an extra feature at index num_features.
                doc_freqs = np.append(
                    sum(
                        np.bincount(hashes, minlength=num_features)
                        for hashes in chunk_hashes
                    ),
                    len(texts),
                )
                features = np.flatnonzero(doc_freqs)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(features)),
                        "feature": features,
                        "texts": doc_freqs[features],
                    }
                )

    counts = docs.select("lang", "text").mapInArrow(
        count_doc_freqs, "lang string, feature bigint, texts bigint"
    )
    counts = materialize(
        counts.groupBy("lang", "feature").agg(F.sum("texts").alias("texts"))
    )
    lang_sizes = counts.where(F.col("feature") == num_features).select(
        "lang", F.col("texts").alias("size")
    )
    doc_fraction = (F.col("texts") / F.col("size")).cast("decimal(18,17)")
    totals = (
        lookup_join(counts, lang_sizes, ["lang"])
        .groupBy("feature")
        .agg(F.sum(doc_fraction).cast("double"), F.sum("texts"))
    )
    features, fraction_sums, doc_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    fractions = np.bincount(features, fraction_sums, num_features + 1)
    num_docs = doc_counts.max(initial=0)
    doc_freqs = fractions[:-1] / max(fractions[-1], 1) * num_docs
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit_language(
    texts: pa.ChunkedArray, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids and the median text-to-centroid cosine per size class."""
    ngram_counts = [
        _count_ngrams(*words.normalize_texts(chunk), len(idf))
        for chunk in words.iter_text_chunks(texts)
    ]
    features, term_freqs, counts = map(np.concatenate, zip(*ngram_counts))
    counts = counts[counts > 0]
    shape = (len(idf), settings.centroids)
    if not len(counts):
        return np.zeros(shape, np.float32), np.zeros(len(_SIZE_CLASSES))

    vectors = _Vectors.of(features, term_freqs, counts, idf)
    cosines = np.random.default_rng(settings.seed).random(
        (len(counts), settings.centroids)
    )
    for _ in range(_KMEANS_ITERATIONS):
        clusters = cosines.argmax(axis=1)
        cluster_sums = vectors.sums_by(clusters, shape)
        norms = np.linalg.norm(cluster_sums, axis=0)
        centroids = cluster_sums / np.maximum(norms, 1e-9)
        cosines = vectors.dot(centroids)

    # Unseen texts do not contribute to a centroid, so calibrate on leave-one-out (LOO) similarities.
    cluster_norms = norms[clusters]
    dot_products = cosines[np.arange(len(counts)), clusters] * cluster_norms
    loo_cosines = np.maximum(dot_products - 1, 1e-4) / np.sqrt(
        np.maximum(cluster_norms**2 - 2 * dot_products + 1, 1)
    )
    sizes = _size_class(ragged.group_sums(term_freqs, counts))
    nearest_by_size = np.argsort(
        np.abs(sizes - _SIZE_CLASSES[:, None]), axis=1, kind="stable"
    )[:, :_TEXTS_PER_SIZE]
    # Where the sample has only longer texts, extrapolate assuming the cosine scales with the square root of the size.
    log_size_ratio = np.minimum(
        _SIZE_CLASSES - np.median(sizes[nearest_by_size], axis=1), 0
    )
    return centroids, np.median(loo_cosines[nearest_by_size], axis=1) * 2 ** (
        log_size_ratio / 2
    )
