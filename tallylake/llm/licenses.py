"""License notice detection using MinHash LSH over sliding windows, verified by exact containment.

A text matches a template when a span up to 25% longer than the template contains enough of its shingles (word
bigrams). Templates are grouped by length. For each group, the text is split into windows with 50% overlap, so every
such span fits entirely in one window. A window's candidates are the templates that share a band of its MinHash
signature. The band count is sized for the least similar window that could still contain a match.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import ragged, words
from tallylake.llm.corpus import read_table, with_text_metrics
from tallylake.llm.license_texts import standard_templates

_SHINGLE_SIZE = 2
_ROWS_PER_BAND = 2
_STRETCH = 1.25
_HASH_BATCH_SIZE = 1 << 18
_MAX_TEMPLATE_BYTES = 16 << 20
_MATCHES_SCHEMA = "licenses array<struct<license string, start bigint, end bigint, containment double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    containment: float = 0.85,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add a ``licenses`` column with the matches found in each document's full text, ordered by position.

    Each match has the ``license``, the ``start`` and exclusive ``end`` character offsets, and the ``containment``:
    the fraction of the template's shingles present, ignoring case and punctuation. ``templates`` are (license ID,
    text) pairs of at least two words each and at most 16 MiB in total. The false negative probability is below
    ``miss_rate``, and there are no false positives. Overlapping matches resolve to the best fit, with ties broken by
    license ID. Null and empty texts have no matches. Rows are scanned independently, so duplicates get the same result.
    """
    groups = _build_lsh_index(
        list(standard_templates() if templates is None else templates),
        containment,
        miss_rate,
    )

    def scan_batch(texts: list[bytes]) -> dict[str, list]:
        tokens = words.split_normalized_words(texts)
        shingles = words.hash_shingles(tokens.hashes(), _SHINGLE_SIZE)
        matches = sorted(
            match
            for group in groups
            for match in group.matches(shingles, tokens.counts)
        )
        licenses = [[] for _ in texts]
        to_char_span = _make_char_span_mapper(tokens, texts) if matches else None
        for text_index, text_matches in groupby(matches, key=lambda match: match.text):
            licenses[text_index] = [
                (match.license, *to_char_span(match), match.containment)
                for match in _select_non_overlapping_matches(text_matches)
            ]
        return {"licenses": licenses}

    return with_text_metrics(docs, "text", scan_batch, _MATCHES_SCHEMA)


def min_lsh_bands(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands that keep false negatives within ``miss_rate`` at the given Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_ROWS_PER_BAND)))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's notice count, sorted distinct licenses, and notice offsets and containment as JSON."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.size("licenses").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.to_json("licenses").alias("notices"),
    )


class _Match(NamedTuple):
    """A template match. Word indices are batch-wide, and ``misfit`` is lower for longer, more complete matches."""

    text: int
    misfit: int
    license: str
    first_word: int
    last_word: int
    containment: float


@dataclass(frozen=True)
class _Template:
    license: str
    shingles: np.ndarray
    needed: int
    stretch: int

    @property
    def stride(self) -> int:
        return 1 << (self.stretch - 1).bit_length()

    def verify(
        self, text_index: int, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the spans in a window that meet this template's containment threshold."""
        in_template = ragged.is_among(shingles, self.shingles)
        if in_template.sum() < self.needed:
            return
        positions = positions[in_template].tolist()
        shingles = shingles[in_template].tolist()
        span_counts, left = Counter(), 0
        for position, shingle in zip(positions, shingles):
            span_counts[shingle] += 1
            while (
                positions[left] <= position - self.stretch
                or span_counts[shingles[left]] > 1
            ):
                span_counts[shingles[left]] -= 1
                if not span_counts[shingles[left]]:
                    del span_counts[shingles[left]]
                left += 1
            if (num_shared := len(span_counts)) >= self.needed:
                penalty = 2 * (len(self.shingles) - num_shared) - num_shared
                containment = num_shared / len(self.shingles)
                yield _Match(
                    text_index,
                    penalty,
                    self.license,
                    positions[left],
                    position + _SHINGLE_SIZE - 1,
                    containment,
                )


class _TemplateGroup:
    """An LSH index of sorted band keys for templates whose maximum span fits in ``stride`` shingles."""

    def __init__(self, templates: Sequence[_Template], miss_rate: float) -> None:
        self.templates = templates
        self.stride = templates[0].stride
        self.known = np.unique(
            np.concatenate([template.shingles for template in templates])
        )
        self.needed = min(template.needed for template in templates)
        union_sizes = [
            2 * self.stride + len(template.shingles) - template.needed
            for template in templates
        ]
        num_bands = min_lsh_bands(
            min(
                template.needed / size for template, size in zip(templates, union_sizes)
            ),
            miss_rate,
        )
        self.multipliers = words.mix(
            np.arange(num_bands * _ROWS_PER_BAND, dtype=np.uint64)
        ) | np.uint64(1)
        keys = np.concatenate(
            [self._band_keys(template.shingles) for template in templates]
        )
        self.keys = np.sort(keys)
        self.key_templates = np.argsort(keys) // num_bands

    def matches(
        self, shingles: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[_Match]:
        for text_index, positions in self._windows(shingles, word_counts):
            keys = self._band_keys(shingles[positions])
            starts, ends = (
                self.keys.searchsorted(keys, side) for side in ("left", "right")
            )
            for template_index in np.unique(
                self.key_templates[ragged.spread(starts, ends - starts)]
            ):
                yield from self.templates[template_index].verify(
                    text_index, positions, shingles[positions]
                )

    def _windows(
        self, shingles: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the text index and template shingle positions for each window with enough of them to match.

        Shingles that appear in no template would dilute the signature, so dropping them can only improve recall.
        """
        positions = words.find(self.known, shingles)[0]
        text_starts = ragged.offsets(word_counts)
        text_indices = text_starts.searchsorted(positions, "right") - 1
        window_starts = (
            positions - (positions - text_starts[text_indices]) % self.stride
        )
        window_starts, starts = np.unique(window_starts, return_index=True)
        text_ends = (text_starts + word_counts - _SHINGLE_SIZE + 1)[
            text_indices[starts]
        ]
        ends = positions.searchsorted(
            np.minimum(window_starts + 2 * self.stride, text_ends)
        )
        can_match = ends - starts >= self.needed
        return (
            (int(text_indices[start]), positions[start:end])
            for start, end in zip(starts[can_match], ends[can_match])
        )

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        chunk_size = _HASH_BATCH_SIZE // len(self.multipliers) + 1
        chunks = (
            shingles[start : start + chunk_size, None]
            for start in range(0, len(shingles), chunk_size)
        )
        signature = np.min(
            [(chunk * self.multipliers).min(axis=0) for chunk in chunks], axis=0
        )
        return words.hash_shingles(signature, _ROWS_PER_BAND)[::_ROWS_PER_BAND]


def _build_lsh_index(
    template_texts: Sequence[tuple[str, str]], containment: float, miss_rate: float
) -> list[_TemplateGroup]:
    if sum(len(text.encode()) for _, text in template_texts) > _MAX_TEMPLATE_BYTES:
        raise ValueError(
            "The templates are too large to send to every task: scan with one part of them at a time."
        )
    if not (0 < containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("Containment and miss rate are shares above zero.")
    by_stride: dict[int, list[_Template]] = {}
    for license_id, text in template_texts:
        tokens = words.split_normalized_words([text.encode()])
        if tokens.counts[0] < _SHINGLE_SIZE:
            raise ValueError(
                f"A template of {license_id} has fewer than {_SHINGLE_SIZE} words."
            )
        shingles = words.shingles(tokens.hashes(), tokens.counts, _SHINGLE_SIZE)[0]
        unique_shingles = np.unique(shingles)
        min_shared = math.ceil(round(containment * len(unique_shingles), 9))
        template = _Template(
            license_id, unique_shingles, min_shared, int(_STRETCH * len(shingles))
        )
        by_stride.setdefault(template.stride, []).append(template)
    return [_TemplateGroup(templates, miss_rate) for templates in by_stride.values()]


def _select_non_overlapping_matches(matches: Iterable[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches and return them in text order. The input must be sorted best first."""
    selected, covered_words = [], set()
    for match in matches:
        if covered_words.isdisjoint(
            span := range(match.first_word, match.last_word + 1)
        ):
            covered_words.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


def _make_char_span_mapper(
    tokens: words.Words, texts: list[bytes]
) -> Callable[[_Match], list[int]]:
    """Return a function mapping a match to character offsets in its text. Normalization preserves these offsets."""
    continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8) >> 6 == 0b10
    )
    text_starts = 1 + ragged.offsets(
        ragged.sizes([text.decode(errors="replace") for text in texts]) + 1
    )

    def to_char_span(match: _Match) -> list[int]:
        byte_span = tokens.starts[[match.first_word, match.last_word]] + [
            0,
            tokens.lengths[match.last_word],
        ]
        return (
            byte_span
            - continuation_offsets.searchsorted(byte_span)
            - text_starts[match.text]
        ).tolist()

    return to_char_span
