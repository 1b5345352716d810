"""Detect benchmark passages in documents with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. A document span of the same
length matches the window if it shares enough of these pairs. Any matching span must include one of the window's
rarest shingles, so only those are used as join keys. Each join result determines the position of a candidate span,
which is discarded if it extends beyond the document and otherwise verified shingle by shingle.

The corpus is scanned once and prefiltered with a Bloom filter of bounded size. All other lookups use joins, so
there is no limit on the benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm import ragged, words
from tallylake.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    read_table,
    row_key,
    unique_column_name,
)
from tallylake.operators.joins import lookup_join
from tallylake.runtime.workspace import materialize, materialize_result, passing_tables

_FILTER_CELLS = range(1 << 10, 1 << 23)
_BITS_PER_SHINGLE = 4
_ROWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching document text against benchmark items.

    A match must share at least a ``containment`` fraction of the shingles in ``window`` consecutive words of an item.
    A containment of 1 requires identical words. An item shorter than ``window`` words forms a single window, and
    one shorter than ``shingle`` words forms a single shingle. Words are runs of ASCII letters, digits and
    characters from other scripts; only A to Z are lowercased.
    """

    window: int = 10
    shingle: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "A window needs at least one shingle, and a containment above 0 and up to 1."
            )

    @property
    def reach(self) -> int:
        """Maximum distance, in word positions, between two shingles in the same window."""
        return self.window - self.shingle


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, matching ``spans`` and benchmark ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Spans are merged, sorted word ranges from ``start``
    (inclusive) to ``end`` (exclusive); ``n_hit`` is their total length. Null and empty texts in either input have no
    words and never match. Duplicate rows get the same result, and duplicate items are listed once. An item with a
    null ID contributes to ``spans`` but is omitted from ``item_ids``.
    """
    word_counts, matches = _find_benchmark_matches(docs, benchmark, overlap)
    joined = lookup_join(word_counts, matches, ["key"], "left")
    spans, item_ids = (
        F.coalesce(name, F.array().cast(joined.schema[name].dataType))
        for name in ("spans", "item_ids")
    )
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined.select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the documents that have no matches under :func:`find_contamination`, with their columns unchanged."""
    key_col = unique_column_name(docs, "key")
    with passing_tables():
        contaminated = materialize_result(
            _find_benchmark_matches(docs, benchmark, overlap)[1].select(
                F.col("key").alias(key_col)
            )
        )
    return docs.join(
        broadcast_if_small(contaminated), row_key("text") == F.col(key_col), "left_anti"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, overlap with ten-word benchmark windows, and a hash of matched item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return (``key``, ``n_words``) for all rows and (``key``, ``spans``, ``item_ids``) for contaminated rows."""
    item_windows = materialize(_windows(benchmark, overlap))
    scanned = materialize(_scan(docs, *_build_bloom_filter(item_windows), overlap))
    occurrences = scanned.where(F.col("shingle").isNotNull())

    candidates = lookup_join(
        occurrences,
        _select_prefix_shingles(item_windows, occurrences, overlap),
        ["shingle"],
    )
    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    doc_shingles = F.slice(
        "around", overlap.reach + 1 - F.col("offset"), F.size("window")
    )
    n_shared = F.size(
        F.filter(
            F.zip_with(doc_shingles, "window", lambda x, y: x == y),
            lambda is_match: is_match,
        )
    )
    matches = candidates.where(
        (start >= 0)
        & (end <= F.col("n_words"))
        & (n_shared >= _min_shared_shingles(overlap))
    )
    matches = matches.select(
        "key", "window", F.struct(start.alias("start"), end.alias("end")).alias("span")
    )

    window_matches = matches.groupBy("key", "window").agg(
        F.collect_set("span").alias("spans")
    )
    item_matches = lookup_join(
        window_matches, item_windows.select("window", "item_id").distinct(), ["window"]
    )
    doc_matches = item_matches.groupBy("key").agg(
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    word_counts = scanned.where(F.col("shingle").isNull()).select("key", "n_words")
    return word_counts, doc_matches.withColumn("spans", _merge_spans("spans"))


def _min_shared_shingles(overlap: OverlapSettings) -> Column:
    return F.greatest(
        F.ceil(F.round(F.size("window") * overlap.containment, 9)), F.lit(1)
    )


def _windows(benchmark: DataFrame, overlap: OverlapSettings) -> DataFrame:
    """Return one row per sliding window: ``item_id``, ``window`` (ordered shingles) and ``length`` in words."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in words.iter_row_chunks(batches):
            tokens = words.split_words(texts, words.NOT_PUNCTUATION)
            shingles, shingle_counts = words.shingles(
                tokens.hashes(), tokens.counts, overlap.shingle
            )
            window_counts = np.maximum(
                tokens.counts - overlap.window + 1, np.minimum(tokens.counts, 1)
            )
            item_indices = ragged.group_ids(window_counts)
            starts = ragged.spread(ragged.offsets(shingle_counts), window_counts)
            sizes = np.minimum(shingle_counts, overlap.reach + 1)[item_indices]
            windows = ragged.to_lists(shingles[ragged.spread(starts, sizes)], sizes)
            lengths = np.minimum(tokens.counts, overlap.window)[item_indices]
            yield pa.record_batch(
                {
                    "item_id": rows["item_id"].take(item_indices),
                    "window": windows,
                    "length": lengths,
                }
            )

    items = benchmark.select("item_id", "text")
    return items.mapInArrow(
        extract_windows,
        f"item_id {items.dtypes[0][1]}, window array<bigint>, length bigint",
    )


def _build_bloom_filter(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Return a Bloom filter (at most 64 MiB) of the windows' shingles, and the distinct window lengths.

    Each shingle sets a few bits in a single 64-bit cell. A saturated filter passes more false positives to the
    join but never changes the result.
    """
    n_windows, window_lengths = windows.agg(
        F.count("*"), F.collect_set("length")
    ).first()
    size = (
        1
        << int(np.clip(2 * n_windows, _FILTER_CELLS[0], _FILTER_CELLS[-1])).bit_length()
    )

    def compute_cell_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.unique(ragged.from_lists(batch["window"])[0]).view(np.uint64)
            yield pa.record_batch(
                {
                    "cell": _cells(shingles, size),
                    "bits": _bloom_masks(shingles).view(np.int64),
                }
            )

    cell_masks = windows.select("window").mapInArrow(
        compute_cell_masks, "cell bigint, bits bigint"
    )
    populated_cells = (
        cell_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[populated_cells["cell"].to_numpy()] = populated_cells[
        "bits"
    ].to_numpy()
    return bloom_filter.view(np.uint64), window_lengths


def _cells(shingles: np.ndarray, size: int) -> np.ndarray:
    return shingles.view(np.int64) & (size - 1)


def _bloom_masks(shingles: np.ndarray) -> np.ndarray:
    bit_positions = [shingles >> 58 - 6 * i & 63 for i in range(_BITS_PER_SHINGLE)]
    return np.bitwise_or.reduce(np.uint64(1) << np.array(bit_positions), axis=0)


def _scan(
    docs: DataFrame,
    bloom_filter: np.ndarray,
    window_lengths: list[int],
    overlap: OverlapSettings,
) -> DataFrame:
    """Return one row per ``shingle`` that passes the Bloom filter, with its neighbouring shingles in ``around``.

    Each document also gets one row with a null ``shingle`` that carries its word count.
    """
    shingle_widths = sorted({min(length, overlap.shingle) for length in window_lengths})
    context_offsets = np.arange(-overlap.reach, overlap.reach + 1)
    column_names = ["key", "n_words", "position", "shingle", "around"]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in words.iter_row_chunks(batches):
            tokens = words.split_words(texts, words.NOT_PUNCTUATION)
            hashes = tokens.hashes()
            doc_starts = ragged.offsets(tokens.counts)
            null_ints = pa.nulls(len(rows), pa.int64())
            null_lists = pa.nulls(len(rows), pa.list_(pa.int64()))
            yield pa.record_batch(
                [rows["key"], tokens.counts, null_ints, null_ints, null_lists],
                column_names,
            )
            for width in shingle_widths:
                shingles = words.hash_shingles(hashes, width)
                cell_bits = bloom_filter[_cells(shingles, len(bloom_filter))]
                candidates = np.flatnonzero(cell_bits)
                candidates = candidates[
                    _bloom_masks(shingles[candidates]) & ~cell_bits[candidates] == 0
                ]
                for batch_start in range(0, len(candidates), _ROWS_PER_BATCH):
                    positions = candidates[batch_start : batch_start + _ROWS_PER_BATCH]
                    doc_indices = doc_starts.searchsorted(positions, "right") - 1
                    context = shingles.take(
                        positions[:, None] + context_offsets, mode="clip"
                    ).ravel()
                    context = ragged.to_lists(
                        context, np.full(len(positions), len(context_offsets))
                    )
                    location_cols = [
                        rows["key"].take(doc_indices),
                        tokens.counts[doc_indices],
                        positions - doc_starts[doc_indices],
                    ]
                    yield pa.record_batch(
                        [*location_cols, shingles[positions].view(np.int64), context],
                        column_names,
                    )

    schema = f"key {ROW_KEY}, n_words bigint, position bigint, shingle bigint, around array<bigint>"
    return docs.select(row_key("text").alias("key"), "text").mapInArrow(
        scan_batches, schema
    )


def _select_prefix_shingles(
    item_windows: DataFrame, occurrences: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Select the prefix of each distinct window: its shingles with the lowest corpus frequency.

    The prefix length is the number of mismatched shingles allowed in a matching span, plus one.
    """
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    windows = item_windows.select("window", "length").distinct()
    shingles = windows.select("*", F.posexplode("window").alias("offset", "shingle"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked = lookup_join(shingles, frequencies, ["shingle"], "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    in_prefix = F.col("rank") <= F.size("window") - _min_shared_shingles(overlap) + 1
    return ranked.where(in_prefix & F.col("frequency").isNotNull()).select(
        "shingle", "offset", "window", "length"
    )


def _merge_spans(spans_col: str) -> Column:
    """Merge adjacent or overlapping spans in a column of sorted span arrays."""

    @F.arrow_udf("array<struct<start bigint, end bigint>>")
    def merge(span_lists: pa.Array) -> pa.Array:
        counts = span_lists.value_lengths().to_numpy().astype(np.int64)
        # Offset each document's spans past the previous document's so one cumulative maximum covers the whole batch.
        doc_offsets = ragged.group_ids(counts) << 32
        starts, ends = (
            field.to_numpy() + doc_offsets for field in span_lists.flatten().flatten()
        )
        max_ends = np.maximum.accumulate(ends)
        is_new_span = starts > np.append(-1, max_ends[:-1])
        merged = [
            (starts - doc_offsets)[is_new_span],
            (max_ends - doc_offsets)[np.roll(is_new_span, -1)],
        ]
        return ragged.to_lists(
            pa.StructArray.from_arrays(merged, ["start", "end"]),
            ragged.group_sums(is_new_span, counts),
        )

    return merge(spans_col)
