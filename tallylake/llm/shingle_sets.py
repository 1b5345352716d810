"""Build per-document word shingle sets for a Jaccard join, using corpus-wide document frequencies.

Documents are hash-partitioned into blocks. Each block sends every distinct shingle once, in packed arrays, to the
bucket that counts it, and receives a one-byte log frequency. This pre-aggregation avoids hot keys even when a third
of the corpus shares a passage or document. A shingle unique to one document cannot be in any intersection, so sets
keep only shared shingles, and a set with too few of them cannot match any other.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.llm import ragged, words
from tallylake.llm.corpus import ROW_KEY, row_key

_BLOCK_BYTES = range(256 << 10, 4 << 20)
_BLOCKS_PER_CORE = 4
_ROW_BYTES = 64
_SETS_SCHEMA = f"""
    key {ROW_KEY}, node bigint, size bigint, n_shared bigint, shared binary, bitmap binary, fingerprint binary,
    prefix array<struct<slot bigint, reach bigint>>
"""


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their sets of ``shingle``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A to Z lower-cased. The other fields trade compute for memory and never
    affect results: ``bitmap_bits`` is the bitmap width, ``tile_rows`` is the number of sets per tile side, and
    ``crowd`` is the number of sets sharing a prefix shingle above which they are first compared with a single pivot.
    """

    shingle: int = 5
    percent: int = 80
    bitmap_bits: int = 2048
    tile_rows: int = 512
    crowd: int = 8

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 < self.percent <= 100 or self.bitmap_bits % 64:
            raise ValueError(
                "A shingle needs a word, percent must be from 1 to 100, and bitmaps take whole words."
            )


def build_shingle_sets(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's ``key``, a unique ``node`` id and the ``size`` of its shingle set.

    Sets that may have a match also get their sorted ``shared`` shingles, a ``bitmap`` of those, a ``fingerprint``
    that is equal for identical sets, and a ``prefix``. Two matching sets share a ``slot`` in their prefixes, each
    with a ``reach`` of at least the other's size. Node ids are stable only once the result is materialized.
    """
    n_blocks = _block_count(docs)
    schema = StructType.fromDDL(_SETS_SCHEMA)
    keyed_docs = docs.select(row_key("text").alias("key"), "text")
    by_block = keyed_docs.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(n_blocks))
    ).groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            _shingle_texts(block["text"], settings.shingle)[0], return_counts=True
        )
        buckets, counts = np.unique(
            ((shingles >> 32) * n_blocks >> 32).view(np.int64), return_counts=True
        )
        # 32-bit hashes are enough within a bucket: a collision only overestimates the shingles' frequencies.
        columns = {
            "tags": shingles.astype(np.uint32),
            "bearers": doc_freqs.clip(max=0xFFFF).astype(np.uint16),
        }
        packed = {
            name: _pack_groups(values, counts) for name, values in columns.items()
        }
        return pa.table(
            {
                "sender": np.full(len(buckets), block["block"][0].as_py()),
                "bucket": buckets,
                **packed,
            }
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        hashes = _unpack_values(bucket["tags"], np.uint32)
        doc_freqs = _unpack_values(bucket["bearers"], np.uint16)
        inverse = np.unique(hashes, return_inverse=True)[1]
        log_freqs = np.ceil(4 * np.log2(np.bincount(inverse, doc_freqs))).astype(
            np.uint8
        )[inverse]
        counts = ragged.sizes(bucket["tags"].to_pylist()) // hashes.itemsize
        return bucket.select(["sender", "bucket"]).append_column(
            "commonness", _pack_groups(log_freqs, counts)
        )

    def build_block_sets(block: pa.Table, block_freqs: pa.Table) -> pa.Table:
        shingles, sizes = _shingle_texts(block["text"], settings.shingle)
        log_freq_lookup = _unpack_values(
            block_freqs.sort_by("bucket")["commonness"], np.uint8
        )
        log_freqs = log_freq_lookup[np.unique(shingles, return_inverse=True)[1]]
        nodes = (block["block"][0].as_py() << 32) + np.arange(len(sizes))
        columns = _build_candidate_columns(shingles, log_freqs, sizes, settings)
        return pa.table(
            {"key": block["key"], "node": nodes, "size": sizes, **columns},
            to_arrow_schema(schema),
        )

    partial_counts = by_block.applyInArrow(
        count_shingles, "sender bigint, bucket bigint, tags binary, bearers binary"
    )
    freqs = partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "sender bigint, bucket bigint, commonness binary"
    )
    return by_block.cogroup(freqs.groupBy("sender")).applyInArrow(
        build_block_sets, schema
    )


def _block_count(docs: DataFrame) -> int:
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[0]
        or 1
    )
    bytes_per_block = total_bytes / (
        _BLOCKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(
        total_bytes / np.clip(bytes_per_block, _BLOCK_BYTES.start, _BLOCK_BYTES.stop)
    )


def _shingle_texts(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    tokenized = (words.split_words(chunk) for chunk in words.iter_text_chunks(texts))
    sets = [
        ragged.sorted_unique(*words.shingles(tokens.hashes(), tokens.counts, width))
        for tokens in tokenized
    ]
    shingles, sizes = map(np.concatenate, zip(*sets))
    return shingles, sizes


def _build_candidate_columns(
    shingles: np.ndarray,
    log_freqs: np.ndarray,
    sizes: np.ndarray,
    settings: SimilaritySettings,
) -> dict:
    """Build the columns populated only for sets that may match. Log frequency 0 marks a single-document shingle."""
    min_overlap = -(-sizes * settings.percent // 100)
    counts = ragged.group_sums(log_freqs > 0, sizes)
    counts[counts < min_overlap] = 0
    shared_mask = (log_freqs > 0) & np.repeat(counts > 0, sizes)
    shared = shingles[shared_mask]
    set_ids = ragged.group_ids(counts)

    # Each bit is the parity of the shingles hashed to it, so the Hamming distance between two bitmaps is a lower
    # bound on the size of the sets' symmetric difference.
    bitmap_words = settings.bitmap_bits // 64 * (counts > 0)
    bitmaps = np.zeros(bitmap_words.sum(), np.uint64)
    bit = shared % np.uint64(settings.bitmap_bits)
    np.bitwise_xor.at(
        bitmaps,
        ragged.offsets(bitmap_words)[set_ids] + (bit >> 6).view(np.int64),
        1 << (bit & 63),
    )

    rarest_first = shared[
        np.argsort(set_ids << 8 | log_freqs[shared_mask], kind="stable")
    ]
    full_sets = zip(ragged.groups(shingles, sizes), counts)
    fingerprints = [
        hashlib.sha256(shingle_set).digest()[:16] if count else None
        for shingle_set, count in full_sets
    ]
    return {
        "n_shared": counts,
        "shared": _pack_groups(shared, counts),
        "bitmap": _pack_groups(bitmaps, bitmap_words),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "prefix": _build_prefixes(
            rarest_first, counts, sizes, min_overlap, settings.percent
        ),
    }


def _build_prefixes(
    rarest_first: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    min_overlap: np.ndarray,
    percent: int,
) -> pa.ListArray:
    """Build prefix filter entries: one per size band for each shingle that could be the rarest shared with a match.

    The later a shingle appears, the smaller the possible overlap, which gives an upper bound on the other set's
    size: the ``reach``. Size bands are powers of two, and a pair is compared in the band of its smaller set.
    """
    lengths = np.where(counts > 0, counts - min_overlap + 1, 0)
    set_ids = ragged.group_ids(lengths)
    shingles = rarest_first[ragged.spread(ragged.offsets(counts), lengths)]
    max_match_size = (counts[set_ids] - ragged.ranks(lengths)) * (
        100 + percent
    ) // percent - sizes[set_ids]
    min_band, max_band = np.frexp(
        [min_overlap[set_ids], np.minimum(sizes[set_ids], max_match_size)]
    )[1].astype(np.int64)
    n_bands = max_band - min_band + 1
    slots = np.repeat(shingles, n_bands).view(np.int64) + ragged.spread(
        min_band, n_bands
    )
    entries = pa.StructArray.from_arrays(
        [slots, np.repeat(max_match_size, n_bands)], ["slot", "reach"]
    )
    return ragged.to_lists(entries, ragged.group_sums(n_bands, lengths))


def _pack_groups(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    return pa.array(
        [group.tobytes() for group in ragged.groups(values, counts)], pa.binary()
    )


def _unpack_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
