"""Words and shingles of many texts at once, as 64-bit hashes in flat arrays. This runs inside tasks."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallylake.llm.ragged import offsets, ranks, sizes, spread, group_sums

# Which bytes belong to a word, as tables for ``bytes.translate``.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

SPACE = ord(" ")

_CHUNK_BYTES = 1 << 19
_CHUNK_TEXTS = 4096
_UNCACHED = 0xFFFFFFFF
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_lookup_tables: dict[Callable[[str], int], np.ndarray] = {}


class Words(NamedTuple):
    """The words of several texts: where they lie in the joined ``data``, and how many each text has."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of each word, from all of its bytes."""
        hashes = self.stem_hashes(8)
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * (ranks(further) + 1)
        chunks = self._chunks(self.starts[word] + skipped, self.lengths[word] - skipped)
        hashes[long] += group_sums(
            mix(mix(chunks) + skipped.astype(np.uint64)), further
        )
        return mix(hashes + self.lengths.astype(np.uint64))

    def stem_hashes(self, size: int) -> np.ndarray:
        """A hash of the first ``size`` bytes, eight at most, of each word."""
        return mix(self._chunks(self.starts, np.minimum(self.lengths, size)))

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        from_each_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return from_each_byte[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Whole texts in UTF-8, null as empty, in lists so small that work on them stays in the processor's cache."""
    piece, size = [], 0
    for text in texts.cast(pa.large_binary()):
        piece.append(text.as_py() or b"")
        size += len(piece[-1])
        if size >= _CHUNK_BYTES or len(piece) == _CHUNK_TEXTS:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The :func:`pieces` of the column ``text``, each with its rows."""
    for batch in batches:
        done = 0
        for piece in iter_text_chunks(batch["text"]):
            yield batch.slice(done, len(piece)), piece
            done += len(piece)


def split_words(texts: list[bytes], word_bytes: bytes = NOT_SPACE) -> Words:
    """The longest runs of ``word_bytes`` in the texts, with A to Z in lower case."""
    data = b" ".join([b"", *texts, b" " * 7]).lower()
    inside = np.frombuffer(data.translate(word_bytes), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2].copy()
    text_ends = np.cumsum(sizes(texts) + 1)
    return Words(
        data,
        starts,
        edges[1::2] - starts,
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )


def normalize_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts, each text followed by a space, and how many that makes for each.

    Letters of any script are in lower case, marks stay, digits are ASCII digits, and all else is a space.
    """
    points, counts = code_points(texts)
    return map_code_points(_normalize_character, points), counts


def split_normalized_words(texts: list[bytes]) -> Words:
    """The words of :func:`folded` texts."""
    points, counts = normalize_texts(texts)
    joined = points.tobytes().decode("utf-32-le")
    ends = np.cumsum(counts).tolist()
    return split_words(
        [joined[start : end - 1].encode() for start, end in zip([0, *ends], ends)]
    )


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts, each text followed by a space, and how many that makes for each."""
    decoded = [text.decode(errors="replace") + " " for text in texts]
    return np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"), sizes(decoded)


def map_code_points(rule: Callable[[str], int], points: np.ndarray) -> np.ndarray:
    """What a rule says about each code point. The rule is asked once per character and task."""
    if rule not in _lookup_tables:
        _lookup_tables[rule] = np.full(sys.maxunicode + 1, _UNCACHED, "<u4")
    table = _lookup_tables[rule]
    answers = table.take(points)
    if answers.max(initial=0) == _UNCACHED:
        new = np.unique(points[answers == _UNCACHED])
        table[new] = [rule(chr(point)) for point in new.tolist()]
        answers = table.take(points)
    return answers


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each position on. Runs that pass the end of their text mean nothing."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _GOLDEN
        combined[:-offset] += hashes[offset:]
    return mix(combined)


def shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs of ``width`` words in order, and their number. Fewer words, but not none, are one shingle."""
    shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    found = hash_shingles(hashes, width)[spread(offsets(counts), shingle_counts)]
    for size in np.unique(counts[(counts > 0) & (counts < width)]):
        short = counts == size
        whole_texts = hashes[spread(offsets(counts)[short], counts[short])]
        found[offsets(shingle_counts)[short]] = hash_shingles(whole_texts, size)[::size]
    return found, shingle_counts


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are among the sorted ``known`` ones, and where. Most misses cost one table lookup."""
    shift = np.uint64(60 - len(known).bit_length())
    taken = np.zeros(1 << 64 - int(shift), bool)
    taken[known >> shift] = True
    maybe = np.flatnonzero(taken[hashes >> shift])
    places = np.searchsorted(known, hashes[maybe]).clip(max=len(known) - 1)
    found = known[places] == hashes[maybe]
    return maybe[found], places[found]


def _normalize_character(character: str) -> int:
    if character.isdecimal():
        return ord("0") + int(character)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )
