"""Tests for vectorized tokenization and shingling, checked against a regex reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import words

_TEXTS = st.lists(st.text("aAbé \t\n\v.\0 ", max_size=40), min_size=1, max_size=6)


def _assert_same_partition(hashes: np.ndarray, values: list) -> None:
    assert (
        len(set(zip(hashes.tolist(), values, strict=True)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(database=None, deadline=None)
@given(_TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    encoded = [text.encode() for text in texts]
    tokens_by_text = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in encoded
    ]
    expected = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in tokens_by_text
    ]
    tokenized = words.split_words(encoded)
    hashes, counts = words.shingles(tokenized.hashes(), tokenized.counts, width)
    assert counts.tolist() == list(map(len, expected))
    _assert_same_partition(
        hashes, [shingle for text_shingles in expected for shingle in text_shingles]
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    word = b"abcdefgh" * 5
    variants = [word[:i] + b"x" + word[i + 1 :] for i in range(len(word))] + [
        word,
        word + b"\0",
        word[:-1],
    ]
    _assert_same_partition(words.split_words(variants).hashes(), variants)


def test_normalization_preserves_letters_of_any_script_and_character_positions():
    tokenized = words.split_normalized_words(["“ÉTÉ”—Ωμέγα ٤2".encode(), b"\xff\xfeOK"])
    assert tokenized.data.decode().split() == ["été", "ωμέγα", "42", "ok"]
    assert tokenized.counts.tolist() == [3, 1]


def test_chunking_preserves_whole_texts_and_order():
    texts = ["x" * 600_000, None, "", *["y"] * 5000]
    chunks = list(words.iter_text_chunks(pa.array(texts)))
    assert len(chunks) == 3
    assert [text.decode() for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
