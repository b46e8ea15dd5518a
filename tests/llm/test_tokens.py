"""Test vectorized hashing against hashes computed one at a time."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tillwatch.llm import tokens


def test_lowercase_chunk_hashes_match_xxhash_for_all_word_lengths(monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 500)
    rng = random.Random(0)
    # Synthetic test data: random byte strings, most of which are not valid UTF-8.
    texts = [
        None,
        b"",
        b" \t\n\x0b\x0c\r",
        b"A",
        *(rng.randbytes(n) for n in range(400)),
        None,
    ]
    chunks = tokens.iter_lowercase_chunks([pa.record_batch({"text": texts})])
    actual = [
        row for chunk in chunks for row in np.split(chunk.hashes, chunk.bounds[1:-1])
    ]
    expected = [
        tokens.hash_words(tokens.split_lowercase_words(text or b"")) for text in texts
    ]
    assert [row.tolist() for row in actual] == [row.tolist() for row in expected]


@pytest.mark.parametrize("length", [1, 2, 5, 46, 91, 100, 101])
def test_ngram_hashes_match_polynomial_hash(length):
    values = tokens.mix_hashes(np.arange(100, dtype=np.uint64))
    ngrams = [values[start : start + length].tolist() for start in range(101 - length)]
    assert tokens.hash_ngrams(values, length).tolist() == [
        sum(
            value * int(tokens.GOLDEN_GAMMA) ** power
            for power, value in enumerate(ngram[::-1])
        )
        % 2**64
        for ngram in ngrams
    ]


@pytest.mark.parametrize("shift", [0, 40])
def test_find_duplicate_pairs_compares_low_and_high_bits(shift):
    earlier, later = tokens.find_duplicate_pairs(
        np.array([2, 1, 2, 3, 1, 2], np.uint64) << shift
    )
    assert list(zip(earlier.tolist(), later.tolist())) == [(1, 4), (0, 2), (2, 5)]
