"""Compute word and n-gram hashes as NumPy arrays, for use on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm import xxh3

# Large enough to amortize NumPy's per-call overhead, and small enough to fit in the CPU cache.
CHUNK_WORDS = 50_000
CHUNK_BYTES = 8 * CHUNK_WORDS
POSITION_MASK = np.uint64(0xFFFFFFFF)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit hash function. Different seeds give independent functions."""
    mixed = (values ^ np.uint64(xxhash.xxh64_intdigest(b"", seed))) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each window of `length` values. The hash is polynomial, so halves can be combined."""
    if length <= 1 or len(hashes) < length:
        return hashes[: max(len(hashes) - length + 1, 0)].copy()
    suffix_len = 1 if length % 2 else length // 2
    prefix_hashes = hash_ngrams(hashes, length - suffix_len)
    ngrams = prefix_hashes[:-suffix_len] * np.uint64(
        pow(int(GOLDEN_GAMMA), suffix_len, 1 << 64)
    )
    ngrams += (hashes if length % 2 else prefix_hashes)[length - suffix_len :]
    return ngrams


def find_duplicate_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (earlier, later) indices of successive occurrences of each hash, grouped by hash.

    Packing each index into the low bits of its hash allows a fast in-place sort. If the truncated
    hashes collide, this falls back to sorting the full hashes.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    is_duplicate = (order[1:] ^ order[:-1]) <= index_mask
    order &= index_mask
    order = order.astype(np.int32)
    earlier = order[:-1][is_duplicate]
    later = order[1:][is_duplicate]
    if np.array_equal(hashes[earlier], hashes[later]):
        return earlier, later
    order = np.argsort(hashes, kind="stable").astype(np.int32)
    is_duplicate = np.diff(hashes[order]) == 0
    return order[:-1][is_duplicate], order[1:][is_duplicate]


def rank_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return unique sort keys that order by the high 32 bits of each hash, then by position."""
    return (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)


def rolling_argmin(sort_keys: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` keys from `rank_hashes`."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        covered += step
    return (sort_keys & POSITION_MASK).astype(np.int64)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def covered_positions(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions in the windows at sorted `starts`, and per-window indices."""
    steps = np.append(np.minimum(starts[1:] - starts[:-1], width), width)
    return concat_ranges(starts, steps), (np.cumsum(steps) - steps)[
        :, None
    ] + np.arange(width)


def portions(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each as soon as its total size reaches `target_size`."""
    totals = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = (
            int(np.searchsorted(totals, totals[start] - sizes[start] + target_size)) + 1
        )
        yield slice(start, end)
        start = end


class WordLayout:
    """The flattened words of consecutive rows. Row i starts at offset `bounds[i]`."""

    rows: pa.RecordBatch
    bounds: np.ndarray

    @cached_property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), np.diff(self.bounds))

    def starts(self, length: int) -> np.ndarray:
        """Return the start of each window of `length` words that fits within one row."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )


class Chunk(WordLayout):
    """A batch of tokenized rows with their `words` and lazily computed `hashes`."""

    def __init__(self, rows: pa.RecordBatch, words: list[bytes], bounds: list[int]):
        self.rows = rows
        self.words = words
        self.bounds = np.array(bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.words)


class LowercaseChunk(WordLayout):
    """The word `hashes` of a binary column, computed without a Python object per word.

    Tokenization matches `split_lowercase_words`.
    """

    def __init__(self, rows: pa.RecordBatch, column: str):
        texts = [text or b"" for text in rows[column].to_numpy(zero_copy_only=False)]
        data = b" ".join([b"", *texts, b""]).lower()
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        self.rows = rows
        self.hashes = xxh3.hash_slices(data, starts, ends)
        self.bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], tokenize: Callable[[bytes], list[bytes]]
) -> Iterator[Chunk]:
    """Tokenize the binary `text` column, yielding chunks of whole rows."""
    for batch in batches:
        words, bounds, start = [], [0], 0
        for end, text in enumerate(batch["text"], 1):
            words += tokenize(text.as_py() or b"")
            bounds.append(len(words))
            if len(words) >= CHUNK_WORDS or end == len(batch):
                yield Chunk(batch.slice(start, end - start), words, bounds)
                words, bounds, start = [], [0], end


def iter_lowercase_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[LowercaseChunk]:
    """Hash the lowercased words in `column`, yielding chunks of whole rows."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in portions(sizes, CHUNK_BYTES):
            yield LowercaseChunk(batch[rows], column)


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()
