"""Vectorized 64-bit XXH3. For short words, `xxhash` call overhead far exceeds the hashing cost."""

from __future__ import annotations

import numpy as np
import xxhash

# Prefix of the default secret from the XXH3 specification.
SECRET = bytes.fromhex(
    "b8fe6c3923a44bbe7c01812cf721ad1cded46de9839097db7240a4a4"
    "b7b3671fcb79e64eccc0e578825ad07dccff7221b8084674f743248e"
)
KEYS_32 = np.frombuffer(SECRET, "<u4")
KEYS_64 = np.frombuffer(SECRET, "<u8")
LOW_32_MASK = 0xFFFFFFFF


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute `xxhash.xxh3_64_intdigest` for each `data[start:end]`."""
    hashes = np.empty(len(starts), np.uint64)
    sizes = ends - starts
    for min_size, max_size, hash_fn in (
        (1, 3, _hash_up_to_3_bytes),
        (4, 8, _hash_up_to_8_bytes),
        (9, 16, _hash_up_to_16_bytes),
    ):
        if (indices := np.flatnonzero((sizes >= min_size) & (sizes <= max_size))).size:
            hashes[indices] = hash_fn(data, starts[indices], sizes[indices])
    fallback_indices = np.flatnonzero((sizes < 1) | (sizes > 16))
    bounds = zip(starts[fallback_indices].tolist(), ends[fallback_indices].tolist())
    digests = (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds)
    hashes[fallback_indices] = np.fromiter(digests, np.uint64, len(fallback_indices))
    return hashes


def _hash_up_to_3_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read(data, starts + offset, 1) for offset in (0, sizes >> 1, sizes - 1)
    )
    mixed = (first << 16) | (middle << 24) | last | (sizes.astype(np.uint64) << 8)
    mixed ^= KEYS_32[0] ^ KEYS_32[1]
    mixed = (mixed ^ (mixed >> 33)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> 29)) * np.uint64(0x165667B19E3779F9)
    return mixed ^ (mixed >> 32)


def _hash_up_to_8_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    mixed = (_read(data, starts, 4) << 32) | _read(data, starts + sizes - 4, 4)
    mixed ^= KEYS_64[1] ^ KEYS_64[2]
    mixed ^= (mixed << 49) ^ (mixed >> 15) ^ (mixed << 24) ^ (mixed >> 40)
    mixed *= np.uint64(0x9FB21C651E98DF25)
    mixed ^= (mixed >> 35) + sizes.astype(np.uint64)
    mixed *= np.uint64(0x9FB21C651E98DF25)
    return mixed ^ (mixed >> 28)


def _hash_up_to_16_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = _read(data, starts, 8) ^ (KEYS_64[3] ^ KEYS_64[4])
    tail = _read(data, starts + sizes - 8, 8) ^ (KEYS_64[5] ^ KEYS_64[6])
    folded = (head * tail) ^ _multiply_high(head, tail)
    mixed = sizes.astype(np.uint64) + head.byteswap() + tail + folded
    mixed = (mixed ^ (mixed >> 37)) * np.uint64(0x165667919E3779F9)
    return mixed ^ (mixed >> 32)


def _multiply_high(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    left_low = left & LOW_32_MASK
    left_high = left >> 32
    right_low = right & LOW_32_MASK
    right_high = right >> 32
    middle = left_high * right_low + ((left_low * right_low) >> 32)
    carry = (left_low * right_high + (middle & LOW_32_MASK)) >> 32
    return left_high * right_high + (middle >> 32) + carry


def _read(data: bytes, offsets: np.ndarray, width: int) -> np.ndarray:
    """Read a little-endian unsigned integer of `width` bytes at each offset."""
    values = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    return values[offsets].astype(np.uint64, copy=False)
