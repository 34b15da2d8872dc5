"""Word shingle hashing for a single text, with MinHash and minimizer sampling."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SHINGLE_BATCH_SIZE = 4096


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each ``width``-word shingle, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = len(words) - width + 1
    return combine_hashes(
        [word_hashes[offset : offset + max(n_shingles, 0)] for offset in range(width)]
    )


def run_hashes(
    shingles: np.ndarray, width: int, start_indices: np.ndarray, n_words: int
) -> np.ndarray:
    """Hash the ``n_words``-word n-gram at each start index by combining the shingles that cover it."""
    offsets, multipliers = _tiling(width, n_words)
    return shingles[start_indices[:, None] + offsets] @ multipliers


@cache
def _tiling(width: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    # Powers of _MULTIPLIER would give some words the same coefficient, so swapping them would not change the hash.
    offsets = np.append(np.arange(0, n_words - width, width), n_words - width)
    return offsets, permutations(len(offsets)).ravel()


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine same-shaped hash arrays element-wise. The result depends on their order."""
    combined = hash_arrays[0].astype(np.uint64)
    for hashes in hash_arrays[1:]:
        combined *= _MULTIPLIER
        combined += hashes
    return combined


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]).astype(np.int32)
    return boundaries[::2], boundaries[1::2]


@cache
def permutations(count: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each defining a permutation of the 64-bit hash space."""
    return np.array(
        [[xxhash.xxh3_64_intdigest(b"%d" % i) | 1] for i in range(count)], np.uint64
    )


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum hash under each permutation. ``shingles`` must not be empty."""
    signature = (multipliers * shingles[:_SHINGLE_BATCH_SIZE]).min(axis=1)
    for start in range(_SHINGLE_BATCH_SIZE, len(shingles), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=signature,
        )
    return signature


def select_anchors(shingles: np.ndarray, window: int, spacing: int) -> np.ndarray:
    """Return sorted anchor positions, at most ``spacing`` apart, that depend only on the surrounding text.

    Each sliding window of ``window`` shingles selects, from its first ``spacing`` positions, the one congruent to
    its minimizer's position modulo ``spacing`` (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). Identical
    windows select the same offset wherever they occur, and adjacent windows usually share an anchor.
    """
    if len(shingles) < window:
        return np.empty(0, np.int64)
    minimizers = (shingles << np.uint64(32)) | np.arange(len(shingles), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    window_starts = np.arange(len(minimizers))
    is_anchor = np.zeros(len(shingles), bool)
    is_anchor[
        window_starts
        + ((minimizers & _LOW_32_BITS_MASK).view(np.int64) - window_starts) % spacing
    ] = True
    return np.flatnonzero(is_anchor)
