"""Word shingles of texts and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

from cairn.llm.workers import kept_in_worker

#: Words per shingle.
WORDS = 5
#: Bins of a signature, and bins per band. Of pairs with a similarity of 0.85, about one in
#: 10^8 shares no band; with one of 0.80, about three in 10^6.
BINS, ROWS = 256, 6

#: Odd numbers that weigh the words of a shingle and the bins of a band.
WEIGHTS = np.random.default_rng(1).integers(1 << 62, 1 << 63, max(WORDS, ROWS), np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal ones stay equal and different ones different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words_of(text: str) -> list[bytes]:
    """Runs of characters between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def shingle_set(words: list[bytes], length: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; of all words together if there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(hashes) < length:
        return mix((hashes * WEIGHTS[:len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes)))
    size = len(hashes) - length + 1
    return np.unique(mix(sum(hashes[i:i + size] * WEIGHTS[i] for i in range(length))))


@kept_in_worker
def donors() -> np.ndarray:
    """For each bin, all bins in an order of its own, in which an empty one looks for a value."""
    return np.random.default_rng(2).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash in each bin of the hash range, from one pass over a non-empty sorted set.

    An empty bin takes the value of the first filled bin in its own random order, so any
    two sets agree in a bin with a probability equal to their similarity."""
    width = np.uint64(64 - BINS.bit_length() + 1)
    first = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << width)
    values = shingles[np.minimum(first, len(shingles) - 1)]
    filled = values >> width == np.arange(BINS, dtype=np.uint64)
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = donors()[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    rows = signature(shingles)[:BINS // ROWS * ROWS].reshape(-1, ROWS)
    return mix((rows * WEIGHTS[:ROWS]).sum(axis=1) + np.arange(len(rows), dtype=np.uint64))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two non-empty sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
