"""Shingling, fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

from __future__ import annotations

import numpy as np

from ledgersift.llm.ragged import RaggedArray, ranges
from ledgersift.llm.texts import splitmix64_mix, word_fingerprints

EMPTY_BIN = np.iinfo(np.uint64).max

# The high bits of a sketch value store its round number, so a later round never overwrites an earlier one.
ROUND_BITS = 16

# When few elements remain, several rounds are batched together. Extra rounds do not affect the result.
_PLACEMENT_BATCH_SIZE = 8192


def shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = word_fingerprints(texts)
    starts = ranges(
        words.offsets[:-1], np.maximum(words.lengths - width + 1, words.lengths > 0)
    )
    remaining_words = np.repeat(words.offsets[1:], starts.lengths) - starts.values
    hashes = np.zeros(len(starts.values), np.uint64)
    for offset in range(width):
        hashes = splitmix64_mix(
            hashes
            + words.values.take(starts.values + offset, mode="clip")
            * (offset < remaining_words)
        )

    shingles = starts.with_values(hashes)
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])


def compute_sketches(sets: RaggedArray, size: int, seed: int) -> np.ndarray:
    """Compute a ``size``-bin sketch per set. Two sketches match in a bin with probability equal to Jaccard similarity.

    Each round hashes every element to one bin, and each bin keeps its minimum. A set is finished once all its bins are
    filled, which takes one round for a long text. After the first ``size`` rounds, round ``size + i`` assigns all
    elements to bin ``i``, so even a single-element set fills every bin. The fraction of matching bins satisfies the
    same Chernoff bounds as with independent MinHash functions. The bins of an empty set remain ``EMPTY_BIN``.
    """
    bins = np.full((len(sets), size), EMPTY_BIN)
    elements = sets.values
    set_indices = sets.owners
    active_sets = np.flatnonzero(sets.lengths)
    seed_hash = splitmix64_mix(np.array([seed]).astype(np.uint64))
    remaining_rounds = np.arange(2 * size, dtype=np.uint64)[:, None]
    while len(active_sets):
        rounds, remaining_rounds = np.split(
            remaining_rounds, [max(_PLACEMENT_BATCH_SIZE // len(elements), 1)]
        )
        hashes = splitmix64_mix(elements ^ splitmix64_mix(seed_hash + rounds))
        bin_indices = np.where(
            rounds < size, (hashes & 0xFFFFFFFF) * size >> 32, rounds - size
        ).view(np.int64)
        values = (hashes >> ROUND_BITS) | (rounds << 64 - ROUND_BITS)
        np.minimum.at(
            bins.reshape(-1), (set_indices * size + bin_indices).ravel(), values.ravel()
        )
        has_empty_bin = bins[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sets.lengths[active_sets])
            elements = elements[is_active]
            set_indices = set_indices[is_active]
            active_sets = active_sets[has_empty_bin]
    return bins


def band_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal bands and hash each band, with its index, to a signed 64-bit bucket."""
    buckets = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        buckets = splitmix64_mix(buckets + coordinates)
    return buckets.view(np.int64)
