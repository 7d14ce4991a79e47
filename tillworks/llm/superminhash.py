"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts within a task."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.words import lengths_to_offsets, spans, split_words, segmented_sum

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_RANK_SHIFT = 48


class HashSets(NamedTuple):
    """A batch of 64-bit hash sets. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def as_lists(self) -> pa.Array:
        """Return the sets as an Arrow array that Spark reads as ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.hashes.view(np.int64)
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> HashSets:
    """Return the distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
    starts = words.offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    padded = np.zeros(
        len(words.codes) + (len(texts) + 1) * (shingle_size - 1), np.uint64
    )
    padded[spans(starts, words.counts)] = word_hashes[words.codes]
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        window_hashes = (window_hashes ^ window_hashes >> 32) * _GOLDEN_GAMMA + padded[
            i : i + len(window_hashes)
        ]

    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    hashes = window_hashes[spans(starts, shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return HashSets(
        hashes[is_first_occurrence],
        lengths_to_offsets(segmented_sum(is_first_occurrence, offsets)),
    )


def compute_signatures(hash_sets: HashSets, num_slots: int) -> np.ndarray:
    """Return a SuperMinHash signature of ``num_slots`` values for each set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element has its own permutation of the slots and generates the candidate value ``j`` plus a random
    fraction for its ``j``-th slot; each slot keeps the minimum. Since an element has a low rank in only a few
    slots, the slots are spread evenly over the elements, which cuts the variance of plain MinHash by up to half.
    A set stops early once all its slots are filled, since later candidates are larger. A large set needs only
    one iteration.

    The permutations are affine maps modulo ``num_slots``, which must be prime. For any pair of slots they behave
    exactly like uniform permutations, so the mean and variance are the same, and they need no per-element state.
    """
    if num_slots < 2 or any(
        num_slots % divisor == 0 for divisor in range(2, num_slots)
    ):
        raise ValueError("the signature size must be a prime")
    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(hash_sets.sizes), num_slots), unset, np.uint64)
    active_sets = np.flatnonzero(hash_sets.sizes)
    set_sizes = hash_sets.sizes[active_sets]
    fraction = _splitmix64(hash_sets.hashes)
    permutation_seed = _splitmix64(fraction)
    slot = ((permutation_seed >> 32) * num_slots >> 32).astype(np.int32)
    stride = ((permutation_seed & 0xFFFFFFFF) * (num_slots - 1) >> 32).astype(
        np.int32
    ) + 1
    row_start = np.repeat(active_sets * num_slots, set_sizes)
    for rank in range(num_slots):
        fraction *= _GOLDEN_GAMMA
        np.minimum.at(
            signatures.ravel(),
            row_start + slot,
            fraction >> 64 - _RANK_SHIFT | np.uint64(rank << _RANK_SHIFT),
        )
        has_unset_slots = signatures[active_sets].max(axis=1) == unset
        if not has_unset_slots.any():
            break
        if not has_unset_slots.all():
            mask = np.repeat(has_unset_slots, set_sizes)
            fraction = fraction[mask]
            slot = slot[mask]
            stride = stride[mask]
            row_start = row_start[mask]
            active_sets = active_sets[has_unset_slots]
            set_sizes = set_sizes[has_unset_slots]
        slot = (slot + stride) % num_slots
    return signatures


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH key per band of ``band_size`` slots. Signatures that match in a whole band share its key."""
    bands = signatures.shape[1] // band_size
    # Permute the slots so that the bands don't align with the elements' strides.
    slots = np.argsort(_splitmix64(np.arange(signatures.shape[1], dtype=np.uint64)))[
        : bands * band_size
    ].reshape(band_size, bands)
    keys = _splitmix64(np.arange(bands, dtype=np.uint64))
    for slot_indices in slots:
        keys = _splitmix64(keys + signatures[:, slot_indices])
    return keys.view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator to each value."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
