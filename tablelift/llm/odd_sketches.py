"""Shingle sets, MinHash samples, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per sample. Samples shared by two
documents cancel in the XOR of their sketches, so its population count estimates how many samples
differ. The estimate is more accurate for more similar documents.

Applying the same construction to a full shingle set gives a bound instead of an estimate: the
Hamming distance between two parity bitmaps never exceeds the size of the sets' symmetric
difference. This prunes, with no false negatives, the many pairs just below the threshold that
arise when short documents share boilerplate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tablelift.llm.arrays import (
    bounded_slices,
    matrix_to_list_array,
    lengths_to_offsets,
    row_indices,
    pack_rows,
    concat_ranges,
    to_struct_array,
    run_starts,
)
from tablelift.llm.words import DistinctWords

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch binary, parity binary"
)

_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class SketchConfig:
    """Parameters for sketching and comparing shingle sets.

    With the defaults, a pair exactly at the threshold has a 1 in 50,000 chance of sharing no band,
    and an even lower chance of exceeding `max_distance`. At a similarity of 0.8, the chance of
    sharing no band is 1 in 7 million.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    samples: int = 256
    bands: int = 40
    band_samples: int = 5
    sketch_bits: int = 1024
    parity_bits: int = 2048
    deviations: float = 4.5

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples:
            raise ValueError("the bands must fit in the samples")
        if self.sketch_bits % 64 or self.parity_bits % 64:
            raise ValueError("bitmaps must be whole 64-bit words")

    @property
    def max_distance(self) -> int:
        """Upper confidence bound on the sketch Hamming distance of a pair at the threshold."""
        n_flips = 2 * self.samples * (1 - self.threshold)
        decay = math.exp(-2 * n_flips / self.sketch_bits)
        expected_distance = self.sketch_bits / 2 * (1 - decay)
        sampling_variance = 2 * n_flips * self.threshold * decay**2
        collision_variance = 2 * n_flips**2 / self.sketch_bits * decay
        return math.ceil(
            expected_distance
            + self.deviations * math.sqrt(sampling_variance + collision_variance)
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * distance / self.sketch_bits, 1 / self.sketch_bits
        )
        return np.maximum(
            0, 1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)
        )

    def max_difference(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference for matching sets with these combined sizes."""
        return total_sizes * ((1 - self.threshold) / (1 + self.threshold) + 1e-12)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with fewer than `shingle_words` words yields one shingle containing all of them.
        A text with no words yields an empty set.
        """
        words = DistinctWords.of(texts)
        width = self.shingle_words
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad after each text so that short texts still fill one shingle.
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        padded_hashes = np.zeros(len(words.index) + width * (len(texts) + 1), np.uint64)
        padded_hashes[concat_ranges(starts, words.lengths)] = word_hashes[words.index]
        shingle_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
        for offset, multiplier in enumerate(_odd_constants(width)):
            shingle_hashes += padded_hashes[offset : offset - width] * multiplier
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        spans = zip(starts.tolist(), (starts + counts).tolist())
        sorted_shingles = (np.sort(shingle_hashes[start:stop]) for start, stop in spans)
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's set size, 128-bit digest, band keys, sketch and parity bitmap."""
        sets = self.shingle_sets(texts)
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        samples = _splitmix64_finalize(
            self._minima(sets, sizes) ^ _odd_constants(self.samples)
        )
        band_samples = samples[:, : self.bands * self.band_samples]
        shingles = np.concatenate(sets)
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            bands=matrix_to_list_array(
                band_samples.reshape(len(sets), self.bands, -1).sum(2).view(np.int64)
            ),
            sketch=_build_parity_bitmaps(
                samples.ravel(), np.full(len(sets), self.samples), self.sketch_bits
            ),
            parity=_build_parity_bitmaps(shingles, sizes, self.parity_bits),
        )

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold. Empty sets never match."""
        if not len(left) or not len(right):
            return False
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return n_shared / (len(left) + len(right) - n_shared) >= self.threshold

    def _minima(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash value for every permutation."""
        minhashes = np.zeros((len(sets), self.samples), np.uint64)
        non_empty_rows = np.flatnonzero(sizes)
        multipliers = _odd_constants(self.samples).astype(np.uint32)
        for batch in bounded_slices(sizes[non_empty_rows], _CACHED_SHINGLES):
            rows = non_empty_rows[batch]
            values = (np.concatenate([sets[row] for row in rows]) >> 32).astype(
                np.uint32
            )
            starts = lengths_to_offsets(sizes[rows])[:-1]
            min_values = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
            minhashes[rows] = np.stack(min_values, axis=1)
        return minhashes


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Hamming distances between sketches stored as rows of 64-bit words."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)


def _build_parity_bitmaps(
    hashes: np.ndarray, lengths: np.ndarray, n_bits: int
) -> pa.Array:
    """Build one bitmap per row of hashes, flipping one bit for each hash."""
    bit_positions = (hashes >> 32).astype(np.uint32) % np.uint32(n_bits)
    words = np.zeros(len(lengths) * n_bits // 64, np.uint64)
    bit_masks = np.uint64(1) << (bit_positions & 63)
    np.bitwise_xor.at(
        words, row_indices(lengths) * (n_bits // 64) + (bit_positions >> 6), bit_masks
    )
    return pack_rows(words.reshape(len(lengths), -1))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _odd_constants(count: int) -> np.ndarray:
    return (
        _splitmix64_finalize(
            np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        | 1
    )
