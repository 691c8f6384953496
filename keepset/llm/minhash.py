"""Shingling, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap for each MinHash sample. Samples shared by two documents
cancel in the XOR of their sketches, so the Hamming distance measures how much they differ. For
similar documents, 1,024 bits are nearly as accurate as the full signature, at an eighth the size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from keepset.llm.words import (
    Words,
    combine_hashes,
    expand_ranges,
    counts_to_offsets,
    mark_run_starts,
    rolling_hashes,
)

# A pair still passes the sketch filter if its similarity is underestimated by this many std errors.
_TOLERANCE_STD_ERRORS = 6


@dataclass(frozen=True)
class MinHash:
    """Matches word shingle sets whose Jaccard similarity is at least ``threshold``.

    A pair exactly at the threshold shares no band with probability at most ``miss_rate``; false
    negatives are far rarer for more similar pairs. There are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 256
    sketch_bits: int = 1024
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "need 0 < threshold <= 1, a word per shingle and whole 64-bit words"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per band that satisfies ``miss_rate``, to minimize false candidates."""

        def miss_probability(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.samples // rows)

        valid_rows = (
            rows
            for rows in range(1, self.samples + 1)
            if miss_probability(rows) <= self.miss_rate
        )
        return max(valid_rows, default=1)

    @property
    def max_distance(self) -> int:
        """The maximum sketch Hamming distance at which a pair may still reach the threshold."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.samples)
        lower_bound = self.threshold - _TOLERANCE_STD_ERRORS * std_error
        out_of_range = (
            bits
            for bits in range(self.sketch_bits // 2)
            if self.estimate(bits) < lower_bound
        )
        return next(out_of_range, self.sketch_bits)

    def estimate(self, distance: int) -> float:
        """Estimate the Jaccard similarity of two sets from their sketches' Hamming distance."""
        if 2 * distance >= self.sketch_bits:
            return 0.0
        differing_samples = (
            -self.sketch_bits / 4 * math.log(1 - 2 * distance / self.sketch_bits)
        )
        return max(0.0, 1 - differing_samples / self.samples)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array plus offsets.

        A text with fewer words than a shingle has one shingle, and a text without words has none.
        """
        words = Words.of(texts, lower=True)
        padding = self.shingle_words - 1
        starts = words.firsts[:-1] + padding * np.arange(len(texts))
        padded_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded_hashes[expand_ranges(starts, words.counts)] = words.hashes()
        sizes = np.maximum(words.counts - padding, words.counts > 0)
        shingles = rolling_hashes(padded_hashes, self.shingle_words)[
            expand_ranges(starts, sizes)
        ]
        offsets = counts_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_mask = mark_run_starts(shingles)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature from its minima under ``samples`` permutations."""
        values = (shingles >> 32).astype(np.uint32) | 1
        multipliers = (
            combine_hashes(np.arange(self.samples, dtype=np.uint64), 1).astype(
                np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        permuted = values.copy()
        for sample, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, sample] = np.minimum.reduceat(
                permuted, offsets[non_empty]
            )
        return combine_hashes(min_hashes, np.arange(self.samples, dtype=np.uint64))

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        rows = self.band_rows
        truncated = signatures[:, : self.samples // rows * rows]
        return combine_hashes(*(truncated[:, row::rows] for row in range(rows)))

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        count, bits = len(signatures), self.sketch_bits
        bit_indices = (signatures % bits).astype(np.int64) + bits * np.arange(count)[
            :, None
        ]
        parity = np.bincount(bit_indices.ravel(), minlength=count * bits) & 1
        return (
            np.packbits(parity.astype(bool)).view(np.uint64).reshape(count, bits // 64)
        )

    def merge_similar(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Cluster texts by exact similarity or equal label, assigning each cluster its minimum label.

        Every text must contain a word. Comparison stops once the remaining texts share a label.
        """
        shingles, offsets = self.shingle_sets(texts)
        codes = np.unique(shingles, return_inverse=True)[1]
        sizes = np.diff(offsets)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        labels = labels.copy()
        in_current_set = np.zeros(len(codes), np.int32)
        for i, next_i in enumerate(range(1, len(labels))):
            if (labels[next_i:] == labels[i]).all():
                break
            in_current_set[codes[offsets[i] : offsets[next_i]]] = 1
            matches = in_current_set[codes[offsets[next_i] :]]
            in_current_set[codes[offsets[i] : offsets[next_i]]] = 0
            intersection = np.add.reduceat(
                matches, offsets[next_i:-1] - offsets[next_i], dtype=np.int64
            )
            union = sizes[i] + sizes[next_i:] - intersection
            similar_labels = labels[next_i:][
                threshold.denominator * intersection >= threshold.numerator * union
            ]
            if len(similar_labels):
                merge_mask = np.isin(labels, [labels[i], *similar_labels])
                labels[merge_mask] = labels[merge_mask].min()
        return labels
