"""Vectorized weighted shingling and DartMinHash signatures for batches of texts.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element's hash
seeds a Poisson process that generates points ("darts") in a weight-by-rank plane. A dart hits a
weighted set if it falls below the element's weight. Each dart maps to one signature coordinate,
which stores the minimum rank. Two sets match on a coordinate with probability equal to their
weighted Jaccard similarity, and k coordinates need about k log k darts rather than k per element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from havenmart.llm.words import (
    CASE_FOLD_TABLE,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    expand_counts,
    gram_hashes,
    mix64,
    run_starts,
)

# Weighting schemes that map a shingle's frequency in a text to its weight.
WEIGHTINGS = {
    "binary": lambda counts: np.ones(len(counts)),
    "log": lambda counts: 1 + np.log(counts),
    "count": lambda counts: counts.astype(np.float64),
}

# CDF of the Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles for a batch of texts; text i occupies ``bounds[i]:bounds[i + 1]``."""

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int, weighting: str) -> ShingleBags:
        """Shingle texts. A text shorter than a shingle yields one, or none if it has no words."""
        words = TokenizedTexts.of(texts, CASE_FOLD_TABLE)
        word_counts = words.counts()
        padding = shingle_size - 1
        padded = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded[np.arange(len(words.starts)) + padding * words.owners()] = words.hashes()
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        text_indices, positions = expand_counts(shingle_counts)
        text_offsets = words.bounds[:-1] + padding * np.arange(len(texts))
        shingles = gram_hashes(padded, shingle_size)[
            text_offsets[text_indices] + positions
        ]
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts)):
            text_shingles.sort()
        run_offsets = run_starts(shingles, text_indices)
        weights = WEIGHTINGS[weighting](np.diff(run_offsets, append=len(shingles)))
        bounds = np.searchsorted(text_indices[run_offsets], np.arange(len(texts) + 1))
        return cls(shingles[run_offsets], weights, text_indices[run_offsets], bounds)

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.owners, self.weights, len(self.bounds) - 1).astype(
            np.float64
        )


def minhash_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Return ``num_hashes`` dart ranks per text; a rank is precise enough to identify its dart.

    Darts are generated in rank regions that double in height until every coordinate of a text's
    signature is filled. Each region is split along the weight axis into unit-area cells, each with
    its own seed.
    """
    sentinel = np.iinfo(np.uint64).max
    min_ranks = np.full((len(bags.bounds) - 1, num_hashes), sentinel)
    dart_counts = np.searchsorted(_POISSON_CDF, (np.arange(1 << 14) + 0.5) / (1 << 14))
    elements = bags.elements
    weights = bags.weights
    text_indices = bags.owners
    for region in count():
        if not len(elements):
            return min_ranks
        widths = weights * 2.0**region
        element_idx, cell = expand_counts(np.ceil(widths).astype(np.int64))
        seeds = mix64(
            elements[element_idx]
            + (cell * 64 + region + 1).view(np.uint64) * GOLDEN_RATIO_64
        )
        seed_idx, dart_idx = expand_counts(dart_counts[(seeds >> 50).view(np.int64)])
        ranks = mix64(
            seeds[seed_idx] + (dart_idx + 1).view(np.uint64) * GOLDEN_RATIO_64
        )
        random_bits = mix64(ranks)
        is_hit = (random_bits >> 32).view(np.int64) < (
            (widths[element_idx] - cell) * 2.0**32
        )[seed_idx]
        coordinates = ((random_bits & 0xFFFFFFFF) * num_hashes >> 32).view(np.int64)
        flat_idx = (text_indices[element_idx] * num_hashes)[seed_idx] + coordinates
        np.minimum.at(
            min_ranks.ravel(), flat_idx[is_hit], ranks[is_hit] >> 6 | region << 58
        )
        pending = (min_ranks == sentinel).any(1)[text_indices]
        elements = elements[pending]
        weights = weights[pending]
        text_indices = text_indices[pending]


def band_hashes(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` coordinates, as a flat array ordered by text."""
    return gram_hashes(signatures.ravel(), rows_per_band)[::rows_per_band].view(
        np.int64
    )
