"""Vectorised tokenization, word hashing and winnowing.

These run inside tasks, directly on Arrow buffers, without creating a Python object per word.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the text; this size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19

_SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

# Byte translation tables that map every word delimiter to a space.
# Splits on ASCII whitespace and leaves words unchanged.
VERBATIM_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
# Keeps runs of ASCII alphanumerics and non-ASCII bytes, and lowercases A-Z.
CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened: text i has words ``bounds[i]:bounds[i + 1]``.

    ``origins`` (per text) and ``starts`` and ``ends`` (per word) are byte offsets into ``data``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Tokenize texts into words, treating null texts as empty."""
        prefixed = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        offsets = np.frombuffer(prefixed.buffers()[1], np.int32, len(prefixed) + 1)
        # Pad so that an 8-byte read at any offset within a word stays in bounds.
        data = (
            prefixed.buffers()[2][: offsets[-1]]
            .to_pybytes()
            .translate(translation_table)
            + b" " * 8
        )
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        return cls(data, offsets + 1, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        remaining_words = np.repeat(self.bounds[1:], self.counts()) - np.arange(
            len(self.starts)
        )
        return np.flatnonzero(remaining_words >= width)

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the words in each index range ``[start, stop)``, joined by single spaces."""
        ranges = zip(
            self.starts[starts].tolist(), self.ends[stops - 1].tolist(), stops > starts
        )
        joined = [
            b" ".join(self.data[start:end].split()) if non_empty else b""
            for start, end, non_empty in ranges
        ]
        return pa.array(joined, pa.binary()).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._eight_bytes(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offsets = 8 * (block_idx + 1)
        tail_blocks = self._eight_bytes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_blocks - offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def _eight_bytes(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read a uint64 at each offset, discarding any bytes beyond the corresponding length."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[offsets] << (64 - 8 * np.minimum(lengths, 8)).view(
            np.uint64
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``j < counts[i]``, in order, as two arrays."""
    outer = np.repeat(np.arange(len(counts)), counts)
    return (
        outer,
        np.arange(len(outer)) - (np.cumsum(counts, dtype=np.int64) - counts)[outer],
    )


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return a combined hash for each window of ``k`` consecutive hashes."""
    ngrams = np.zeros(max(len(hashes) - k + 1, 0), np.uint64)
    for offset in range(k):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a polynomial hash of each range ``hashes[start:stop]``, using prefix sums."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), GOLDEN_RATIO_64).cumprod(), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * np.full(len(prefix_sums), inverse).cumprod()[starts]
    )


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the rightmost on ties.

    Only the upper 32 bits are compared, so that the lower 32 bits can encode the index.
    """
    keys = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (~keys & _LOW_32_MASK).view(np.int64)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from its previous value."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes``. Empty texts add to the size too."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(256)
    boundaries = [
        *run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` one slice at a time, so its memory use does not grow with the batch size."""
    return pa.concat_arrays(
        [func(texts[text_slice]) for text_slice in slice_by_bytes(texts)]
        or [func(texts)]
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of their ``text`` column."""
    for batch in batches:
        for text_slice in slice_by_bytes(batch["text"]):
            yield batch[text_slice]
