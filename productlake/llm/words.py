"""Vectorized 64-bit token hashing for batches of texts, without creating a Python object per token."""

import unicodedata
from collections.abc import Sequence

import numpy as np

# SplitMix64 constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
FINAL_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values in place."""
    for shift, multiplier in MIX_STEPS:
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> FINAL_SHIFT
    return values


class TokenizedTexts:
    """The lowercased tokens of a batch of texts, in order. A token is a run of letters, marks and numbers.

    ``rows`` maps each token to the index of its text. Tokens use a polynomial hash computed from prefix sums.
    """

    def __init__(self, texts: Sequence[str]):
        lowercased = [text.lower() for text in texts]
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        is_word_char = np.bincount(code_points) > 0
        is_word_char[is_word_char] = [
            unicodedata.category(chr(cp))[0] in "LMN"
            for cp in np.flatnonzero(is_word_char)
        ]
        boundaries = np.flatnonzero(np.diff(is_word_char[code_points]))
        self._before = boundaries[0::2]
        self._sums = np.cumsum(
            code_points.view(np.uint64) * _powers(GOLDEN_GAMMA, len(code_points))
        )
        self._scales = _powers(pow(GOLDEN_GAMMA, -1, 2**64), len(code_points))[
            self._before
        ]
        self.lengths = boundaries[1::2] - self._before
        text_ends = np.cumsum([len(text) + 1 for text in lowercased])
        self.counts = np.diff(np.searchsorted(self._before, text_ends), prepend=0)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = mix64(self._polynomials(slice(None), self.lengths))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and hashes of the tokens' ``length``-character prefixes, skipping shorter tokens."""
        token_indices = np.flatnonzero(self.lengths >= length)
        return self.rows[token_indices], mix64(
            ~self._polynomials(token_indices, length)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and hashes of all ``width``-token shingles. A shorter text with any tokens yields one."""
        positions = np.arange(len(self.rows))
        padded_positions = positions + self.rows * width
        padded = np.zeros(len(positions) + (len(self.counts) + 1) * width, np.uint64)
        padded[padded_positions] = self.hashes
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            window_hashes *= np.uint64(GOLDEN_GAMMA)
            window_hashes += padded[offset : offset - width]
        last_starts = np.cumsum(self.counts) - np.minimum(self.counts, width)
        is_shingle_start = positions <= last_starts[self.rows]
        return self.rows[is_shingle_start], mix64(
            window_hashes[padded_positions[is_shingle_start]]
        )

    def _polynomials(
        self, token_indices: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        offsets = self._before[token_indices]
        return (self._sums[offsets + lengths] - self._sums[offsets]) * self._scales[
            token_indices
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
