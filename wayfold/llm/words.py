"""Vectorized word splitting for a batch of texts."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayfold.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    combine_hashes,
    flatten_bytes,
    hash_values,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE_BYTES = string.whitespace.encode()
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(values)] = True
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


class Words:
    """The words of all texts as one flat sequence. Text ``i`` has the words in ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITESPACE_BYTES,
        ascii_lower: bool = False,
    ):
        data, self.byte_bounds = flatten_bytes(texts)
        self.data = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if ascii_lower else data
        )
        self.inside = ~bytes_isin(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.inside > continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self.inside > continues_word[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def values(self) -> pa.Array:
        """The bytes of each word."""
        return to_binary_array(self.data[self.inside], sizes_to_offsets(self.lengths))

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return pc.dictionary_encode(self.values)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_values(self.coded.dictionary)[self.coded.indices.to_numpy()]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that lies within a single text."""
        return np.flatnonzero(
            self.owners[size - 1 :] == self.owners[: max(len(self) - size + 1, 0)]
        )

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the window of ``size`` words starting at each word. Only the hashes at ``window_starts`` are valid."""
        hashes = np.pad(self.hashes, (0, size - 1))
        width = 1
        while step := min(width, size - width):
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            width = width + step
        return hashes
