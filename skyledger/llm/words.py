"""Vectorised word splitting for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    sliding_uint64,
    expand_ranges,
    splitmix64,
    sizes_to_offsets,
)
from skyledger.llm.batches import to_binary_array, byte_sizes

SPACE = ord(" ")


def make_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z and maps `separators` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: offsets and sizes in `data`, and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    def letters(self) -> np.ndarray:
        """Return the concatenated bytes of all words."""
        return np.frombuffer(self.data.tobytes().translate(None, b" "), np.uint8)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(self.letters(), self.sizes)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        sizes = (
            self.sizes if prefix_bytes is None else np.minimum(self.sizes, prefix_bytes)
        )
        blocks = sliding_uint64(self.data)
        hashes = splitmix64(_keep_low_bytes(blocks[self.starts], sizes)) + sizes.astype(
            np.uint64
        )
        long_indices = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_tail_blocks)
        offsets = 8 * expand_ranges(1, n_tail_blocks)
        tail_blocks = _keep_low_bytes(
            blocks[self.starts[word_indices] + offsets], sizes[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, splitmix64(tail_blocks ^ splitmix64(offsets)))
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts on spaces after applying a `make_translation_table` table. Nulls yield no words."""
    byte_strings = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *byte_strings, b""]).translate(translation_table), np.uint8
    )
    is_space = data == SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    word_counts = np.diff(
        np.searchsorted(starts, sizes_to_offsets(byte_sizes(texts) + 1))
    )
    return Words(data, starts, boundaries[1::2] - starts, word_counts)


def _keep_low_bytes(blocks: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    return blocks << (64 - 8 * np.minimum(byte_counts, 8)).astype(np.uint64)
