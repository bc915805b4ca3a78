"""Vectorized word splitting for batches of texts, backed by flat arrays."""

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cabstand.llm.arrays import (
    flatten_binary_array,
    isin_bytes,
    join_binaries,
    counts_to_offsets,
    offsets_to_parent_indices,
    to_binary_array,
)

WHITESPACE_BYTES = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``. A position is an index into ``values``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE_BYTES
    ) -> "Words":
        """Split texts on runs of the ASCII characters in ``separators``. Null texts have no words."""
        data, text_offsets = flatten_binary_array(texts, suffix=separators[:1])
        bounds = np.flatnonzero(np.diff(isin_bytes(data, separators), prepend=True))
        segments = to_binary_array(data, np.append(bounds, len(data)))
        return cls(
            segments.take(np.arange(0, len(bounds), 2)),
            np.searchsorted(bounds[::2], text_offsets),
        )

    def __len__(self) -> int:
        return len(self.values)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def before(self) -> np.ndarray:
        """The zero-based index of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """The dictionary encoding of the words: distinct words as bytes, and the dictionary index of each position."""
        encoded = self.values.dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the word at each position."""
        vocab, indices = self.vocabulary
        return np.fromiter(
            map(xxh3_64_intdigest, vocab, repeat(seed)), np.uint64, len(vocab)
        )[indices]

    def only(self, mask: np.ndarray) -> "Words":
        """Filter words by a boolean ``mask``, preserving text boundaries."""
        return Words(self.values.filter(mask), counts_to_offsets(mask)[self.offsets])

    def joined(self) -> pa.LargeBinaryArray:
        """Join each text's words with single spaces."""
        return join_binaries(self.values, self.offsets, b" ")
