"""Pre-tokenization and caching. A pre-token is a substring that encodes to the same token ids in any context.

Here, a pre-token is a run of whitespace plus the following word. The supported tokenizers never emit a token that spans
the end of a word and the whitespace after it, so a text's tokens are the concatenation of its pre-tokens' tokens. Since
words repeat, nearly all of them can be served from a cache instead of encoded.
"""

import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import (
    GOLDEN_RATIO,
    flatten_binary_array,
    isin_bytes,
    join_binaries,
    mix64,
    counts_to_offsets,
    to_binary_array,
)
from cabstand.llm.words import WHITESPACE_BYTES

ID_TYPE = np.dtype("<i4")
ID_SIZE = ID_TYPE.itemsize
# Lookups are fastest, and use the least memory, on text slices that fit in the CPU cache.
LOOKUP_BYTES = 2**18
# A cache slot is 64 bytes: a key of three 64-bit words, the token count, and up to nine token ids.
CACHE_SLOTS = 2**21
_KEY_WORDS, _IDS_PER_SLOT = 3, 9
_SLOT_DTYPE = np.dtype(
    [
        ("key", np.uint64, _KEY_WORDS),
        ("count", np.int32),
        ("ids", ID_TYPE, _IDS_PER_SLOT),
    ]
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Maps a list of pre-tokens to their concatenated token ids and the token count of each pre-token.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Pretokens:
    """Pre-tokens for a batch of texts. Concatenating ``values[offsets[i]:offsets[i + 1]]`` reproduces text ``i``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, delimiters: bytes = WHITESPACE_BYTES) -> "Pretokens":
        """Split before each byte in ``delimiters`` that follows a character known not to be whitespace."""
        data, text_offsets = flatten_binary_array(texts)
        positions = np.flatnonzero(isin_bytes(data, delimiters))
        prev1, prev2, prev3 = (
            data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
        )
        # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
        after_word = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions[after_word]] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)
        )


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


def flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into the ``(ids, counts)`` format that an ``Encoder`` returns."""
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
        map(len, id_lists), np.int64
    )


def pack_keys(
    pretokens: pa.Array, key_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Pack each pre-token's bytes and length into ``key_words`` 64-bit words. Also return a mask of those that fit."""
    data, offsets = flatten_binary_array(pretokens)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), 8 * key_words)
    fits = sizes < 8 * key_words
    word_view = np.ndarray(
        len(data) + 8 * key_words,
        "<u8",
        np.append(data, np.zeros(8 * key_words + 8, np.uint8)),
        strides=1,
    )
    masks = _LOW_BYTE_MASKS[
        np.clip(
            np.arange(8 * key_words + 1) % (8 * key_words)
            - 8 * np.arange(key_words)[:, None],
            0,
            8,
        )
    ]
    keys = [word_view[8 * i :][starts] & masks[i][sizes] for i in range(key_words)]
    keys[-1] |= sizes.view(np.uint64) << 56
    return keys, fits


def hash_to_slots(keys: list[np.ndarray], slot_count: int) -> np.ndarray:
    combined = keys[0]
    for word in keys[1:]:
        combined = combined * GOLDEN_RATIO + word
    return ((mix64(combined) >> 32) * slot_count >> 32).view(np.int64)


class TokenIdCache:
    """Per-worker, fixed-size, direct-mapped cache from pre-tokens to token ids. New entries overwrite their slot.

    The key is the pre-token itself, so hash collisions cannot cause false hits. Entries too large for a slot are not
    cached and must be re-encoded.
    """

    def __init__(self, encode: Encoder, slots: int = CACHE_SLOTS):
        self._encode = encode
        self._table = np.zeros(slots, _SLOT_DTYPE)

    def ids_of(self, pretokens: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of each pre-token, in ``ids_to_bytes`` format."""
        keys, fits = pack_keys(pretokens, _KEY_WORDS)
        slots = hash_to_slots(keys, len(self._table))
        cached = self._table.take(slots)
        is_hit = np.logical_and.reduce(
            [cached["key"][:, i] == key for i, key in enumerate(keys)]
        )
        misses = np.flatnonzero(~is_hit)
        distinct = pretokens.take(misses).dictionary_encode()
        texts = [
            pretoken.decode(errors="replace")
            for pretoken in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, counts = self._encode(texts)
        offsets = counts_to_offsets(counts)
        dict_indices = distinct.indices.to_numpy()

        entries = np.zeros(len(misses), _SLOT_DTYPE)
        entries["key"], entries["count"] = (
            np.stack([key[misses] for key in keys], axis=1),
            counts[dict_indices],
        )
        entries["ids"] = np.append(ids, 0).take(
            offsets[dict_indices, None] + np.arange(_IDS_PER_SLOT), mode="clip"
        )
        is_cacheable = fits[misses] & (counts[dict_indices] <= _IDS_PER_SLOT)
        self._table[slots[misses[is_cacheable]]] = entries[is_cacheable]

        # View each fetched slot in place as two binary values: its ids, then the gap up to the next slot's ids.
        ids_start = (
            np.arange(len(cached)) * _SLOT_DTYPE.itemsize + _SLOT_DTYPE.fields["ids"][1]
        )
        boundaries = np.append(
            np.column_stack([ids_start, ids_start + ID_SIZE * cached["count"]]),
            cached.nbytes,
        )
        take_indices = 2 * np.arange(len(cached))
        take_indices[misses] = 2 * len(cached) + dict_indices
        return pa.concat_arrays(
            [
                to_binary_array(cached, boundaries),
                to_binary_array(ids, ID_SIZE * offsets),
            ]
        ).take(take_indices)

    def ids_per_text(self, pretokens: Pretokens) -> pa.LargeBinaryArray:
        """Return the token ids of each full text, in ``ids_to_bytes`` format."""
        return join_binaries(self.ids_of(pretokens.values), pretokens.offsets, b"")
