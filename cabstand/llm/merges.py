"""Byte-pair encoding (BPE) merges, vectorized across words using a contiguous array of ranks."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from cabstand.llm.arrays import counts_to_offsets

NO_PART = -1
NO_MERGE = np.iinfo(np.uint32).max
# Words are bucketed by length and padded to these widths to be scanned together. Scanning is quadratic in word length,
# so words too long for any bucket fall back to a heap-based merge.
ROW_WIDTHS = (16, 48, 256)


class MergeTable:
    """A vocabulary's merge rules in rank order, each mapping a pair of token ids to the merged token id."""

    def __init__(self, pairs: list[tuple[str, str]], ids: dict[str, int]):
        # Deduplicate the pairs, ranking each by its last occurrence.
        pairs = list(dict.fromkeys(reversed(pairs)))[::-1]
        self._keys = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in pairs], dtype=np.int64
        )
        self._results = np.array([ids[left + right] for left, right in pairs], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``symbols[offsets[i]:offsets[i + 1]]`` and return the flattened tokens and new offsets."""
        parts = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        buckets = np.searchsorted(ROW_WIDTHS, lengths, side="right")
        for bucket, width in enumerate(ROW_WIDTHS):
            if (in_bucket := buckets == bucket).any():
                selector = np.repeat(in_bucket, lengths)
                is_filled = np.arange(width) < lengths[in_bucket, None]
                words = np.full(is_filled.shape, NO_PART, np.int64)
                words[is_filled] = parts[selector]
                parts[selector] = self.by_scanning(words)[is_filled]
        for word_index in np.flatnonzero(buckets == len(ROW_WIDTHS)):
            selector = slice(offsets[word_index], offsets[word_index + 1])
            parts[selector] = self.by_heap(parts[selector].tolist())
        is_token = parts != NO_PART
        return parts[is_token], counts_to_offsets(is_token)[offsets]

    def by_scanning(self, words: np.ndarray) -> np.ndarray:
        """Repeatedly merge the lowest-ranked adjacent pair in each row, leftmost first. Rows must end in ``NO_PART``.

        Each part stays at its start position. ``next_pos`` and ``prev_pos`` form a doubly linked list of the parts, and
        ``ranks`` holds the rank of merging each part with the next. Each iteration finds the minimum rank, unlinks the
        right-hand part and recomputes the two affected ranks.
        """
        parts, width = words.flatten(), words.shape[1]
        next_pos, prev_pos = (
            np.roll(np.arange(len(parts)), shift) for shift in (-1, 1)
        )
        ranks = self._ranks(parts, parts[next_pos])
        active_rows = np.arange(len(words))
        while len(active_rows):
            pos = active_rows * width + ranks.reshape(words.shape)[active_rows].argmin(
                axis=1
            )
            can_merge = ranks[pos] != NO_MERGE
            active_rows = active_rows[can_merge]
            pos = pos[can_merge]
            right_pos = next_pos[pos]
            parts[pos], parts[right_pos], ranks[right_pos] = (
                self._results[ranks[pos]],
                NO_PART,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            stale_pos = np.concatenate([prev_pos[pos], pos])
            ranks[stale_pos] = self._ranks(parts[stale_pos], parts[next_pos[stale_pos]])
        return parts.reshape(words.shape)

    def by_heap(self, word: list[int]) -> list[int]:
        """Merge a single word in O(n log n) using a min-heap. The result matches ``by_scanning``."""
        parts = [*word, NO_PART]
        next_pos = [*range(1, len(parts)), 0]
        prev_pos = list(range(-1, len(word)))

        def get_rank(pos: int) -> int | None:
            return self._rank_of_key.get(parts[pos] << 32 | parts[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            queued_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == queued_rank:
                right_pos = next_pos[pos]
                parts[pos], parts[right_pos] = int(self._results[queued_rank]), NO_PART
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for stale_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(stale_pos)) is not None:
                        heapq.heappush(heap, (rank, stale_pos))
        return parts[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair.

        Missing keys return -1, which wraps to ``NO_MERGE``. Pairs with ``NO_PART`` have negative keys and never match.
        """
        return self._keys.get_indexer(left << 32 | right).astype(np.uint32)

    @cached_property
    def _rank_of_key(self) -> dict[int, int]:
        return {key: rank for rank, key in enumerate(self._keys.tolist())}
