"""Substring deduplication using fixed-block anchors.

Each document is indexed by non-overlapping blocks of half the window size. Every occurrence of a window therefore
contains an indexed block, which matches the same words in any other occurrence of that window.

1. **Probe.** Hash-partition the blocks, and the block-sized rolling windows at every position, into buckets. A hit
   is a block that matches a rolling window other than itself. Only four bytes per word are shuffled.
2. **Extend.** Expand both sides of each match to all full windows that contain them. Compare these windows by bucket
   and 96-bit fingerprint against their first occurrence rather than pairwise, so the cost is linear in the number of
   documents that share a passage. This step eliminates false positives.
3. **Cut.** Merge overlapping duplicate windows into maximal spans and remove their words.

The texts are shuffled once, into shards of a few megabytes that all three steps read. Each shard deduplicates its
windows locally first, so even the most common passage is sent to its bucket only once or twice per shard.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cabstand.llm.arrays import (
    GOLDEN_RATIO,
    mark_run_starts,
    flatten_binary_array,
    flatten_list_array,
    isin_bytes,
    join_binaries,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    to_binary_array,
    to_list_array,
)
from cabstand.llm.documents import doc_id
from cabstand.llm.words import WHITESPACE_BYTES, Words
from cabstand.llm.workers import distribute_package
from cabstand.workspace import materialize

SHARD_BYTES = 4 * 2**20
SHARDS_PER_BUCKET = 2
_MAX_DOC_ID = 2**63 - 1
_REPORT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"
_EXTENSIONS_SCHEMA = """
    bucket long, shard long, high array<long>, low array<int>, doc_id array<long>, position array<int>,
    settled array<int>
"""


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    keep_layout: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace and compared without
    normalization. Every row is returned, with ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the
    maximal duplicate spans in zero-based word positions. With ``keep_layout``, the whitespace after each remaining
    word is preserved, and texts with no removals, including nulls, are unchanged. Otherwise, the remaining words are
    joined by single spaces.

    No words are removed from texts shorter than the window. Null ids sort last. Ties between rows with the same id are
    broken arbitrarily, so only one copy of a duplicate row keeps its words.
    """
    if window < 1:
        raise ValueError("the window must be at least one word")
    distribute_package(documents.sparkSession)
    shards, shard_count = _assign_shards(documents, shard_bytes)
    deduplicator = _ShardDeduplicator(
        window, ceil(shard_count / SHARDS_PER_BUCKET), keep_layout
    )

    def cogroup_with_shards(df: DataFrame):
        return (
            shards.toDF(*shards.columns).groupBy("shard").cogroup(df.groupBy("shard"))
        )

    probes = shards.groupBy("shard").applyInArrow(
        lambda shard: deduplicator.probes(shard),
        "bucket long, shard long, blocks array<int>, probes array<int>",
    )
    hits = probes.groupBy("bucket").applyInArrow(
        _find_block_matches, "bucket long, shard long, hits array<int>"
    )
    extensions = cogroup_with_shards(hits).applyInArrow(
        lambda shard, matches: deduplicator.extend(shard, matches), _EXTENSIONS_SCHEMA
    )
    duplicate_windows = extensions.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, "shard long, position array<int>"
    )
    result = cogroup_with_shards(duplicate_windows).applyInArrow(
        lambda shard, duplicates: deduplicator.cut(shard, duplicates),
        StructType([shards.schema["row"], *StructType.fromDDL(_REPORT_SCHEMA)]),
    )
    row = col("row")
    for name in result.columns[1:]:
        row = row.withField(name, col(name))
    return result.select(row.alias("row")).select("row.*")


def _assign_shards(documents: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Assign rows to shards by content hash, so a recomputed shard always contains the same rows."""
    df = documents.select(
        struct("*").withField("text", lit("")).alias("row"),
        coalesce(doc_id(), lit(_MAX_DOC_ID)).alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    shard_key = xxhash64("doc_id", "text")
    row_bytes = zeroifnull(octet_length("text")) + 64
    total_bytes, max_duplicate_bytes = (
        df.groupBy(shard_key)
        .agg(F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("once"))
        .agg(F.sum("bytes"), F.max(col("bytes") - col("once")))
        .first()
    )
    if (max_duplicate_bytes or 0) > shard_bytes:
        # Duplicates of a single row would exceed the shard size. Shard by a materialized unique id to spread them out.
        df = materialize(df.withColumn("serial", monotonically_increasing_id()))
        shard_key = xxhash64("serial")
    shard_count = ceil((total_bytes or 1) / shard_bytes)
    return (
        df.select(
            pmod(shard_key, lit(shard_count)).alias("shard"), "row", "doc_id", "text"
        ),
        shard_count,
    )


@dataclass(frozen=True)
class _ShardDeduplicator:
    """Per-shard probe, extend and cut steps. Positions are word indices in the shard after sorting by id and text."""

    window: int
    buckets: int
    keep_layout: bool

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, shard: pa.Table) -> pa.Table:
        shard, words = _read(shard)
        positions, keys = self._rolling_keys(words)
        is_block = words.before[positions] % self.block == 0
        blocks = _keep_two_per_key(keys[is_block])
        probes = _keep_two_per_key(keys[~is_block])
        buckets = np.flatnonzero(np.bincount(keys >> 32))
        list_columns = {
            "blocks": _group_values_by_key(
                buckets, blocks >> 32, blocks.astype(np.int32)
            )
        }
        list_columns["probes"] = _group_values_by_key(
            buckets, probes >> 32, probes.astype(np.int32)
        )
        return pa.table(
            {
                "bucket": buckets,
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                **list_columns,
            }
        )

    def extend(self, shard: pa.Table, matches: pa.Table) -> pa.Table:
        shard, words = _read(shard)
        positions, keys = self._rolling_keys(words)
        hashes, offsets = flatten_list_array(matches["hits"])
        hit_keys = matches["bucket"].to_numpy()[
            offsets_to_parent_indices(offsets)
        ] << 32 | hashes.view(np.uint32)
        hits = positions[
            pc.is_in(keys, pa.array(hit_keys)).to_numpy(zero_copy_only=False)
        ]
        is_candidate = _coverage_mask(
            len(words), np.maximum(hits - self.block + 1, 0), hits + 1
        )
        starts = np.flatnonzero(is_candidate & (words.remaining >= self.window))
        high, low = (
            _compute_fingerprints(words.hashes(seed), starts, self.window).view(
                np.int64
            )
            for seed in (1, 2)
        )
        is_first = _is_first_occurrence(high, low, starts)
        bucket_ids = (low >> 32) % self.buckets
        buckets = np.flatnonzero(np.bincount(bucket_ids))
        # A stable sort keeps each bucket's windows in document order, so their ids and positions compress well.
        first_indices = np.flatnonzero(is_first)[
            np.argsort(bucket_ids[is_first], kind="stable")
        ]
        doc_ids = shard["doc_id"].to_numpy()[words.text_numbers[starts]]
        columns = {
            "high": high,
            "low": low.astype(np.int32),
            "doc_id": doc_ids,
            "position": starts.astype(np.int32),
        }
        list_columns = {
            name: _group_values_by_key(
                buckets, bucket_ids[first_indices], values[first_indices]
            )
            for name, values in columns.items()
        }
        # Duplicates within the shard are already resolved. Spread them evenly over buckets, regardless of fingerprint.
        duplicate_offsets = np.linspace(
            0, len(starts) - len(first_indices), len(buckets) + 1
        ).astype(np.int64)
        list_columns["settled"] = to_list_array(
            starts[~is_first].astype(np.int32), duplicate_offsets
        )
        return pa.table(
            {
                "bucket": buckets,
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                **list_columns,
            }
        )

    def cut(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        shard, words = _read(shard)
        starts, _ = flatten_list_array(duplicates["position"])
        is_removed = _coverage_mask(len(words), starts, starts + self.window)
        span_starts = np.flatnonzero(
            is_removed & mark_run_starts(is_removed, words.text_numbers)
        )
        cumulative_removed = counts_to_offsets(is_removed)
        span_lengths = np.diff(cumulative_removed[np.append(span_starts, len(words))])
        spans = pa.StructArray.from_arrays(
            [words.before[span_starts], span_lengths], ["start", "length"]
        )
        text = (
            _remove_words_preserving_layout(shard["text"], is_removed)
            if self.keep_layout
            else words.only(~is_removed).joined()
        )
        return pa.table(
            {
                "row": shard["row"],
                "text": text.cast(pa.string(), safe=False),
                "n_words": words.counts,
                "n_removed": np.diff(cumulative_removed[words.offsets]),
                "removed_spans": to_list_array(
                    spans, np.searchsorted(span_starts, words.offsets)
                ),
            }
        )

    def _rolling_keys(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where a block fits and their keys: bucket in the high 32 bits, hash in the low 32."""
        positions = np.flatnonzero(words.remaining >= self.block)
        hashes = _compute_fingerprints(words.hashes(), positions, self.block)
        return positions, (
            (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF
        ).view(np.int64)


def _find_block_matches(bucket: pa.Table) -> pa.Table:
    """Return each shard's matching block and probe hashes. Blocks are also matched against other blocks."""
    hash_columns = [flatten_list_array(bucket[name]) for name in ("blocks", "probes")]
    (blocks, _), (probes, _) = hash_columns
    sorted_hashes = np.sort(np.concatenate([blocks, probes]))
    matched = pa.array(
        np.intersect1d(blocks, sorted_hashes[~mark_run_starts(sorted_hashes)])
    )
    hit_tables = []
    for hashes, offsets in hash_columns:
        is_hit = pc.is_in(hashes, matched).to_numpy(zero_copy_only=False)
        hits = to_list_array(hashes[is_hit], counts_to_offsets(is_hit)[offsets])
        hit_tables.append(
            bucket.select(["bucket", "shard"]).append_column("hits", hits)
        )
    return pa.concat_tables(hit_tables)


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return, per shard, the positions of windows that are not the first occurrence of their fingerprint."""
    high, low, doc_ids = (
        flatten_list_array(bucket[name])[0] for name in ("high", "low", "doc_id")
    )
    positions, offsets = flatten_list_array(bucket["position"])
    local_duplicates, local_offsets = flatten_list_array(bucket["settled"])
    shard_ids = bucket["shard"].to_numpy()
    is_duplicate = ~_is_first_occurrence(
        high, low, doc_ids, shard_ids[offsets_to_parent_indices(offsets)]
    )
    position_lists = [
        to_list_array(
            positions[is_duplicate], counts_to_offsets(is_duplicate)[offsets]
        ),
        to_list_array(local_duplicates, local_offsets),
    ]
    return pa.table(
        {"shard": np.tile(shard_ids, 2), "position": pa.concat_arrays(position_lists)}
    )


def _is_first_occurrence(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the first window for each fingerprint, ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    is_first = np.empty(len(order), bool)
    is_first[order] = mark_run_starts(high[order], low[order])
    return is_first


def _keep_two_per_key(keys: np.ndarray) -> np.ndarray:
    """Sort the keys and keep at most two copies of each, which is enough to detect a match."""
    keys = np.sort(keys)
    return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])


def _read(shard: pa.Table) -> tuple[pa.Table, Words]:
    sorted_shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_shard, Words.of(sorted_shard["text"])


def _compute_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a polynomial hash of the ``length`` words beginning at each position in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_RATIO
        hashes += word_hashes[offset:][starts]
    return mix64(hashes)


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any half-open range ``[start, end)``."""
    depth = np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )
    return depth[:size] > 0


def _group_values_by_key(
    distinct_keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        values, np.append(np.searchsorted(sorted_keys, distinct_keys), len(values))
    )


def _remove_words_preserving_layout(
    texts: pa.ChunkedArray, is_removed: np.ndarray
) -> pa.Array:
    """Remove each word flagged in ``is_removed``, along with its trailing whitespace."""
    data, offsets = flatten_binary_array(texts)
    in_word = ~isin_bytes(data, WHITESPACE_BYTES)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    boundaries = np.flatnonzero(
        is_text_start | np.append(in_word & mark_run_starts(in_word), True)
    )
    keep_mask = ~in_word[boundaries[:-1]]
    keep_mask[~keep_mask] = ~is_removed
    cleaned = join_binaries(
        to_binary_array(data, boundaries).filter(keep_mask),
        counts_to_offsets(keep_mask)[np.searchsorted(boundaries, offsets)],
        b"",
    )
    return pc.if_else(texts.is_null(), None, cleaned)
