"""Exact deduplication with a Bloom filter prefilter, using only built-in DataFrame functions.

The first pass counts the hits on each Bloom filter position and sets the bits that are hit at least twice, so every
duplicated text has all of its bits set. The second pass probes the filter for each row without a shuffle. Most rows
miss the filter, which proves they are unique, and skip further processing. Only the remaining candidates are shuffled
and compared by SHA-256, so a false positive adds a little work but never changes the result.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    desc,
    explode,
    getbit,
    least,
    lit,
    sha2,
    shiftright,
    substring,
)

from cabstand.llm.documents import (
    wrap_in_struct,
    doc_id,
    keep_first_per_group,
    text_or_empty,
)
from cabstand.workspace import materialize, materialize_with_metrics

# Size of the bitmaps built by ``bitmap_construct_agg``. All bit positions for a hash fall within a single block.
BLOCK_BITS = 32_768
POSITIONS_PER_HASH = 3


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter sizing. With 32 positions per row, the false positive rate is below 0.1%.

    The filter is broadcast, so after counting, its blocks are ORed together (folded) to fit within ``max_bytes``.
    Folding can add false positives but never false negatives.
    """

    positions_per_row: float = 32
    max_bytes: int = 128 * 2**20


def find_exact_duplicates(
    documents: DataFrame, config: BloomFilterConfig = BloomFilterConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Rows are grouped by identical text, treating null as empty. The largest id in each group is kept, with null ids
    ranked lowest. Duplicate rows are each reported and counted, and all copies of the kept row are marked ``kept``.
    """
    hashed_df, metrics = materialize_with_metrics(
        documents.select(doc_id(), _text_sha256()), count=count("*")
    )
    unique_df, candidates_df = RepeatFilter.of(
        hashed_df, metrics["count"], config
    ).split(hashed_df)
    # Materialize first so that both join inputs are plain scans and AQE can split a skewed group of duplicates.
    groups_df = materialize(
        candidates_df.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        candidates_df.join(groups_df, "text_sha256")
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, config: BloomFilterConfig = BloomFilterConfig()
) -> DataFrame:
    """Deduplicate by text, returning the row with the largest id in each group unchanged.

    Null and empty texts form one group, null ids rank lowest, and only one copy of a duplicated row is kept.
    """
    hashed_df = wrap_in_struct(documents, doc_id(), _text_sha256())
    unique_df, candidates_df = RepeatFilter.of(
        hashed_df, documents.count(), config
    ).split(hashed_df)
    return unique_df.unionByName(
        keep_first_per_group(candidates_df, ["text_sha256"], desc("doc_id"))
    ).select("row.*")


@dataclass(frozen=True)
class RepeatFilter:
    """Bloom filter of repeated ``text_sha256`` values: the non-empty blocks and an expression for each row's block."""

    bitmaps: DataFrame
    block: Column

    @classmethod
    def of(
        cls, hashed_df: DataFrame, row_count: int, config: BloomFilterConfig
    ) -> "RepeatFilter":
        num_blocks = max(1, ceil(row_count * config.positions_per_row / BLOCK_BITS))
        max_blocks = max(1, config.max_bytes * 8 // BLOCK_BITS)
        block = _hash_slice_to_long(0, 12) % num_blocks
        hits_df = hashed_df.select(
            block.alias("block"), explode(array(*_bit_positions())).alias("position")
        )
        repeated_df = hits_df.groupBy("block", "position").count().filter("count > 1")
        folded = repeated_df.groupBy((col("block") % max_blocks).alias("block"))
        return cls(
            materialize(folded.agg(bitmap_construct_agg("position").alias("bitmap"))),
            block % max_blocks,
        )

    def split(self, hashed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with definitely unique text and candidate duplicates."""
        joined_df = hashed_df.withColumn("block", self.block).join(
            broadcast(self.bitmaps), "block", "left"
        )
        is_hit = least(
            *(_get_bit(col("bitmap"), position) for position in _bit_positions())
        ).eqNullSafe(1)
        return joined_df.filter(~is_hit).drop("block", "bitmap"), joined_df.filter(
            is_hit
        ).drop("block", "bitmap")


def _text_sha256() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _hash_slice_to_long(start: int, length: int) -> Column:
    return conv(substring("text_sha256", start + 1, length), 16, 10).cast("long")


def _bit_positions() -> list[Column]:
    return [
        _hash_slice_to_long(12 + 4 * i, 4) % BLOCK_BITS
        for i in range(POSITIONS_PER_HASH)
    ]


def _get_bit(bitmap: Column, position: Column) -> Column:
    byte = substring(bitmap, (shiftright(position, 3) + 1).cast("int"), 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
