"""Exact token counts using a two-tier map-side lookup, without shuffling pre-tokens.

The first tier is a fixed-size broadcast hash table of token counts for frequent pre-tokens, which serves most lookups
with a few vectorized operations. Misses fall back to the second tier, a worker-local cache. Only pre-tokens that miss
both tiers are encoded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabstand.llm.arrays import counts_to_offsets
from cabstand.llm.documents import valid_utf8_text
from cabstand.llm.pretokens import ID_SIZE, LOOKUP_BYTES, pack_keys, hash_to_slots
from cabstand.llm.vocabularies import LibraryTokenizer, TokenizerFile
from cabstand.llm.workers import make_arrow_udf, slice_rows, distribute_package

TABLE_SLOTS = 2**18
SAMPLE_BYTES = 16 * 2**20
_MAX_KEY_BYTES = 15


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    output: str = "n_tokens",
    table_slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add an ``output`` column with the token count of each full text, exactly matching the tokenizer's library.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file or a SentencePiece model. No BOS, EOS or other special
    tokens are added. Null and empty texts have 0 tokens. Rows are counted independently, so results do not depend on
    document ids, duplicates or the contents of the lookup table.
    """
    spark = documents.sparkSession
    tokenizer_file = TokenizerFile.read(spark, tokenizer_path)
    broadcast_table = spark.sparkContext.broadcast(
        build_length_table(documents, tokenizer_file, table_slots)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        with tokenizer_file.opened(LibraryTokenizer) as tokenizer:
            pretokens = tokenizer.pretokens(texts)
            is_hit, lengths = broadcast_table.value.look_up(pretokens.values)
            lengths[~is_hit] = _token_counts(
                tokenizer, pretokens.values.filter(~is_hit)
            )
        return pa.array(np.diff(counts_to_offsets(lengths)[pretokens.offsets]))

    return documents.withColumn(
        output,
        make_arrow_udf(spark, count_batch, "long", LOOKUP_BYTES)(valid_utf8_text()),
    )


@dataclass(frozen=True)
class LengthTable:
    """Direct-mapped hash table with 17 bytes per slot. Keys hold the full pre-token, so there are no false hits."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, pretokens: pa.Array, lengths: np.ndarray, num_slots: int
    ) -> "LengthTable":
        """Build a table, keeping the first pre-token when several hash to the same slot."""
        table = cls(np.zeros((num_slots, 2), np.uint64), np.zeros(num_slots, np.uint8))
        keys, _ = pack_keys(pretokens, 2)
        slots, first_indices = np.unique(
            hash_to_slots(keys, num_slots), return_index=True
        )
        table.keys[slots], table.lengths[slots] = (
            np.stack(keys, axis=1)[first_indices],
            lengths[first_indices],
        )
        return table

    def look_up(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a hit mask and token counts for the pre-tokens. Counts are valid only for hits."""
        (head, tail), fits_key = pack_keys(pretokens, 2)
        slots = hash_to_slots([head, tail], len(self.lengths))
        slot_keys = self.keys.take(slots, axis=0)
        return fits_key & (slot_keys[:, 0] == head) & (
            slot_keys[:, 1] == tail
        ), self.lengths[slots].astype(np.int64)


def build_length_table(
    documents: DataFrame, tokenizer_file: TokenizerFile, num_slots: int = TABLE_SLOTS
) -> LengthTable:
    """Build a lookup table of the most frequent short pre-tokens in a corpus-wide sample of about ``SAMPLE_BYTES``."""
    distribute_package(documents.sparkSession)

    def find_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with tokenizer_file.opened(LibraryTokenizer) as tokenizer:
            chunks = [
                tokenizer.pretokens(batch[0][rows]).values
                for batch in batches
                for rows in slice_rows(batch[0])
            ]
            freqs = pa.chunked_array(chunks, pa.large_binary()).value_counts()
            freqs = freqs.filter(
                pc.less_equal(pc.binary_length(freqs.field("values")), _MAX_KEY_BYTES)
            )
            top = freqs.field("values").take(
                pc.array_sort_indices(freqs.field("counts"), order="descending")[
                    :num_slots
                ]
            )
            yield pa.record_batch(
                {
                    "pretoken": top.cast(pa.binary()),
                    "length": _token_counts(tokenizer, top),
                }
            )

    texts = documents.select(valid_utf8_text())
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 1
    sampled_texts = texts.sample(
        min(1.0, SAMPLE_BYTES / total_bytes), seed=0
    ).repartition(1)
    top = (
        sampled_texts.mapInArrow(find_top_pretokens, "pretoken binary, length long")
        .filter("length < 256")
        .toArrow()
    )
    return LengthTable.of(top["pretoken"], top["length"].to_numpy(), num_slots)


def _token_counts(tokenizer: LibraryTokenizer, pretokens: pa.Array) -> np.ndarray:
    return pc.binary_length(tokenizer.cache.ids_of(pretokens)).to_numpy() // ID_SIZE
