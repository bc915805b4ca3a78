"""Pack tokenized documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of sequences open and assigns each document to the best fit. If none fits and the
limit is reached, the fullest sequence is emitted, after being filled with the document's leading tokens if it would
otherwise need too much padding. Only the sequences still open at the end are shuffled: they are hash-partitioned into
evenly sized groups and repacked, which leaves one underfilled sequence for every few hundred leftovers.
"""

from bisect import bisect_left, insort_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.llm.documents import doc_id, valid_utf8_text
from cabstand.llm.pretokens import ID_SIZE, LOOKUP_BYTES, ids_to_bytes
from cabstand.llm.vocabularies import LibraryTokenizer, TokenizerFile
from cabstand.llm.workers import slice_rows, distribute_package
from cabstand.workspace import materialize_with_metrics

# A sequence id stores the writer id in its high bits and a serial number in this many low bits.
_SERIAL_BITS = 32
_PIECES_PER_BATCH = 512
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PACKED_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("token_ids", pa.binary()),
        ("open", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing options. ``tolerance`` is the padding allowed to avoid splitting a document that fits in one sequence."""

    capacity: int = 2048
    open_sequences: int = 32
    tolerance: int = 4
    sequences_per_merge: int = 256

    def __post_init__(self):
        if (
            min(self.capacity, self.open_sequences, self.sequences_per_merge) < 1
            or self.tolerance < 0
        ):
            raise ValueError(
                "the tolerance must not be negative, and the other rules must be positive"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and assign every token to exactly one sequence. Return one row per piece:

    - ``doc_id`` and ``doc_tokens``: the document's id and token count, including the EOS token;
    - ``start`` and ``length``: the piece's token range within the document;
    - ``sequence_id`` and ``offset``: the piece's sequence and position in it. Pieces are contiguous from offset 0;
    - ``token_ids``: the tokens as little-endian 32-bit integers.

    A null or empty text produces only the EOS token. Null ids are preserved, and duplicate rows are each packed.
    Best-fit ties go to the most recently updated sequence. The layout depends on the input partitioning, but it is
    materialized before being returned, so it is the same on every read.
    """
    distribute_package(documents.sparkSession)
    tokenizer_file = TokenizerFile.read(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        eos_bytes = ids_to_bytes([eos_id])
        for batch in batches:
            for rows in slice_rows(batch["text"], LOOKUP_BYTES):
                with tokenizer_file.opened(LibraryTokenizer) as tokenizer:
                    encoded = tokenizer.encode(batch["text"][rows]).to_pylist()
                for document_id, token_ids in zip(
                    batch["doc_id"][rows].to_pylist(), encoded, strict=True
                ):
                    yield Piece(
                        document_id,
                        0,
                        len(token_ids) // ID_SIZE + 1,
                        token_ids + eos_bytes,
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(config)
        sequence_ids = count(2 * TaskContext.get().partitionId() << _SERIAL_BITS)
        yield from _to_record_batches(
            packer.pack(tokenize_batches(batches)), sequence_ids, still_open=False
        )
        yield from _to_record_batches(packer.leftovers(), sequence_ids, still_open=True)

    def merge_leftovers(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(*(row[name] for name in Piece._fields))
            for batch in batches
            for row in batch.to_pylist()
        )
        longest_first = sorted(
            pieces, key=lambda piece: (-piece.length, piece.doc_id is None, piece)
        )
        packer = BestFitPacker(config)
        sequence_ids = count(2 * key[0].as_py() + 1 << _SERIAL_BITS)
        yield from _to_record_batches(
            chain(packer.pack(longest_first), packer.drain()),
            sequence_ids,
            still_open=False,
        )

    schema = from_arrow_schema(_PACKED_PIECE_SCHEMA)
    packed_df, metrics = materialize_with_metrics(
        documents.select(doc_id(), valid_utf8_text()).mapInArrow(
            pack_partition, schema
        ),
        leftovers=expr("count_if(open AND offset = 0)"),
    )
    bucket = pmod(
        xxhash64("sequence_id"),
        lit(metrics["leftovers"] // config.sequences_per_merge + 1),
    )
    merged_df = (
        packed_df.where("open")
        .withColumn("merge", bucket)
        .groupBy("merge")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed_df.where("NOT open").unionByName(merged_df).drop("open")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Return one training row per sequence, with ``token_ids`` padded to ``capacity`` and ordered ``piece_lengths``."""
    sequences_df = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "length", "token_ids"))).alias(
            "pieces"
        )
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    padded = call_function(
        "rpad", concatenated, lit(capacity * ID_SIZE), lit(ids_to_bytes([pad_id]))
    )
    return sequences_df.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // ID_SIZE

    def part(self, begin: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + begin,
            token_ids=self.token_ids[begin * ID_SIZE : end * ID_SIZE],
        )


@dataclass
class _OpenSequence:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer with a bounded number of open sequences, kept sorted by remaining capacity."""

    def __init__(self, config: PackingConfig):
        self._rules = config
        self._open: list[_OpenSequence] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in order, yielding each sequence as soon as it is closed."""
        capacity = self._rules.capacity
        for piece in pieces:
            for begin in range(0, piece.length, capacity):
                yield from self._place(
                    piece.part(begin, begin + capacity), self._rules.open_sequences
                )

    def leftovers(self) -> list[list[Piece]]:
        return [sequence.pieces for sequence in self._open]

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all open sequences, repacking the emptiest into the others until only one remains."""
        while len(self._open) > 1:
            max_open = len(self._open) - 1
            for piece in self._open.pop().pieces:
                yield from self._place(piece, max_open)
        if self._open:
            yield self._open.pop().pieces

    def _place(self, piece: Piece, max_open: int) -> Iterator[list[Piece]]:
        best_fit_idx = bisect_left(self._open, piece.length, key=attrgetter("room"))
        if best_fit_idx == len(self._open) >= max_open:
            fullest = self._open.pop(0)
            if fullest.room > self._rules.tolerance:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces
            best_fit_idx = bisect_left(self._open, piece.length, key=attrgetter("room"))
        target = (
            self._open.pop(best_fit_idx)
            if best_fit_idx < len(self._open)
            else _OpenSequence(self._rules.capacity)
        )
        target.pieces.append(piece)
        target.room -= piece.length
        if target.room:
            insort_left(self._open, target, key=attrgetter("room"))
        else:
            yield target.pieces


def _to_record_batches(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int], still_open: bool
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for pieces, sequence_id in zip(sequences, sequence_ids):
            offset = 0
            for piece in pieces:
                integer_values = (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
                yield *integer_values, piece.token_ids, still_open
                offset += piece.length

    rows = iter_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_PACKED_PIECE_SCHEMA)
