from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as some
from tokenizers import Tokenizer

from cabstand.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from cabstand.llm.pretokens import ids_to_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    make_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, ids_to_bytes(range(length)))
        for doc_id, length in enumerate(lengths)
    ]


def layout(sequences) -> list[list[int]]:
    return [[piece.length for piece in sequence] for sequence in sequences]


def test_places_document_in_best_fit_sequence():
    packer = BestFitPacker(PackingConfig(capacity=10, open_sequences=3))
    assert layout(packer.pack(make_pieces([5, 7, 6, 2, 4]))) == [[6, 4]]
    assert layout(packer.leftovers()) == [[7, 2], [5]]


@pytest.mark.parametrize(
    ("tolerance", "emitted", "left"),
    [(2, [[8]], [[7], [6]]), (0, [[8, 2]], [[6], [5]])],
)
def test_emits_fullest_sequence_when_document_does_not_fit(tolerance, emitted, left):
    packer = BestFitPacker(
        PackingConfig(capacity=10, open_sequences=2, tolerance=tolerance)
    )
    assert (
        layout(packer.pack(make_pieces([6, 8, 7]))),
        layout(packer.leftovers()),
    ) == (emitted, left)


@given(some.lists(some.integers(1, 50)), some.integers(1, 5), some.integers(0, 3))
def test_bounds_open_sequences_and_padding_and_packs_each_token_once(
    lengths, open_sequences, tolerance
):
    packer, sequences = BestFitPacker(PackingConfig(16, open_sequences, tolerance)), []
    for piece in make_pieces(lengths):
        sequences += packer.pack([piece])
        assert len(packer.leftovers()) <= open_sequences
    sequences += packer.drain()
    sizes = [sum(sequence) for sequence in layout(sequences)]
    assert all(16 - tolerance <= size for size in sizes[:-1]) and all(
        0 < size <= 16 for size in sizes
    )
    packed_pieces = [piece for sequence in sequences for piece in sequence]
    assert all(
        piece.token_ids == ids_to_bytes(range(piece.start, piece.start + piece.length))
        for piece in packed_pieces
    )
    token_counts = Counter(
        (piece.doc_id, piece.start + offset)
        for piece in packed_pieces
        for offset in range(piece.length)
    )
    assert token_counts == Counter(
        (doc_id, offset)
        for doc_id, length in enumerate(lengths)
        for offset in range(length)
    )


@pytest.mark.parametrize(
    ("sequences_per_merge", "short_sequences"), [(256, 1), (10, 3)]
)
def test_pieces_reconstruct_documents_and_fill_sequences(
    spark, sequences_per_merge, short_sequences
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, 0),
        *(generate_text(seed % 70, seed) for seed in range(300)),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    ).repartition(6)
    config = PackingConfig(
        capacity=128, open_sequences=4, sequences_per_merge=sequences_per_merge
    )
    pieces = pack_documents(documents_df, TOKENIZER_FILE, 1, config).collect()

    reconstructed_docs = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start * 4, piece.length * 4) == (
            len(reconstructed_docs[piece.doc_id]),
            len(piece.token_ids),
        )
        reconstructed_docs[piece.doc_id] += piece.token_ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens * 4) == (
            sequence_lengths[piece.sequence_id],
            len(reconstructed_docs[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    encode = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE)).encode
    assert reconstructed_docs == {
        doc_id: ids_to_bytes([*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in enumerate(texts)
    }
    assert max(sequence_lengths.values()) == 128
    assert (
        sum(size < 128 - config.tolerance for size in sequence_lengths.values())
        <= short_sequences
    )


def test_packs_and_assembles_null_ids_and_duplicate_rows(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, [(None, "a"), (None, "a"), (3, "a"), (3, "a")]),
        TOKENIZER_FILE,
        1,
    )
    assert to_row_multiset(pieces_df.select("doc_id", "length")) == to_row_multiset(
        [(None, 2), (None, 2), (3, 2), (3, 2)]
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=9, capacity=10).collect()
    assert (sequence.token_ids, sequence.piece_lengths) == (
        ids_to_bytes([64, 1] * 4 + [9, 9]),
        [2] * 4,
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        pack_documents(make_documents_df(spark, []), TOKENIZER_FILE, 1).collect() == []
    )
    with pytest.raises(ValueError, match="positive"):
        PackingConfig(open_sequences=0)
