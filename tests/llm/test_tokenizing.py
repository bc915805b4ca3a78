import json
import time
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabstand.llm import bpe, workers
from cabstand.llm.merges import NO_PART, MergeTable
from cabstand.llm.pretokens import TokenIdCache, flatten_id_lists, ids_to_bytes
from cabstand.llm.token_counts import LengthTable, count_tokens, build_length_table
from cabstand.llm.vocabularies import LibraryTokenizer, TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    get_final_plan,
    make_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

WORD = "word_bpe_49k.json"
BYTE = "byte_bpe_50k.json"
PIECE = "piece_bpe_32k.model"
LONG_TEXTS = [
    generate_text(60_000, 1),
    generate_text(5000, 2).replace(" ", ""),
    " " * 5000,
    "=" * 3001,
]
ROWS = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (None, "no id"), (4, "one")]

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0   　▁́",
    "  ",
    "'s",
    ";",
    "the",
    "<|endoftext|>",
    "<s>",
]
edge_case_text_strategy = some.lists(
    some.sampled_from(EDGE_CASE_FRAGMENTS) | some.characters(codec="utf-8"), max_size=30
).map("".join)


@cache
def library(name: str):
    path = tokenizer_path(name)
    return (
        SentencePieceProcessor(model_file=path)
        if name == PIECE
        else Tokenizer.from_file(path)
    )


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    encode = library(name).encode
    return (
        encode(text or "")
        if name == PIECE
        else encode(text or "", add_special_tokens=False).ids
    )


@cache
def opened(opener, name: str):
    return opener(Path(tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", [WORD, BYTE, PIECE])
@settings(deadline=None, max_examples=300)
@given(texts=some.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_pretoken_encoding_matches_full_text_encoding(name, texts):
    actual = opened(LibraryTokenizer, name).encode(pa.array(texts)).to_pylist()
    assert actual == [
        ids_to_bytes(get_reference_token_ids(name, text)) for text in texts
    ]


def test_fast_path_character_classes_match_reference():
    texts = [
        f"a{char}a 1{char}1 !{char}! {char}{char}'s" for char in map(chr, range(0x520))
    ]
    actual = opened(LibraryTokenizer, BYTE).encode(pa.array(texts)).to_pylist()
    assert actual == [
        ids_to_bytes(get_reference_token_ids(BYTE, text)) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD, BYTE])
@settings(deadline=None, max_examples=300)
@given(
    text=edge_case_text_strategy, ids=some.lists(some.integers(0, 51_000), max_size=8)
)
def test_bpe_codec_matches_reference(name, text, ids):
    codec = opened(bpe.BytePairCodec, name)
    assert codec.encode(pa.array([text])).to_pylist() == [
        get_reference_token_ids(name, text)
    ]
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int64()))).to_pylist()
    assert decoded == [library(name).decode(ids, skip_special_tokens=False)]


@given(
    some.text("ab", max_size=40),
    some.permutations(["a a", "a b", "b a", "aa b", "ab a", "aa aa", "b ab", "ab ab"]),
)
def test_heap_merge_matches_scan_merge(word, merges):
    pairs = [tuple(merge.split()) for merge in merges]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", *map("".join, pairs)])
    }
    table = MergeTable(pairs, vocabulary)
    symbols = [vocabulary[char] for char in word]
    assert (
        table.by_heap(symbols)
        == table.by_scanning(np.array([[*symbols, NO_PART]]))[0, :-1].tolist()
    )


@pytest.mark.parametrize("name", [WORD, BYTE])
def test_encodes_batch_of_mixed_length_words(name):
    texts = [generate_text(300, size).replace(" ", "")[:size] for size in range(300)]
    actual = opened(bpe.BytePairCodec, name).encode(pa.array(texts)).to_pylist()
    assert actual == [get_reference_token_ids(name, text) for text in texts]


def test_lowercasing_and_pretokenization_match_reference():
    texts = [
        f"A{char}a 1{char}1 !{char}! {char}{char}'S e{char}"
        for char in map(chr, range(0x520))
    ]
    actual = opened(bpe.BytePairCodec, WORD).encode(pa.array(texts)).to_pylist()
    assert actual == [get_reference_token_ids(WORD, text) for text in texts]


def test_round_trip_handles_edge_case_rows(spark):
    round_trip_df = bpe.round_trip(
        with_conflicting_columns(make_documents_df(spark, ROWS)), WORD
    ).select("doc_id", "round_trip.*")
    encoded = [(doc_id, get_reference_token_ids(WORD, text)) for doc_id, text in ROWS]
    assert to_row_multiset(round_trip_df) == to_row_multiset(
        (doc_id, ids, library(WORD).decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = f"file://{tokenizer_path(BYTE)}"
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, ROWS), path), path)
    assert to_row_multiset(decoded_df.select("doc_id", "decoded")) == to_row_multiset(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_decode_skips_unknown_and_null_token_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([-1, None, 64, 10**9],)], "token_ids array<int>"
    )
    assert to_row_multiset(
        bpe.decode(token_ids_df, BYTE).select("decoded")
    ) == to_row_multiset([("",), ("",), ("a",)])


@pytest.mark.parametrize(
    ("name", "slots"), [(PIECE, 2**18), (PIECE, 1), (BYTE, 64), (WORD, 2**18)]
)
def test_token_counts_match_reference_for_any_length_table_size(spark, name, slots):
    documents_df = with_conflicting_columns(make_documents_df(spark, ROWS)).withColumn(
        "n_tokens", lit("stale")
    )
    counts_df = count_tokens(documents_df, name, table_slots=slots)
    assert counts_df.columns == documents_df.columns
    assert to_row_multiset(counts_df.select("doc_id", "n_tokens")) == to_row_multiset(
        (doc_id, len(get_reference_token_ids(name, text))) for doc_id, text in ROWS
    )
    assert "Exchange" not in get_final_plan(counts_df.select("n_tokens"))


def test_length_table_stores_most_frequent_pretokens(spark):
    documents_df = make_documents_df(spark, [(1, "the " * 50 + "rare")])
    table = build_length_table(documents_df, TokenizerFile.read(spark, PIECE), 1)
    hit_mask, lengths = table.look_up(pa.array([" the", " rare"]))
    assert (hit_mask.tolist(), lengths[0]) == ([True, False], 1)


def test_length_table_distinguishes_similar_pretokens():
    table = LengthTable.of(pa.array([b"ab", b"x" * 15]), np.array([1, 2]), 1024)
    hit_mask, _ = table.look_up(
        pa.array([b"ab", b"x" * 15, b"ab\0", b"a", b"x" * 16, b"x" * 14 + b"y", b"\0"])
    )
    assert hit_mask.tolist() == [True, True, False, False, False, False, False]


@pytest.mark.parametrize("slots", [1, 64, 2**16])
def test_cache_is_correct_at_any_size_and_avoids_reencoding_when_large(slots):
    cache_misses = []

    def encode(pretokens: list[str]):
        cache_misses.extend(pretokens)
        return flatten_id_lists(
            [list(pretoken.encode()[::2]) for pretoken in pretokens]
        )

    cache = TokenIdCache(encode, slots)
    for seed in range(5):
        words = [
            *generate_text(300, seed, 100).encode().split(),
            *(b"x" * size + b"%d" % seed for size in range(40)),
        ]
        assert cache.ids_of(pa.array(words, pa.large_binary())).to_pylist() == [
            ids_to_bytes(word[::2]) for word in words
        ]
    assert slots < 2**16 or len(cache_misses) <= len(set(cache_misses)) + 10


def test_worker_evicts_cached_tokenizer_after_idle_timeout(monkeypatch):
    monkeypatch.setattr(workers, "IDLE_SECONDS", 0.2)
    build_calls = []
    for busy_seconds, idle_seconds, expected_builds in (
        (0.5, 0, 1),
        (0, 2, 1),
        (0, 0, 2),
    ):
        with workers.while_in_use(build_calls.append, b"content"):
            time.sleep(busy_seconds)
        assert len(build_calls) == expected_builds
        time.sleep(idle_seconds)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert count_tokens(malformed_df, PIECE).select("n_tokens").first()[0] == len(
        get_reference_token_ids(PIECE, "a�b")
    )


@pytest.mark.parametrize("opener", [LibraryTokenizer, bpe.BytePairCodec])
def test_rejects_tokenizer_that_does_not_encode_words_independently(opener):
    spec = json.loads(Path(tokenizer_path(BYTE)).read_bytes())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="independently"):
        opener(json.dumps(spec).encode())


def test_handles_empty_input(spark):
    assert (
        count_tokens(make_documents_df(spark, []), PIECE).collect()
        == bpe.round_trip(make_documents_df(spark, []), WORD).collect()
        == []
    )
