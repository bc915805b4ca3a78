"""Read tokenizer files once, broadcast them to the executors, and load them once per worker."""

import json
import os
import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from cabstand.llm.pretokens import (
    Encoder,
    TokenIdCache,
    Pretokens,
    flatten_id_lists,
    ids_to_bytes,
)
from cabstand.llm.words import WHITESPACE_BYTES
from cabstand.llm.workers import while_in_use

T = TypeVar("T")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Synthetic text used to detect tokenizers whose output depends on context across word boundaries.
PROBE_TEXT = (
    "It's one of the  best,\tin the\n\n world: 1 2 3 café   x;\r\n   of the end. "
)
# Pre-tokenization regex used by byte-level tokenizers.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Beyond the Cyrillic block, regex engines and Unicode versions may classify letters, digits and spaces differently.
_UNSTABLE_UNICODE_PATTERN = r"[^\x00-\u04ff]"

# Byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest map to code points after U+00FF.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
BYTE_SYMBOLS = sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast ``tokenizers`` JSON file or SentencePiece model. It is a few megabytes regardless of corpus size."""

    content: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read and broadcast a local file or Spark-readable URL. Relative paths resolve against $TOKENIZER_DIR."""
        if "://" in str(path):
            content = bytes(
                spark.read.format("binaryFile").load(path).first()["content"]
            )
        else:
            content = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
        return cls(spark.sparkContext.broadcast(content))

    def opened(self, loader: Callable[[bytes], T]) -> AbstractContextManager[T]:
        """Return a context manager for the result of ``loader``. The worker retains it and its caches until idle."""
        return while_in_use(loader, self.content.value)


class LibraryTokenizer:
    """Encodes text one pre-token at a time, matching the tokenizer library's ids without adding special tokens."""

    def __init__(self, content: bytes):
        self._blanks, self._prefix = WHITESPACE_BYTES, ""
        is_json = content.lstrip().startswith(b"{")
        encode, expected_ids = (
            self._open_json(content) if is_json else self._open_sentencepiece(content)
        )
        self.cache = TokenIdCache(encode)
        validate_pretokenization(self.encode(pa.array([PROBE_TEXT])), expected_ids)

    def pretokens(self, texts: pa.Array) -> Pretokens:
        if self._prefix:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, self._prefix)
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        return Pretokens.of(texts, self._blanks)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        return self.cache.ids_per_text(self.pretokens(texts))

    def _open_json(self, content: bytes) -> tuple[Encoder, list[int]]:
        tokenizer = load_json_tokenizer(content)
        fast_encode = _build_tiktoken_encoder(json.loads(content))
        added_token_patterns = (
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        needs_library = re.compile(
            "|".join([_UNSTABLE_UNICODE_PATTERN, *added_token_patterns])
            if fast_encode
            else ""
        ).search

        def encode(pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
            return flatten_id_lists(
                [
                    library_encode(text) if needs_library(text) else fast_encode(text)
                    for text in pretokens
                ]
            )

        def library_encode(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        return encode, tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids

    def _open_sentencepiece(self, content: bytes) -> tuple[Encoder, list[int]]:
        model = SentencePieceProcessor(model_proto=content)
        # Don't split on whitespace that occurs inside a longer piece, such as the carriage return in ";\r".
        joined_pieces = "".join(
            piece
            for piece in model.id_to_piece(list(range(len(model))))
            if len(piece) > 1
        )
        self._blanks = bytes(
            byte for byte in WHITESPACE_BYTES if chr(byte) not in joined_pieces
        )
        self._prefix = " " if model.normalize("a") != "a" else ""
        # SentencePiece adds this prefix to every input, so encode pre-tokens with leading whitespace after a dummy
        # word, then strip the dummy word's ids.
        dummy_length = len(model.encode("a"))

        def encode(pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
            needs_dummy = [
                pretoken[0] in self._blanks.decode() for pretoken in pretokens
            ]
            encoded = model.encode(
                [
                    "a" * flag + pretoken
                    for flag, pretoken in zip(needs_dummy, pretokens)
                ],
                num_threads=1,
            )
            return flatten_id_lists(
                [ids[dummy_length * flag :] for flag, ids in zip(needs_dummy, encoded)]
            )

        return encode, model.encode(PROBE_TEXT)


def load_json_tokenizer(content: bytes) -> Tokenizer:
    """Load a ``tokenizers`` tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def validate_pretokenization(
    actual_ids: pa.LargeBinaryArray, expected_ids: list[int]
) -> None:
    """Raise ``ValueError`` if encoding ``PROBE_TEXT`` by pre-token and as a whole gives different ids."""
    if actual_ids[0].as_py() != ids_to_bytes(expected_ids):
        raise ValueError(
            "this tokenizer does not encode each word independently of its neighbours"
        )


def bytes_of_token(token: str) -> bytes:
    return (
        bytes(map(_SYMBOL_TO_BYTE.get, token))
        if _SYMBOL_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _build_tiktoken_encoder(spec: dict) -> Callable[[str], list[int]] | None:
    """Return an equivalent tiktoken encoder (3x faster) for plain byte-level BPE with ids in merge order, else None."""
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    if (
        pretokenizer.get("type") != "ByteLevel"
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
    ):
        return None
    merged_tokens = ("".join(merge).replace(" ", "") for merge in model["merges"])
    if [model["vocab"][token] for token in merged_tokens] != list(
        range(256, len(model["vocab"]))
    ):
        return None
    ranks = {
        bytes_of_token(token): token_id for token, token_id in model["vocab"].items()
    }
    return Encoding(
        "ranked", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
