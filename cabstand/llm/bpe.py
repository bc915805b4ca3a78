"""Byte-pair encoding and decoding of documents, with merges applied over a contiguous array of ranks.

The vocabulary is a ``tokenizers`` JSON file. That library supplies the file's Unicode normalization and
pre-tokenization rules; special tokens, merging and decoding are handled here. Each worker caches encoded pre-tokens
and merges the cache misses in a batch (see ``merges``). No shuffle is required.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col

from cabstand.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    join_binaries,
    counts_to_offsets,
    to_list_array,
)
from cabstand.llm.documents import valid_utf8_text
from cabstand.llm.merges import MergeTable
from cabstand.llm.pretokens import (
    ID_SIZE,
    ID_TYPE,
    LOOKUP_BYTES,
    TokenIdCache,
    Pretokens,
)
from cabstand.llm.vocabularies import (
    BYTE_SYMBOLS,
    PROBE_TEXT,
    TokenizerFile,
    bytes_of_token,
    load_json_tokenizer,
    validate_pretokenization,
)
from cabstand.llm.workers import make_arrow_udf

# Normalization and pre-tokenization rules of lowercasing word vocabularies, as they appear in a tokenizer file.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# ASCII and common Latin and Cyrillic letters never compose under NFC, and all engines lowercase and classify them
# identically.
_NON_BASIC_CHAR_PATTERN = r"[^\t-\r -~\xa1-\u012f\u0131-\u017f\u0400-\u045f]"


def encode(
    documents_df: DataFrame, tokenizer_path: str, output_col: str = "token_ids"
) -> DataFrame:
    """Add each text's token ids as ``output_col``, without added special tokens, truncation or padding.

    A special token's string within a text is encoded as that token. Null or empty text produces an empty array. Rows
    are encoded independently, so document ids and duplicates do not affect the result.
    """
    encode_udf = _make_codec_udf(
        documents_df, tokenizer_path, BytePairCodec.encode, "array<int>"
    )
    return documents_df.withColumn(output_col, encode_udf(valid_utf8_text()))


def decode(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col``, including special tokens, and add the text as ``output_col``.

    A null array decodes to an empty string, and null or out-of-vocabulary ids are skipped. If the file specifies no
    decoder, tokens are joined by spaces, matching ``tokenizers``.
    """
    decode_udf = _make_codec_udf(df, tokenizer_path, BytePairCodec.decode, "string")
    return df.withColumn(
        output_col, decode_udf(array_compact(col(ids_col).cast("array<long>")))
    )


def round_trip(
    documents_df: DataFrame, tokenizer_path: str, output_col: str = "round_trip"
) -> DataFrame:
    """Encode and then decode in a single UDF call. ``output_col`` is a struct of ``token_ids`` and ``decoded``."""
    return_type = "token_ids array<int>, decoded string"
    round_trip_udf = _make_codec_udf(
        documents_df, tokenizer_path, BytePairCodec.round_trip, return_type
    )
    return documents_df.withColumn(output_col, round_trip_udf(valid_utf8_text()))


class BytePairCodec:
    """A per-worker BPE encoder and decoder that operates on batches of texts or token id lists."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        tokenizer = load_json_tokenizer(content)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._ids = tokenizer.get_vocab(with_added_tokens=True)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        fallback_pattern = (
            f"{_NON_BASIC_CHAR_PATTERN}|{self._special.pattern}"
            if _uses_word_pretokenization(spec)
            else ""
        )
        self._needs_library = re.compile(fallback_pattern).search

        # A word's last byte and the end-of-word suffix form a single symbol.
        self._byte_ids, self._last_byte_ids = (
            np.array([model["vocab"][symbol + suffix] for symbol in BYTE_SYMBOLS])
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        merge_pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._merges = MergeTable(merge_pairs, model["vocab"])
        self._cache = TokenIdCache(self._encode_pretokens)

        self._decodes_bytes = spec["decoder"] is not None
        token_to_bytes = bytes_of_token if self._decodes_bytes else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in self._ids.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.large_binary()
        )
        expected_ids = tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        validate_pretokenization(
            self._cache.ids_per_text(Pretokens.of(pa.array([PROBE_TEXT]))), expected_ids
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(
            self._cache.ids_per_text(Pretokens.of(texts))
        )
        return to_list_array(data.view(ID_TYPE), offsets // ID_SIZE)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                counts_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        if not self._decodes_bytes:
            return join_binaries(tokens, offsets, b" ").cast(pa.string())
        texts = join_binaries(tokens, offsets, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        id_lists = self.encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, self.decode(id_lists)], ["token_ids", "decoded"]
        )

    def _encode_pretokens(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, pretoken_offsets, special_ids_by_index = self._split(pretokens)
        data, offsets = flatten_binary_array(pa.array(words, pa.large_binary()))
        symbols = self._byte_ids[data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._last_byte_ids[data[last_byte_indices]]
        symbols[last_byte_indices[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        ids, offsets = self._merges.apply(symbols, offsets)
        return ids.astype(ID_TYPE), np.diff(offsets[pretoken_offsets])

    def _split(
        self, pretokens: list[str]
    ) -> tuple[list[str | bytes], list[int], dict[int, int]]:
        """Split pre-tokens into words, returning the words, pre-token offsets and special token ids by word index.

        A special token is represented by a one-byte placeholder word, so no merge can apply to it.
        """
        words = []
        pretoken_offsets = [0]
        special_ids_by_index = {}
        find_words = regex.compile(_WORD_PATTERN).findall
        for pretoken in pretokens:
            if self._needs_library(pretoken):
                for index, segment in enumerate(self._special.split(pretoken)):
                    if index % 2:
                        special_ids_by_index[len(words)] = self._ids[segment]
                    words += [b" "] if index % 2 else self._library_words(segment)
            else:
                words += find_words(pretoken.lower())
            pretoken_offsets.append(len(words))
        return words, pretoken_offsets, special_ids_by_index

    def _library_words(self, text: str) -> list[bytes]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            bytes_of_token(word)
            for word, _ in self._splitter.pre_tokenize_str(normalized)
        ]


def _make_codec_udf(
    df: DataFrame, tokenizer_path: str, method: Callable, return_type: str
) -> Callable[..., Column]:
    tokenizer_file = TokenizerFile.read(df.sparkSession, tokenizer_path)

    def apply_codec(values: pa.Array) -> pa.Array:
        with tokenizer_file.opened(BytePairCodec) as codec:
            return method(codec, values)

    return make_arrow_udf(df.sparkSession, apply_codec, return_type, LOOKUP_BYTES)


def _uses_word_pretokenization(spec: dict) -> bool:
    normalizers = (spec["normalizer"] or {}).get("normalizers")
    pretokenizers = spec["pre_tokenizer"].get("pretokenizers")
    return normalizers == _WORD_NORMALIZERS and pretokenizers == _WORD_PRETOKENIZERS


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for token in spec["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
        if token[name]
    ]
    if spec["normalizer"] and any(
        token["normalized"] for token in spec["added_tokens"]
    ):
        unsupported.append("normalized added tokens")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {spec['decoder']['type']} decoder")
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"]):
        unsupported.append("anything but byte-level BPE")
    if unsupported:
        raise ValueError(f"not supported in a tokenizer file: {', '.join(unsupported)}")
