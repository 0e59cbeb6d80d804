"""Byte-pair encoding and decoding with a pretrained byte-level vocabulary.

The vocabulary is a JSON file in the `tokenizers` format, and the output matches that library's with
special token insertion, truncation and padding disabled. Normalization and pre-tokenization follow
the file's settings; `tablelift.llm.merges` applies the merges. Rows are processed independently:
there is no shuffle, `doc_id` is ignored, and duplicate rows produce duplicate results.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablelift.llm.arrays import (
    bounded_slices,
    code_points,
    from_lists,
    lengths_to_offsets,
    to_struct_array,
    to_list_array,
)
from tablelift.llm.frames import with_struct_fields
from tablelift.llm.merges import MergeTable
from tablelift.llm.segments import SLICE_BYTES, SegmentEncoder
from tablelift.llm.tasks import map_arrays, map_texts, sanitize_text, text_slices
from tablelift.llm.vocabularies import read_vocabulary

_MERGE_BATCH_BYTES = 1 << 18
_DECODE_BATCH_IDS = 1 << 18
# Marks a special token in the word list. This character is not in the byte-level alphabet.
_PLACEHOLDER = "\0"


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add an `ids` column with the token ids of `text`. Null or empty text gives an empty list.

    A special token that appears literally in the text is encoded as that token's id.
    """
    codec = _broadcast_codec(documents, tokenizer)
    ids = map_texts(
        lambda texts: codec.value.encode(texts), "text", "array<int>", SLICE_BYTES
    )
    return documents.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """Add a `decoded` column with the text of `ids`, including special tokens.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _broadcast_codec(df, tokenizer)

    def decode_batch(ids: pa.Array) -> Iterator[pa.Array]:
        return map(codec.value.decode, _slice_ids(ids))

    return df.withColumn("decoded", map_arrays(decode_batch, "ids", "string"))


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Run `encode` and `decode` in one pass, to check how well a tokenizer preserves each text."""
    codec = _broadcast_codec(documents, tokenizer)

    def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
        for encoded in map(codec.value.encode, text_slices(texts, SLICE_BYTES)):
            for ids in _slice_ids(encoded):
                yield to_struct_array(ids=ids, decoded=codec.value.decode(ids))

    result_col = map_arrays(
        encode_and_decode, sanitize_text("text"), "ids array<int>, decoded string"
    )
    return with_struct_fields(documents, result_col)


def _slice_ids(ids: pa.Array) -> Iterator[pa.Array]:
    lengths = np.asarray(pc.list_value_length(ids).fill_null(0))
    return (ids[chunk] for chunk in bounded_slices(lengths, _DECODE_BATCH_IDS))


def _broadcast_codec(df: DataFrame, tokenizer: str) -> Broadcast[BpeCodec]:
    spark = df.sparkSession
    return spark.sparkContext.broadcast(
        BpeCodec(read_vocabulary(spark, tokenizer).decode())
    )


class BpeCodec(SegmentEncoder):
    """BPE encoder and decoder built from a tokenizer file and broadcast to the executors."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        escaped_tokens = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

        alphabet = ByteLevel.alphabet()
        self._inner_id, self._final_id = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for char in alphabet:
            self._inner_id[ord(char)] = vocabulary[char]
            self._final_id[ord(char)] = vocabulary[char + suffix]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        self._decodes_bytes = settings["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._special).items()
        }
        if self._decodes_bytes:
            id_to_token = {
                token_id: _token_to_bytes(token)
                for token_id, token in id_to_token.items()
            }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        super().__init__(self._special)

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        encoded = [
            self._encode(chunk.to_pylist())
            for chunk in text_slices(segments, _MERGE_BATCH_BYTES)
        ]
        return pa.concat_arrays(encoded or [self._encode([])])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to text. If the file has no decoder, join the tokens with spaces."""
        values, offsets = from_lists(ids)
        in_range = (values >= 0) & (values < len(self._tokens))
        tokens = self._tokens.take(pa.array(values, mask=~in_range).cast(pa.int32()))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        if not self._decodes_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), " ")
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode(self, segments: list[str]) -> pa.ListArray:
        words, segment_offsets, special_ids = [], [0], {}
        for segment in segments:
            for part in self._special_pattern.split(segment):
                if part in self._special:
                    special_ids[len(words)] = self._special[part]
                    words.append(_PLACEHOLDER)
                elif part:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words.extend(
                        [
                            word
                            for word, _ in self._splitter.pre_tokenize_str(normalized)
                        ]
                    )
            segment_offsets.append(len(words))
        char_codes = code_points("".join(words))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_id[char_codes]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._final_id[char_codes[word_ends]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        ids, offsets = self._merges.apply(symbols, offsets)
        return to_list_array(ids, offsets[segment_offsets])


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
        settings["pre_tokenizer"]
    ):
        raise ValueError("the tokenizer is no byte-level BPE")
    unsupported = {option for option in model_options if model.get(option)}
    unsupported |= {
        name
        for token in settings["added_tokens"]
        for name in token_options
        if token[name]
    }
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.add(f"decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses unsupported options: {', '.join(sorted(unsupported))}"
        )


# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


def _token_to_bytes(token: str) -> bytes:
    in_alphabet = _CHAR_TO_BYTE.keys() >= set(token)
    return bytes(map(_CHAR_TO_BYTE.get, token)) if in_alphabet else token.encode()
