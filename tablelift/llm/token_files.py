"""Parquet storage for token ids, with support for partial reads.

A token store is a directory. `tokens/` holds one row per document, range-sharded by `doc_id`:

    doc_id, shard, offset (token offset within the shard), n_tokens, any metadata, ids (a list)

`shards/` records each shard's start position in the global token stream. It is written last, so its
presence marks the store as complete. Row group and page sizes are fixed, and every column has a
page index. Each file is sorted by `doc_id` and `offset`, so a filter on either reads only the
matching pages, and a query that omits `ids` reads no token data.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablelift.llm.arrays import (
    bounded_slices,
    byte_lengths,
    get_byte_buffers,
    from_lists,
    lengths_to_offsets,
    to_list_array,
)
from tablelift.llm.segments import SLICE_BYTES, SegmentEncoder, are_joinable
from tablelift.llm.tasks import map_batches, sanitize_text, text_slices
from tablelift.llm.vocabularies import read_vocabulary
from tablelift.workspace import write_table

_RESERVED_COLUMNS = {"doc_id", "text", "shard", "offset", "start", "n_tokens", "ids"}
_BYTES_PER_CALL = 1 << 13
_IDS_TYPE = pa.list_(pa.int32())
_AFFIX_OPTIONS = ("continuing_subword_prefix", "end_of_word_suffix")


@dataclass(frozen=True)
class StorageLayout:
    """Parquet sizing and encoding settings. Smaller pages make partial reads more selective."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return options for Spark's Parquet writer. Format version 2 enables delta encoding."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": math.ceil(self.page_rows / 8),
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize documents with a Hugging Face tokenizer file and write a new store at `path`.

    `end_id` is appended to each document, so a null or empty text yields only that token. Null
    `doc_id`s sort first. Rows with duplicate `doc_id`s are all kept, ordered by text. Columns
    listed in `metadata` are also stored. If `shards` is omitted, the session's shuffle settings
    determine the shard count. Empty input produces an empty store.
    """
    if conflicts := _RESERVED_COLUMNS.intersection(map(str.lower, metadata)):
        raise ValueError(f"the store has columns of its own named {sorted(conflicts)}")
    spark = documents.sparkSession
    encoder = _LibraryEncoder(read_vocabulary(spark, tokenizer_path).decode())
    df = documents.select("doc_id", "text", *metadata)
    df = df.repartitionByRange(*([shards] if shards else []), "doc_id")
    df = df.sortWithinPartitions("doc_id", "text").select(
        sanitize_text("text").alias("text"),
        "doc_id",
        F.spark_partition_id().alias("shard"),
        *metadata,
    )
    schema = (
        f"{df.drop('text').schema.toDDL()}, offset long, n_tokens long, ids array<int>"
    )
    encode = partial(_encode_shard, spark.sparkContext.broadcast(encoder), end_id)
    writer = map_batches(encode, df, schema).write.options(**layout.writer_options())
    writer.parquet(f"{path}/tokens", mode="errorifexists")

    tokens = spark.read.parquet(f"{path}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    # This unpartitioned window is the only single-task step, and it sees just one row per shard.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    write_table(shard_sizes.withColumn("start", shard_start), f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as `doc_id`, `start` (global token offset), `n_tokens`, metadata and `ids`.

    Supports predicate pushdown and column pruning.
    """
    return _select_output_columns(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global positions [`start`, `stop`), with the schema of `read_tokens`.

    The first and last documents are clipped to the range, with `start` and `n_tokens` adjusted.
    """
    shards = spark.read.parquet(f"{path}/shards")
    tokens = spark.read.parquet(f"{path}/tokens")
    overlap_start = F.greatest("start", F.lit(start))
    overlap_length = (
        F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - overlap_start
    )
    shard_range = (
        shards.filter(overlap_length > 0).agg(F.min("shard"), F.max("shard")).first()
    )
    tokens = tokens.filter(F.col("shard").between(*shard_range))

    # Get the offset bounds from the narrow columns first, so page indexes can prune `ids` pages.
    position = F.struct("shard", "offset")
    overlapping_docs = _with_global_start(tokens, shards).filter(overlap_length > 0)
    lower, upper = overlapping_docs.agg(F.min(position), F.max(position)).first()
    if lower is None:
        return _select_output_columns(tokens.limit(0), shards)
    tokens = tokens.filter(
        (F.col("shard") > lower.shard) | (F.col("offset") >= lower.offset)
    )
    tokens = tokens.filter(
        (F.col("shard") < upper.shard) | (F.col("offset") <= upper.offset)
    )
    ids = F.slice(
        "ids",
        (overlap_start - F.col("start") + 1).cast("int"),
        overlap_length.cast("int"),
    )
    return _select_output_columns(tokens, shards).withColumns(
        {"start": overlap_start, "n_tokens": overlap_length, "ids": ids}
    )


def _with_global_start(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    # Safe to broadcast: at one row per file, it is smaller than Spark's own file listing.
    joined = tokens.join(F.broadcast(shards.select("shard", "start")), "shard")
    return joined.withColumn("start", F.col("start") + F.col("offset"))


def _select_output_columns(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    metadata = [name for name in tokens.columns if name not in _RESERVED_COLUMNS]
    return _with_global_start(tokens, shards).select(
        "doc_id", "start", "n_tokens", *metadata, "ids"
    )


class _LibraryEncoder(SegmentEncoder):
    """Encoder backed by the `tokenizers` library that batches segments to minimize calls."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = _token_bytes(tokenizer)
        super().__init__(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        is_joinable = are_joinable(segments) & (self._token_bytes is not None)
        chunks = list(
            map(
                self._encode_joined,
                text_slices(segments.filter(is_joinable), _BYTES_PER_CALL),
            )
        )
        for batch in text_slices(segments.filter(~is_joinable), _BYTES_PER_CALL):
            chunks.append(pa.array(self._call(batch.to_pylist()), _IDS_TYPE))
        order = np.argsort(~is_joinable, kind="stable")
        return (
            pa.chunked_array(chunks, _IDS_TYPE).combine_chunks().take(np.argsort(order))
        )

    def _encode_joined(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = get_byte_buffers(segments)
        ids = np.array(self._call([data.tobytes().decode()])[0], np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _call(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None if tokens may alter the bytes or span segments."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    affixes = [getattr(tokenizer.model, name, True) for name in _AFFIX_OPTIONS]
    spans_boundary = [
        t.lstrip or t.rstrip or re.search(r"[\s,.]", t.content)
        for t in added_tokens.values()
    ]
    if (
        not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return None
    if tokenizer.normalizer or any(affixes) or any(spans_boundary):
        return None
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _encode_shard(
    encoder: Broadcast[_LibraryEncoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch["text"]), SLICE_BYTES):
            ids, offsets = from_lists(encoder.value.encode(batch["text"][row_slice]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            output = batch[row_slice].drop_columns("text")
            output = output.append_column(
                "offset", pa.array(tokens_written + offsets[:-1])
            )
            output = output.append_column("n_tokens", pa.array(np.diff(offsets)))
            yield output.append_column("ids", to_list_array(ids, offsets))
            tokens_written += len(ids)
