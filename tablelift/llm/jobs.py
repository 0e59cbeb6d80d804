"""Jobs that run the operators on a corpus folder with production settings.

A corpus folder contains Parquet tables: `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality, toxic) for a subset of the documents, and `embeddings` (vec_id, embedding). Jobs that train
a model exclude one fold of the documents from training and mark it `held_out` for evaluation.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.files import Folder
from tablelift.llm import bpe
from tablelift.llm.arrays import from_lists
from tablelift.llm.embedding_duplicates import group_similar_vectors
from tablelift.llm.language_id import fit_language_identifier, identify_languages
from tablelift.llm.language_model import fit_language_model, score_documents
from tablelift.llm.mixing import sample_mixture, with_mixing_columns
from tablelift.llm.near_duplicates import group_near_duplicates
from tablelift.llm.quality import document_statistics, fit_quality_model, score_quality
from tablelift.llm.tasks import map_arrays
from tablelift.llm.token_files import read_tokens, write_tokens
from tablelift.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    build_toxicity_examples,
)
from tablelift.llm.training import assign_fold
from tablelift.llm.vocabularies import vocabulary_path
from tablelift.workspace import materialize, new_folder_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Spark's minimum file split size. With less input than this per core, some cores stay idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the documents table, repartitioning it if the files are too small to use all cores."""
    documents = read_table(spark, corpus, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, corpus).size("documents.parquet") < cores * _MIN_SPLIT_BYTES
    )
    return documents.repartition(cores) if is_small else documents


def lattice_likelihoods(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Compute document log10 probabilities under the subword lattice model and a word baseline."""
    documents = read_documents(spark, corpus)
    held_out = assign_fold("doc_id", 10) == 0
    vocabulary = vocabulary_path(PIECE_VOCABULARY, tokenizers)
    model = fit_language_model(documents.filter(~held_out), vocabulary)
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizers)
    return bpe.round_trip(read_documents(spark, corpus), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's predicted language and its calibrated probability."""
    documents = read_documents(spark, corpus)
    held_out = assign_fold("doc_id", 4) == 2
    predictions_df = identify_languages(
        documents, fit_language_identifier(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents by five-word shingles at a Jaccard threshold of 0.75."""
    return group_near_duplicates(read_documents(spark, corpus))


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    statistics = document_statistics("text").alias("statistics")
    held_out = assign_fold("doc_id", 5) == 0
    features_df = materialize(
        read_documents(spark, corpus).select("doc_id", statistics)
    )
    model = fit_quality_model(
        features_df, read_table(spark, corpus, "labels").filter(~held_out)
    )
    scored_df = score_quality(features_df, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_vector_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine threshold of 0.9."""
    return group_similar_vectors(read_table(spark, corpus, "embeddings"))


def stored_tokens(
    spark: SparkSession,
    corpus: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids to `output`, then read back each document's offset, length and checksum."""
    output = output or new_folder_path(spark, "tokens")
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER, tokenizers)
    write_tokens(
        read_table(spark, corpus, "documents"), output, tokenizer_path, end_id=0
    )
    checksum = map_arrays(_compute_checksums, "ids", "long").alias("ids_crc32")
    return read_tokens(spark, output).select("doc_id", "start", "n_tokens", checksum)


def balanced_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampling probability and outcome, balancing source, language and topic."""
    enriched_df = with_mixing_columns(read_documents(spark, corpus))
    return sample_mixture(
        materialize(enriched_df.select("doc_id", "source", "lang", "topic", "n_tokens"))
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability per toxicity category and the overall prediction."""
    documents = read_documents(spark, corpus)
    held_out = assign_fold("doc_id", 5) == 0
    labels_df = read_table(spark, corpus, "labels").filter(~held_out)
    model = fit_toxicity_model(build_toxicity_examples(documents, labels_df))
    input_df = documents.select("doc_id", held_out.alias("held_out"), "text")
    return score_toxicity(input_df, model).drop("text")


def _compute_checksums(lists: pa.Array) -> Iterator[pa.Array]:
    """Yield the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    ids, offsets = from_lists(lists)
    ids = ids.astype("<u4")
    yield pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )
