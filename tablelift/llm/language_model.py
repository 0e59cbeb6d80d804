"""Document scoring by likelihood under a subword unigram language model.

A document is modelled as its words, each prefixed with a space, followed by an end-of-sequence
(EOS) token. The model samples pieces independently from an existing vocabulary until it samples
EOS, so a document's probability is the sum over all its segmentations. Pieces never cross word
boundaries, so that sum factorises into one sum per word: the lattice is evaluated once per distinct
word in the corpus rather than once per occurrence.

Documents are also scored with a smoothed word unigram model as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    to_struct_array,
    row_sums,
    to_list_array,
)
from tablelift.llm.frames import with_struct_fields
from tablelift.llm.lattice import PieceTrie, piece_probabilities
from tablelift.llm.tasks import (
    map_batches,
    map_texts,
    sanitize_text,
    prepare_workers,
    text_slices,
)
from tablelift.llm.vocabularies import read_vocabulary
from tablelift.llm.words import DistinctWords
from tablelift.operators.joins import join_on_keys
from tablelift.workspace import materialize, materialize_with_aggregates

SMOOTHING = 0.1
FREQUENT_WORD_BYTES = 64 << 20

_BYTES_PER_ENTRY = 20
_SLICE_BYTES = 8 << 20
_PARTIAL_SCORES_SCHEMA = (
    "n_words long, n_known long, log_counts double, score double, rare array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: piece probabilities and a table of all words in the training documents."""

    trie: Broadcast[PieceTrie]
    log_probabilities: (
        np.ndarray
    )  # Natural logs, one per piece followed by one for EOS.
    words: DataFrame  # Columns: word, count and score (log10 of the word's marginal probability).
    n_words: int
    n_distinct_words: int
    n_documents: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens: all words plus one EOS per document."""
        return self.n_words + self.n_documents

    @property
    def n_distinct_tokens(self) -> int:
        """The number of distinct training words, plus one for EOS if there were any documents."""
        return self.n_distinct_words + (self.n_documents > 0)


def fit_language_model(
    documents: DataFrame, vocabulary: str, passes: int = 2, prior_weight: float = 1000.0
) -> LanguageModel:
    """Count the words in `documents` and fit a SentencePiece vocabulary's probabilities to them.

    The set of pieces is fixed. Their probabilities are initialised from the vocabulary's scores and
    updated by `passes` iterations of expectation maximisation, with those scores as a prior worth
    `prior_weight` pseudo-counts in total. With no passes or no documents, the original scores are
    used. Duplicate rows are counted each time they occur.
    """
    spark = documents.sparkSession
    prepare_workers()
    pieces = piece_probabilities(read_vocabulary(spark, vocabulary))
    trie = spark.sparkContext.broadcast(PieceTrie(list(pieces)))
    texts = documents.select(sanitize_text("text").alias("text"))
    partial_counts_df = map_batches(_count_words, texts, "word string, count long")
    word_counts_df, (n_words, n_distinct) = materialize_with_aggregates(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        F.coalesce(F.sum("count"), F.lit(0)),
        F.count("*"),
    )
    n_documents = documents.count()

    prior = np.append(prior_weight * np.fromiter(pieces.values(), float), 1.0)
    log_probabilities = np.log(prior / prior.sum())
    for _ in range(passes):
        piece_counts = prior + _expected_piece_counts(
            word_counts_df, trie, log_probabilities
        )
        piece_counts[-1] += n_documents
        log_probabilities = np.log(piece_counts / piece_counts.sum())
    words_df = word_counts_df.withColumn(
        "score", _word_score(F.col("word"), trie, log_probabilities)
    )
    return LanguageModel(
        trie, log_probabilities, materialize(words_df), n_words, n_distinct, n_documents
    )


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Score each row of `documents`, including duplicate rows and rows with null or repeated ids.

    Returns `doc_id`; `n_tokens`, the number of words plus EOS; `n_known`, the number of tokens seen
    in training; `score`, the log10 of the text's marginal probability; and `base_score`, the same
    under the baseline. A null or empty text is scored as EOS only. Other columns are not read.

    A word is broadcast if its relative frequency in the corpus is at least the fraction of
    `frequent_word_bytes` it takes up, which caps the broadcast at that size. The remaining words
    are looked up with a join, in which no word seen in training is a hot key.
    """
    entry_bytes = F.octet_length("word") + _BYTES_PER_ENTRY
    is_frequent = (
        F.col("count") / max(model.n_words, 1) >= entry_bytes / frequent_word_bytes
    )
    frequent = model.words.filter(is_frequent).toArrow().combine_chunks()
    aggregate_frequent = partial(
        _aggregate_frequent_words,
        documents.sparkSession.sparkContext.broadcast(frequent),
    )
    df = documents.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row")
    )
    scores_df = with_struct_fields(
        df, map_texts(aggregate_frequent, "text", _PARTIAL_SCORES_SCHEMA, _SLICE_BYTES)
    )
    scores_df = materialize(scores_df.drop("text"))
    scores_df = scores_df.drop("rare").join(
        _aggregate_rare_words(scores_df, model), "row", "left"
    )

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    n_tokens = F.col("n_words") + 1
    log_counts = total("log_counts") + math.log10(model.n_documents + SMOOTHING)
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct_tokens + 1))
    return scores_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (total("n_known") + int(model.n_documents > 0)).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (total("score") + float(model.log_probabilities[-1] / math.log(10))).alias(
            "score"
        ),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(DistinctWords.of, text_slices(batch["text"], _SLICE_BYTES)):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.index)}
            )


def _expected_piece_counts(
    word_counts_df: DataFrame, trie: Broadcast[PieceTrie], log_probabilities: np.ndarray
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in batches:
            words = batch["word"]
            weights = batch["count"].to_numpy()
            piece_counts += trie.value.expected_counts(
                words, weights, log_probabilities
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts_df = map_batches(
        count_partition, word_counts_df, "piece long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"], len(log_probabilities)
    )


def _word_score(
    word: Column, trie: Broadcast[PieceTrie], log_probabilities: np.ndarray
) -> Column:
    """Return the log10 of a word's marginal probability, or zero if the word is null."""

    def score_words(words: pa.Array) -> pa.Array:
        is_non_empty = byte_lengths(words) > 0
        scores = np.zeros(len(words))
        scores[is_non_empty] = trie.value.log_marginals(
            words.filter(is_non_empty), log_probabilities
        )
        return pa.array(scores / math.log(10))

    return map_texts(score_words, word, "double")


def _aggregate_frequent_words(
    frequent: Broadcast[pa.Table], texts: pa.Array
) -> pa.Array:
    words = DistinctWords.of(texts)
    lookup_table = frequent.value
    lookup_indices = pc.index_in(words.distinct, lookup_table["word"].cast(pa.string()))
    is_rare = np.asarray(lookup_indices.is_null())[words.index]
    rare_offsets = lengths_to_offsets(is_rare)[words.offsets]

    def sum_per_text(word_values: pa.ChunkedArray) -> np.ndarray:
        return row_sums(word_values.fill_null(0).to_numpy()[words.index], words.offsets)

    return to_struct_array(
        n_words=words.lengths,
        n_known=words.lengths - np.diff(rare_offsets),
        log_counts=sum_per_text(
            pc.log10(pc.add(lookup_table["count"].take(lookup_indices), SMOOTHING))
        ),
        score=sum_per_text(lookup_table["score"].take(lookup_indices)),
        rare=to_list_array(words.distinct.take(words.index[is_rare]), rare_offsets),
    )


def _aggregate_rare_words(
    partial_scores_df: DataFrame, model: LanguageModel
) -> DataFrame:
    rare_df = partial_scores_df.select("row", F.explode("rare").alias("word"))
    rare_df = join_on_keys(rare_df, model.words, ["word"], "left")
    unseen_word = F.when(F.col("count").isNull(), F.col("word"))
    rare_df = rare_df.withColumn(
        "new_score", _word_score(unseen_word, model.trie, model.log_probabilities)
    )
    return rare_df.groupBy("row").agg(
        F.count("count").alias("rare_n_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
            "rare_log_counts"
        ),
        F.sum(F.coalesce("score", "new_score")).alias("rare_score"),
    )
