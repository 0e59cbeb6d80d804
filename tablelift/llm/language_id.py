"""Language identification using sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.functions.literals import map_value
from tablelift.llm.arrays import code_points, to_struct_array, row_sums, run_starts
from tablelift.llm.frames import with_struct_fields
from tablelift.llm.ftrl import Ftrl, fit_temperature, compute_logits, softmax
from tablelift.llm.tasks import map_batches, map_texts, sanitize_text, text_slices
from tablelift.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    fit_on_executor,
    sample_labelled_documents,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
CALIBRATION_FRACTION = 0.2

_NUM_FEATURES = 1 << FEATURE_BITS
_BLOCK = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and whitespace to a space, as they carry little language signal.
_ASCII_FOLDING = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Only features with a non-zero weight are stored."""

    languages: tuple[str, ...]
    inverse_frequencies: np.ndarray
    places: (
        np.ndarray
    )  # Maps each feature to its column of `weights`; the last column is all zero.
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        features = tf_idf(texts, self.inverse_frequencies)
        remapped = SparseRows(
            features.offsets,
            self.places[features.columns],
            features.values,
            features.width,
        )
        return softmax(compute_logits(remapped, self.weights) / self.temperature)


def fit_language_identifier(
    documents: DataFrame, max_rows: int = 6000, learner: Ftrl = Ftrl()
) -> LanguageIdentifier:
    """Train a language classifier on the documents whose `lang` is not null.

    Document frequencies are computed over all labelled documents. The weights and the temperature
    are fitted on disjoint splits of a sample of at most `max_rows` ids, which is deduplicated and
    roughly balanced across languages. Rows with a null id are not sampled.
    """
    labelled_df = documents.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull()
    )
    language_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    frequencies = _document_frequencies(labelled_df)
    idf = (1 + np.log((1 + sum(language_counts.values())) / (1 + frequencies))).astype(
        np.float32
    )

    class_size = map_value(F.col("lang"), language_counts)
    sample = sample_labelled_documents(
        labelled_df, labelled_df.select("doc_id", "lang"), max_rows, class_size
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return tf_idf(texts, idf).to_arrow()

    sample = sample.withColumn("draw", F.xxhash64("text", "lang"))
    sample = with_struct_fields(
        sample, map_texts(extract_features, "text", SPARSE_ROW_SCHEMA, _BLOCK)
    ).drop("text")
    return fit_on_executor(partial(_fit_on_sample, idf, learner), sample)


def identify_languages(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, the most likely language of `text`, and `score`, its probability.

    Ties are broken alphabetically. A text that is null or contains no letters gets `und` and 0, as
    does every text if the model had no training data. Rows are scored independently, so there is
    no shuffle and duplicate rows produce duplicate results.
    """

    def predict(texts: pa.Array) -> pa.Array:
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        best_index = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        if model.languages:
            probabilities = model.probabilities(texts.filter(has_letter))
            best_index[has_letter], score[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*model.languages, UNDETERMINED]).take(best_index),
            score=score,
        )

    prediction = map_texts(predict, "text", "lang_pred string, score double", _BLOCK)
    return with_struct_fields(documents, prediction)


def is_accepted(
    min_score: float = 0.5, languages: Collection[str] | None = None
) -> Column:
    """Return whether a language was identified with at least `min_score`, among `languages` if set."""
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        is_confident
        if languages is None
        else is_confident & F.col("lang_pred").isin(*languages)
    )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of each lowercased text."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    joined = "".join(padded.to_pylist()).encode().translate(_ASCII_FOLDING).decode()
    # A key packs the text index into the high bits and the feature index into the low bits.
    # 32-bit keys sort twice as fast as 64-bit keys.
    key_type = np.uint32 if len(texts) < 1 << (32 - FEATURE_BITS) else np.uint64
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    owner = np.repeat(base_keys[:-1], pc.utf8_length(padded))

    keys = np.empty(0, key_type)
    counts = np.empty(0)
    block_length = 2 * _BLOCK
    for start in range(0, len(joined), block_length):
        span = slice(start, start + block_length + MAX_NGRAM_LENGTH - 1)
        new_keys, new_counts = _count_block_ngrams(
            code_points(joined[span]), owner[span], block_length
        )
        if start:
            new_keys, inverse = np.unique(
                np.concatenate((keys, new_keys)), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate((counts, new_counts)))
        keys, counts = new_keys, new_counts
    features = (keys & (_NUM_FEATURES - 1)).astype(np.intp)
    return SparseRows(np.searchsorted(keys, base_keys), features, counts, _NUM_FEATURES)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.columns]
    values /= np.repeat(
        np.sqrt(row_sums(values**2, counts.offsets)), np.diff(counts.offsets)
    )
    return SparseRows(counts.offsets, counts.columns, values, _NUM_FEATURES)


def _count_block_ngrams(
    characters: np.ndarray, owner: np.ndarray, block_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and counts of n-grams starting before `block_length`, skipping all-space ones."""
    is_non_space = characters != 0x20
    hashes = np.zeros_like(characters)
    has_non_space = np.zeros_like(is_non_space)
    keys = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(characters))):
        size = min(block_length, len(characters) - offset)
        last_chars = slice(offset, offset + size)
        hashes = (hashes[:size] ^ characters[last_chars]) * _HASH_MULTIPLIER
        has_non_space = has_non_space[:size] | is_non_space[last_chars]
        is_valid_ngram = has_non_space & (owner[:size] == owner[last_chars])
        keys.append((owner[:size] | hashes >> (32 - FEATURE_BITS))[is_valid_ngram])
    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def _document_frequencies(documents: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"], _BLOCK):
                np.add.at(doc_counts, ngram_counts(texts).columns, 1)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "found": doc_counts[doc_counts != 0],
            }
        )

    texts = documents.select(sanitize_text("text").alias("text"))
    partial_counts_df = map_batches(count_partition, texts, "feature long, found long")
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("found").alias("found"))
        .toArrow()
    )
    return np.bincount(totals["feature"].to_numpy(), totals["found"], _NUM_FEATURES)


def _fit_on_sample(
    idf: np.ndarray, learner: Ftrl, sample: pa.Table
) -> LanguageIdentifier:
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    feature_ids, features = SparseRows.from_arrow(sample, _NUM_FEATURES).compact()
    # Sort by content hash for a pseudo-random order that is independent of the input order.
    order = np.argsort(sample["draw"].to_numpy())
    calibration_rows, training_rows = np.split(
        order, [int(CALIBRATION_FRACTION * len(features))]
    )
    weights = learner.fit(features, labels, len(languages), among=training_rows)
    logits = (
        compute_logits(features.take(calibration_rows), weights)
        if len(calibration_rows)
        else np.empty((0, 0))
    )

    active_columns = np.flatnonzero(weights.any(axis=0))
    feature_to_column = np.full(_NUM_FEATURES, len(active_columns), np.int32)
    feature_to_column[feature_ids[active_columns]] = np.arange(len(active_columns))
    pruned_weights = np.pad(weights[:, active_columns], ((0, 0), (0, 1)))
    temperature = fit_temperature(logits, labels[calibration_rows])
    return LanguageIdentifier(
        tuple(languages), idf, feature_to_column, pruned_weights, temperature
    )
