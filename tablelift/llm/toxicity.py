"""Multi-label toxicity classification with a classifier chain over words and stems.

A feature is a whole word or a word prefix, so inflections and compounds of a known word also match.
Each feature has two values: presence, which is independent of text length, and density, which
distinguishes frequent use from an incidental occurrence.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.llm.arrays import (
    bounded_slices,
    byte_lengths,
    from_lists,
    row_indices,
    to_struct_array,
)
from tablelift.llm.chains import ClassifierChain, LogisticLearner
from tablelift.llm.frames import with_struct_fields
from tablelift.llm.tasks import SLICE_BYTES, map_batches, map_texts, sanitize_text
from tablelift.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    fit_on_executor,
    sample_labelled_documents,
)
from tablelift.llm.words import DistinctWords
from tablelift.workspace import IterationCheckpoints

# Keywords used to derive category labels when only a binary toxicity label is available.
CATEGORY_KEYWORDS = {
    "insult": ("idiot", "moron", "stupid", "fool", "dumb", "imbecile", "jerk", "loser"),
    "degradation": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "garbage",
        "worthless",
        "disgusting",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "hurt", "destroy"),
}
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Fraction of a text's words at which a feature's density value saturates at 1.
SATURATION_DENSITY = 0.02
# Presence is scaled down so that regularization favours it only where density is insufficient.
PRESENCE_VALUE = 0.1
# Minimum log-likelihood ratio for selecting a feature, corresponding to p = 0.0001.
MIN_LOG_LIKELIHOOD_RATIO = 15.1
# Minimum effect size. For common words, even a weak association is statistically significant.
MIN_ODDS_RATIO = 4

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain and its selected features. The last category is overall toxicity."""

    categories: tuple[str, ...]
    features: pa.Array
    chain: ClassifierChain


def build_toxicity_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DataFrame:
    """Sample up to `max_rows` labelled ids, returning `text`, category labels and `toxic`.

    A toxic text belongs to every category in `CATEGORY_KEYWORDS` for which it contains a keyword.
    Null labels, null ids and labels with no matching document are ignored. Rows are deduplicated.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")

    def derive_label(keywords: Sequence[str]) -> Column:
        has_keyword = F.coalesce("text", F.lit("")).rlike(
            rf"(?i)\b({'|'.join(keywords)})"
        )
        return ((F.col("toxic").cast("int") > 0) & has_keyword).cast("int")

    category_cols = [
        derive_label(keywords).alias(name)
        for name, keywords in CATEGORY_KEYWORDS.items()
    ]
    return sample_labelled_documents(documents, valid_labels, max_rows).select(
        "text", *category_cols, "toxic"
    )


def fit_toxicity_model(
    examples: DataFrame,
    max_features: int = 2000,
    num_folds: int = 4,
    learner: LogisticLearner = LogisticLearner(),
) -> ToxicityModel:
    """Train a classifier chain on a bounded sample of labelled texts.

    The sample typically comes from `sample_labelled_documents` or `build_toxicity_examples`. Every
    column other than `text` is a category with 0/1 labels, chained in column order. Null labels are
    ignored. A category with no examples is never predicted, so a model trained on an empty sample
    flags nothing as toxic. Uses the `max_features` features most associated with any category.
    """
    categories = tuple(name for name in examples.columns if name != "text")
    labels = F.array(
        *[(F.col(name).cast("int") > 0).cast("double") for name in categories]
    )
    examples = examples.select(
        sanitize_text("text").alias("text"), labels.alias("labels")
    )
    with IterationCheckpoints(examples.sparkSession) as checkpoints:
        sample = checkpoints.advance(examples)
        features = _select_features(sample, len(categories), max_features)

        def featurize(texts: pa.Array) -> pa.Array:
            return _extract_features(texts, features).to_arrow()

        def fit(table: pa.Table) -> ClassifierChain:
            table = table.sort_by("draw")
            label_matrix = from_lists(table["labels"])[0].reshape(-1, len(categories))
            return ClassifierChain.fit(
                SparseRows.from_arrow(table, 2 * len(features)),
                label_matrix,
                num_folds,
                learner,
            )

        sample = sample.withColumn("draw", F.xxhash64("text", "labels"))
        sample = with_struct_fields(
            sample, map_texts(featurize, "text", SPARSE_ROW_SCHEMA)
        ).drop("text")
        return ToxicityModel(categories, features, fit_on_executor(fit, sample))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a `<category>_score` column per category, and `is_toxic` (last score >= `threshold`).

    A null or empty text scores the same as a text with no matching features. Rows are scored
    independently, so there is no shuffle and duplicate rows get identical results.
    """
    score_cols = [f"{category}_score" for category in model.categories]

    def score(texts: pa.Array) -> pa.Array:
        probabilities = model.chain.predict(_extract_features(texts, model.features))
        return to_struct_array(**dict(zip(score_cols, probabilities.T)))

    scores = map_texts(
        score, "text", ", ".join(f"`{name}` double" for name in score_cols)
    )
    return with_struct_fields(documents, scores).withColumn(
        "is_toxic", F.col(score_cols[-1]) >= threshold
    )


def _generate_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words with surrounding punctuation trimmed and a space appended, then their stems."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
    yield pc.binary_join_element_wise(normalized, " ", "")
    word_lengths = pc.utf8_length(normalized)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, stem_length)
        yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _extract_features(texts: pa.Array, features: pa.Array) -> SparseRows:
    """Build a sparse matrix with two columns per feature: presence and density."""
    words = DistinctWords.of(texts)
    width = max(len(features), 1)
    word_to_text = row_indices(words.lengths)
    matches = []
    for form in _generate_word_forms(words.distinct):
        feature_idx = pc.index_in(form, features).fill_null(-1).to_numpy()
        match_idx = np.flatnonzero((feature_idx >= 0).take(words.index))
        matches.append(
            word_to_text[match_idx] * width + feature_idx[words.index[match_idx]]
        )
    flat_idx, counts = np.unique(np.concatenate(matches), return_counts=True)
    text_idx, feature_idx = np.divmod(flat_idx, width)
    density = np.minimum(1, counts / (SATURATION_DENSITY * words.lengths[text_idx]))
    return SparseRows(
        2 * np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        np.column_stack((2 * feature_idx, 2 * feature_idx + 1)).ravel(),
        np.column_stack((np.full(len(flat_idx), PRESENCE_VALUE), density)).ravel(),
        2 * len(features),
    )


def _select_features(
    sample: DataFrame, n_categories: int, max_features: int
) -> pa.Array:
    """Select the word forms most associated with a category by Dunning's log-likelihood ratio."""
    count_cols = [
        f"{prefix}_{i}" for i in range(n_categories) for prefix in ("inside", "outside")
    ]

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = from_lists(batch["labels"])[0].reshape(len(batch), -1)
            class_masks = np.stack((labels == 1, labels == 0), axis=2).reshape(
                len(batch), -1
            )
            for row_slice in bounded_slices(byte_lengths(batch["text"]), SLICE_BYTES):
                yield from _count_form_occurrences(
                    batch["text"][row_slice],
                    dict(zip(count_cols, class_masks[row_slice].T)),
                )

    schema = ", ".join(["form string", *(f"{name} double" for name in count_cols)])
    form_counts = map_batches(count_forms, sample, schema).groupBy("form")
    with IterationCheckpoints(sample.sparkSession) as checkpoints:
        form_counts, totals = checkpoints.advance_with(
            form_counts.agg(*[F.sum(name).alias(name) for name in count_cols]),
            *map(F.sum, count_cols),
        )
        llr_scores = [
            _log_likelihood_ratio(
                F.col(pos_col), F.col(neg_col), pos_total / (pos_total + neg_total)
            )
            for pos_col, neg_col, pos_total, neg_total in zip(
                count_cols[::2], count_cols[1::2], totals[::2], totals[1::2]
            )
            if pos_total and neg_total
        ]
        form_counts = form_counts.withColumn(
            "evidence", F.array_max(F.array(F.lit(0.0), *llr_scores))
        )
        significant = form_counts.filter(
            F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
        ).orderBy(F.desc("evidence"), "form")
        forms = [row.form for row in significant.limit(max_features).collect()]
    return pa.array(sorted(forms), pa.string())


def _count_form_occurrences(
    texts: pa.Array, class_masks: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Count occurrences of each word form per class. A word is counted at most once per text."""
    words = DistinctWords.of(texts.cast(pa.string()))
    text_idx, word_idx, _ = words.tally()
    word_counts = {
        name: np.bincount(word_idx, mask[text_idx], len(words.distinct)).astype(float)
        for name, mask in class_masks.items()
    }
    for form in _generate_word_forms(words.distinct):
        form_counts = pa.table({"form": form, **word_counts}).drop_null()
        totals = form_counts.group_by("form", use_threads=False).aggregate(
            [(name, "sum") for name in class_masks]
        )
        yield from totals.rename_columns(form_counts.column_names).to_batches()


def _log_likelihood_ratio(
    pos_count: Column, neg_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio, or null unless the odds ratio exceeds `MIN_ODDS_RATIO`."""
    pos_rate = F.try_divide(pos_count, pos_count + neg_count)
    neg_term = F.coalesce(
        neg_count * F.log((1 - pos_rate) / (1 - base_rate)), F.lit(0.0)
    )
    exceeds_min_odds = (
        pos_count * (1 - base_rate) > MIN_ODDS_RATIO * base_rate * neg_count
    )
    return F.when(
        exceeds_min_odds, 2 * (pos_count * F.log(pos_rate / base_rate) + neg_term)
    )
