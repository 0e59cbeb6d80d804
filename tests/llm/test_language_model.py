import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tablelift.llm.jobs import PIECE_VOCABULARY, lattice_likelihoods, read_table
from tablelift.llm.language_model import fit_language_model, score_documents
from tablelift.llm.lattice import PieceTrie, piece_probabilities
from tablelift.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
    split_words,
)

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"aa", b"aba", b"\xc3", b"\xa9", "é".encode()]
WEIGHTS = np.arange(1, len(PIECES) + 1) / 60
WORDS = ["a", "b", "ababa", "aaaaaaa", "abéa", "bb"]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(PIECE_VOCABULARY)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def reference_baseline_score(text, counts):
    tokens = [*split_words(text), None]
    total = counts.total() + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def count_tokens(texts):
    return Counter(token for text in texts for token in [*split_words(text), None])


def test_forward_algorithm_sums_over_all_segmentations():
    paths_per_word = [enumerate_segmentations(f" {word}".encode()) for word in WORDS]
    expected = [sum(WEIGHTS[path].prod() for path in paths) for paths in paths_per_word]
    actual = PieceTrie(PIECES).log_marginals(pa.array(WORDS), np.log(WEIGHTS))
    assert np.exp(actual) == pytest.approx(expected)


def test_expected_counts_weight_segmentations_by_posterior():
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        total = sum(WEIGHTS[path].prod() for path in paths)
        for path in paths:
            np.add.at(expected, path, count * WEIGHTS[path].prod() / total)
    actual = PieceTrie(PIECES).expected_counts(pa.array(WORDS), counts, np.log(WEIGHTS))
    assert actual == pytest.approx(expected)


def test_long_word_does_not_underflow():
    actual = PieceTrie(PIECES).log_marginals(pa.array(["b" * 70_000]), np.log(WEIGHTS))
    assert actual == pytest.approx(
        [math.log(WEIGHTS[0]) + 70_000 * math.log(WEIGHTS[2])]
    )


def test_vocabulary_is_normalized_and_has_byte_fallback(vocabulary):
    probabilities = piece_probabilities(Path(vocabulary).read_bytes())
    assert sum(probabilities.values()) == pytest.approx(1)
    assert (
        probabilities[b" the"] > probabilities[b" theory"] > probabilities[b"\xff"] > 0
    )


def test_scores_match_whether_words_are_broadcast_or_joined(spark, vocabulary):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_prose(rng, 40)) for doc_id in range(30)
    ] + make_edge_case_rows()
    train_rows = rows[5:-4]
    model = fit_language_model(
        make_documents_df(spark, train_rows), vocabulary, passes=1
    )
    counts = count_tokens(text for _, text in train_rows)

    def compute_log_marginal(text):
        words = pa.array(split_words(text), pa.string())
        log_marginals = model.trie.value.log_marginals(words, model.log_probabilities)
        return pytest.approx(
            (log_marginals.sum() + model.log_probabilities[-1]) / math.log(10)
        )

    expected = {
        doc_id: (*reference_baseline_score(text, counts), compute_log_marginal(text))
        for doc_id, text in rows
    }
    for broadcast_bytes in (1, 5000, 1 << 26):
        scored = add_conflicting_columns(make_documents_df(spark, rows))
        scored = score_documents(scored, model, broadcast_bytes).collect()
        assert len(scored) == len(rows)
        assert all(row[1:] == expected[row.doc_id] for row in scored)


def test_empty_training_set_falls_back_to_vocabulary_scores(spark, vocabulary):
    model = fit_language_model(make_documents_df(spark, []), vocabulary, passes=1)
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    df = make_documents_df(spark, [(1, "the end"), (2, "qzx vkq")])
    likely, unlikely = score_documents(df, model).orderBy("doc_id").collect()
    assert (likely.n_known, likely.base_score) == (0, 0)
    assert 0 > likely.score > unlikely.score


def test_job_trains_on_nine_folds_and_improves_held_out_likelihood(
    spark, data_dir, vocabulary
):
    corpus_dir = str(data_dir / "sf0.001")
    df = read_table(spark, corpus_dir, "documents")
    texts = dict(df.select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = count_tokens(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scored = lattice_likelihoods(spark, corpus_dir).collect()
    assert {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in scored
    } == {
        doc_id: reference_baseline_score(text, counts) for doc_id, text in texts.items()
    }
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored} == {counts.total()}

    untrained_model = fit_language_model(df.limit(0), vocabulary, passes=0)
    untrained_scores = score_documents(
        df.filter(df.doc_id.isin(held_out_ids)), untrained_model
    ).collect()
    assert sum(row.score for row in scored if row.held_out) > 0.9 * sum(
        row.score for row in untrained_scores
    )
