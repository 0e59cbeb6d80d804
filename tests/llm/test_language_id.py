import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablelift.llm import language_id
from tablelift.llm.ftrl import Ftrl, fit_temperature, compute_logits, softmax
from tablelift.llm.jobs import document_languages, read_table
from tablelift.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    is_accepted,
)
from tablelift.llm.training import SparseRows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["north"] * 600 + ["south"] * 60 + ["east"] * 15
    rows = [
        (n, generate_prose(rng, 30, language), language)
        for n, language in enumerate(languages)
    ]
    labelled_edge_cases = [
        (doc_id, text, "north") for doc_id, text in make_edge_case_rows()
    ]
    df = make_documents_df(spark, [*rows, *labelled_edge_cases, (2000, "no label")])
    return fit_language_identifier(add_conflicting_columns(df), max_rows=90)


@pytest.mark.parametrize("block", [2, 1000])
def test_ngrams_are_counted_per_text_regardless_of_block_size(monkeypatch, block):
    monkeypatch.setattr(language_id, "_BLOCK", block)
    texts = ["Abab, ÉÉ!", "", "1 2", "вива вива\n\U0001f600", "a"]
    actual = language_id.ngram_counts(pa.array(texts))
    for index, normalized in enumerate(
        [" abab  éé  ", "", "", " вива вива \U0001f600 ", " a "]
    ):
        ngrams = (
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        expected = Counter(ngram for ngram in ngrams if ngram.strip())
        assert sorted(actual.take(np.array([index])).values) == sorted(
            expected.values()
        )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=600)
    columns = np.column_stack((labels, rng.integers(3, 200, size=600))).ravel()
    features = SparseRows(np.arange(601) * 2, columns, np.ones(1200), 200)
    weights = Ftrl(l1=2.0).fit(features, labels, 3)
    assert (compute_logits(features, weights).argmax(axis=1) == labels).all()
    assert np.flatnonzero(weights.any(axis=0)).tolist() == [0, 1, 2]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    rng = random.Random(3)
    rows = [
        (n, generate_prose(rng, 12, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), model)
    assert predictions_df.filter(
        "lang_pred = lang AND score BETWEEN 0.5 AND 1"
    ).count() == len(rows)
    assert predictions_df.filter(is_accepted(languages=["east"])).count() == 20


def test_texts_without_letters_are_undetermined(spark, model):
    actual = identify_languages(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_rows())), model
    ).collect()
    undetermined = [(row.text, row.score) for row in actual if row.lang_pred == "und"]
    assert undetermined == [
        (text, 0) for text in (None, "", " \t\r\n\x0b\x0c", "12 345 !?", None)
    ]
    assert len(actual) == len(make_edge_case_rows()) and actual[3] == actual[-2]
    assert all(0 <= row.score <= 1 and row.draw == {"mine": "draw"} for row in actual)


def test_model_without_labels_predicts_undetermined(spark):
    unlabelled_df = make_documents_df(spark, [(1, "some words")])
    model = fit_language_identifier(unlabelled_df)
    assert identify_languages(unlabelled_df, model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    predictions_df = document_languages(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    correct = [
        row.lang_pred == row.lang for row in predictions_df.filter("held_out").collect()
    ]
    assert len(correct) > 200 and sum(correct) > 0.97 * len(correct)
