import random

import numpy as np
import pytest

from tablelift.llm.chains import ClassifierChain, LogisticLearner, predict_out_of_fold
from tablelift.llm.jobs import read_table, toxicity_scores
from tablelift.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    build_toxicity_examples,
)
from tablelift.llm.training import SparseRows, sample_labelled_documents, sigmoid
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic test terms. The last one has no category and is given a random suffix.
TOXIC_TERMS = {
    "insult": "Idiot!",
    "degradation": "vermin",
    "threat": "(destroy)",
    None: "grumbl{}",
}


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(
        offsets, columns, matrix[rows, columns].astype(float), matrix.shape[1]
    )


def generate_toxic_text(rng, category):
    return f"{generate_prose(rng, 20)} {TOXIC_TERMS[category].format(rng.randrange(10**6))} {generate_prose(rng, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_toxic_text(rng, category)
        for category in TOXIC_TERMS
        for _ in range(25)
    ]
    texts += [generate_prose(rng, 40) for _ in range(300)]
    labels = [(n, int(n < 100)) for n in range(400)] * 2 + [
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    df = add_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    return fit_toxicity_model(
        build_toxicity_examples(df, make_df(spark, LABELS_SCHEMA, [*labels, (9999, 1)]))
    )


def test_logistic_fit_minimizes_elastic_net_loss():
    rng = np.random.default_rng(1)
    matrix = rng.random((300, 12)) < 0.2
    labels = (rng.random(300) < sigmoid(matrix[:, :2] @ [3, -2] - 1)).astype(float)
    coefficients = LogisticLearner(l1=4, l2=0.1, tolerance=1e-7).fit(
        to_sparse_rows(matrix), labels
    )
    weights = coefficients[:-1]
    intercept = coefficients[-1]
    gradient = (
        matrix.T @ (sigmoid(matrix @ weights + intercept) - labels) + 0.1 * weights
    )
    is_nonzero = weights != 0
    assert is_nonzero[:2].all() and not is_nonzero.all()
    assert gradient[is_nonzero] == pytest.approx(
        -4 * np.sign(weights[is_nonzero]), abs=1e-2
    )
    assert (np.abs(gradient[~is_nonzero]) <= 4).all()


def test_chained_classifiers_use_earlier_probabilities():
    matrix = np.array([[0, 0], [0, 1], [1, 0], [1, 1]]).repeat(25, axis=0)
    and_labels = matrix.all(axis=1)
    xor_labels = matrix.sum(axis=1) == 1
    labels = np.column_stack((and_labels, xor_labels)).astype(float)
    labels[::7, 0] = np.nan
    chained = ClassifierChain.fit(
        to_sparse_rows(matrix), labels, 4, LogisticLearner()
    ).predict(to_sparse_rows(matrix))
    unchained = ClassifierChain.fit(
        to_sparse_rows(matrix), labels[:, 1:], 4, LogisticLearner()
    ).predict(to_sparse_rows(matrix))
    assert ((chained[:, 1] > 0.5) == xor_labels).all()
    assert unchained == pytest.approx(0.5, abs=0.05)


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = (np.arange(60) % 3 == 0).astype(float)
    one_hot = to_sparse_rows(np.eye(60))
    in_sample = ClassifierChain.fit(
        one_hot, labels[:, None], 4, LogisticLearner()
    ).predict(one_hot)[:, 0]
    assert ((in_sample > 0.5) == labels).all()
    assert np.ptp(predict_out_of_fold(one_hot, labels, 4, LogisticLearner())) < 0.01


def test_predicts_toxicity_and_category_for_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (0, generate_toxic_text(rng, category), category) for category in TOXIC_TERMS
    ]
    rows.append((0, generate_prose(rng, 5000)))
    *toxic_rows, clean_row = score_toxicity(
        make_documents_df(spark, rows), model
    ).collect()
    assert all(row.is_toxic for row in toxic_rows) and not clean_row.is_toxic
    for row in toxic_rows:
        predicted_categories = {
            name for name in model.categories[:-1] if row[f"{name}_score"] > 0.5
        }
        assert predicted_categories == {row.lang} - {None}


def test_edge_case_rows_are_not_toxic(spark, model):
    actual = score_toxicity(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_rows())), model
    ).collect()
    assert [(row.is_toxic, row.labels) for row in actual] == [
        (False, {"mine": "labels"})
    ] * 10
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_model_without_labels_predicts_non_toxic(spark):
    df = make_documents_df(spark, [(1, TOXIC_TERMS["insult"])])
    model = fit_toxicity_model(
        build_toxicity_examples(df, make_df(spark, LABELS_SCHEMA, []))
    )
    assert score_toxicity(df, model).select("toxic_score", "is_toxic").first() == (
        0,
        False,
    )


def test_sample_respects_row_limit_and_deduplicates_texts(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 0) for n in range(100)])
    distinct_rows, duplicate_rows = (
        [(n, template.format(n)) for n in range(100)] for template in ("{}", "copy")
    )
    assert (
        sample_labelled_documents(
            make_documents_df(spark, distinct_rows), labels_df, 7
        ).count()
        == 7
    )
    assert (
        sample_labelled_documents(
            make_documents_df(spark, duplicate_rows), labels_df, 7
        ).count()
        == 1
    )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    predictions_df = toxicity_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    outcomes = (
        predictions_df.filter("held_out").groupBy("toxic", "is_toxic").count().collect()
    )
    confusion_matrix = {(row.toxic, row.is_toxic): row["count"] for row in outcomes}
    assert confusion_matrix.get((1, False), 0) < 0.15 * confusion_matrix[1, True]
    assert confusion_matrix.get((0, True), 0) < 0.01 * confusion_matrix[0, False]
