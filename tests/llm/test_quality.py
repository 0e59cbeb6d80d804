import random

import numpy as np
import pyarrow as pa
import pytest

from tablelift.llm.jobs import quality_scores, read_table
from tablelift.llm.quality import (
    STATISTICS,
    Gaussian,
    document_statistics,
    fit_quality_model,
    score_quality,
    compute_statistics,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def make_statistics_df(spark, rows):
    df = add_conflicting_columns(make_documents_df(spark, rows))
    return df.withColumn("statistics", document_statistics("text"))


def generate_document(rng, is_high_quality):
    """Generate clean prose, or a low-quality variant: uppercased, symbol-heavy, or repetitive."""
    text = generate_prose(rng, rng.randint(40, 200))
    corrupted = [
        text.upper(),
        text.replace(" ", " ## "),
        " ".join(text.split()[:6] * 20),
    ]
    return text if is_high_quality else rng.choice(corrupted)


def test_statistics_match_expected_counts():
    values = compute_statistics(
        pa.array(["", f"Go go, go #1\ngo go, go {'z' * 21}", ""])
    )
    assert not values[::2].any()
    ratios = np.sin(values[1]) ** 2
    actual = dict(
        zip(
            STATISTICS[1:], np.rint([*ratios[1:6] * (44 + 120), *ratios[6:] * (8 + 20)])
        )
    )
    assert values[1, 0] == pytest.approx(np.log(9))
    assert actual == {
        **{
            "capitals": 1,
            "digits": 1,
            "punctuation": 2,
            "symbols": 1,
            "line_breaks": 1,
        },
        **{"short_words": 7, "long_words": 1, "repeated_words": 4, "top_word": 3},
        "repeated_triples": 1,
    }


def test_gaussian_log_density_matches_closed_form():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    covariance = np.cov(points.T)
    distances = np.einsum(
        "ij,jk,ik->i", points - 1, np.linalg.inv(covariance), points - 1
    )
    expected = -(distances + np.log(np.linalg.det(covariance))) / 2
    assert Gaussian.of(np.ones(3), covariance).log_density(points) == pytest.approx(
        expected
    )


def test_separates_classes_that_differ_only_in_variance(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(800, len(STATISTICS))) * np.tile([[4], [1]], (400, 1))
    df = make_df(
        spark, "doc_id long, statistics array<double>", enumerate(points.tolist())
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(400)])

    def count_correct(pooling):
        scored_df = score_quality(df, fit_quality_model(df, labels_df, pooling))
        return scored_df.filter("doc_id >= 400 AND predicted = doc_id % 2").count()

    assert count_correct(pooling=0) > 390 and count_correct(pooling=1) < 260


def test_corrupted_texts_score_low_and_edge_cases_get_valid_scores(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_document(rng, n % 3)) for n in range(300)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 3 > 0)) for n in range(200)] * 2 + [
        (1000, None),
        (None, 1),
        (1001, 7),
    ]
    df = make_statistics_df(spark, rows)
    actual = score_quality(
        df, fit_quality_model(df, make_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert [row.predicted for row in actual[200:300]] == [
        int(n % 3 > 0) for n in range(200, 300)
    ]
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert actual[300].score == actual[301].score


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    df = make_statistics_df(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(df, make_df(spark, LABELS_SCHEMA, labels))
    scores = [row.score for row in score_quality(df, model).collect()]
    assert scores == pytest.approx([score] * 2)
    assert score_quality(make_statistics_df(spark, []), model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    predictions_df = quality_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    correct = [
        row.predicted == row.quality
        for row in predictions_df.filter("held_out").collect()
    ]
    assert len(correct) > 50 and sum(correct) > 0.95 * len(correct)
