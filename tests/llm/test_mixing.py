import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelift.llm import mixing
from tablelift.llm.jobs import balanced_mixture
from tablelift.llm.mixing import (
    FixedShares,
    TemperedShares,
    sample_mixture,
    with_mixing_columns,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df, get_physical_plan

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "source": FixedShares({"web": 2, "books": 1, None: 1}),
    "lang": TemperedShares(0.5),
    "topic": FixedShares({"news": 0.5, "code": 0.5, "absent": 9}),
}


def make_skewed_rows():
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None, "spam"], [12, 2, 2, 1])[0]
        lang = rng.choices(["north", "south"], [4, 1] if source == "web" else [1, 1])[0]
        topic = rng.choices(["news", "code"], [3, 1] if lang == "north" else [1, 2])[0]
        rows.append((doc_id, source, lang, topic, rng.randint(1, 100)))
    return rows


def reference_raking_weights(rows, token_share):
    _, source, lang, topic, tokens = map(np.array, zip(*rows))
    tempered = {value: tokens[lang == value].sum() ** 0.5 for value in set(lang)}
    marginals = [
        (source, {"web": 2, "books": 1, None: 1}),
        (lang, tempered),
        (topic, {"news": 1, "code": 1}),
    ]
    weights = (source != "spam").astype(float)
    for values, shares in marginals * 100:
        for value, share in shares.items():
            target_tokens = token_share * tokens.sum() * share / sum(shares.values())
            weights[values == value] *= (
                target_tokens / (weights * tokens)[values == value].sum()
            )
    return weights


@pytest.mark.parametrize(
    "small_table_bytes", [1 << 20, 0], ids=["in one task", "by joins"]
)
def test_probabilities_satisfy_all_target_marginals(
    spark, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(mixing, "MAX_SMALL_TABLE_BYTES", small_table_bytes)
    rows = make_skewed_rows()
    mixture_df = sample_mixture(
        add_conflicting_columns(make_df(spark, SCHEMA, rows)), TARGETS, token_share=0.2
    )
    actual = mixture_df.orderBy("doc_id").collect()
    assert [row.probability for row in actual] == pytest.approx(
        reference_raking_weights(rows, 0.2), abs=1e-3
    )
    token_budget = 0.2 * sum(row.n_tokens for row in actual)
    for source, share in {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0}.items():
        sampled_tokens = sum(
            row.n_tokens for row in actual if row.sampled and row.source == source
        )
        assert sampled_tokens == pytest.approx(share * token_budget, rel=0.15)
    assert actual[0].cell == {"mine": "cell"} and actual[0].weight == {"mine": "weight"}


def test_rare_source_probability_is_capped_at_one(spark):
    rows = [(n, "web", None, None, 10) for n in range(99)] + [
        (99, "rare", None, None, 10)
    ]
    mixture_df = sample_mixture(
        make_df(spark, SCHEMA, rows), {"source": TemperedShares(0)}
    )
    probabilities = dict(mixture_df.select("source", "probability").collect())
    assert probabilities == {"web": pytest.approx(250 / 990), "rare": 1}


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = make_df(spark, SCHEMA, make_skewed_rows())

    def sample_ids(input_df, seed):
        return to_multiset(
            sample_mixture(input_df, {"lang": TemperedShares(1)}, seed=seed)
            .filter("sampled")
            .select("doc_id")
        )

    assert sample_ids(df, 1) == sample_ids(df.repartition(5), 1) != sample_ids(df, 2)


def test_edge_case_rows_get_valid_probabilities(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "MIT License. a = b"),
        (2, "write to a@b.example"),
    ]
    enriched_df = with_mixing_columns(make_documents_df(spark, rows))
    assert enriched_df.select("n_tokens", "topic").tail(4) == [
        (2, "general"),
        (1, "general"),
        (6, "legal"),
        (4, "contact"),
    ]
    null_counts_df = enriched_df.withColumn(
        "n_tokens", F.when(F.col("doc_id") > 1, F.col("n_tokens"))
    )
    assert (
        sample_mixture(null_counts_df)
        .filter("probability BETWEEN 0 AND 1 AND sampled IS NOT NULL")
        .count()
        == 12
    )
    assert sample_mixture(enriched_df.limit(0)).isEmpty()


def test_job_samples_half_of_tokens_without_python_udfs(spark, data_dir):
    mixture_df = balanced_mixture(spark, str(data_dir / "sf0.01"))
    expected_share = F.sum(F.col("n_tokens") * F.col("probability")) / F.sum("n_tokens")
    assert mixture_df.agg(F.count("*"), expected_share).first() == (
        1000,
        pytest.approx(0.5, abs=1e-3),
    )
    assert "Python" not in get_physical_plan(
        mixture_df
    ) and "Arrow" not in get_physical_plan(mixture_df)
