import random
from itertools import cycle

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablelift.llm.jobs import WORD_TOKENIZER
from tablelift.llm.vocabularies import vocabulary_path
from tablelift.workspace import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import write_test_export

CLEAN = range(200)
TOXIC = range(200, 240)
NEAR_COPIES = range(300, 320)
IDS_WITHOUT_LETTERS = {1000, 1001, 1002, 1004, None}


def make_synthetic_rows():
    rng = random.Random(1)
    languages = zip(CLEAN, cycle(["north", "north", "south"]))
    rows = [
        (n, generate_prose(rng, 60, lang), lang, f"s{n % 7 // 5}")
        for n, lang in languages
    ]
    rows += [
        (
            n,
            f"{generate_prose(rng, 30)} you idiot {generate_prose(rng, 30)}",
            "north",
            "s0",
        )
        for n in TOXIC
    ]
    rows += [(n, f"{rows[n - 300][1]} more", *rows[n - 300][2:]) for n in NEAR_COPIES]
    return [*rows, rows[50], *make_edge_case_rows()]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each pipeline stage's output rows, keyed by stage name."""
    labelled_ids = [*CLEAN[::2], *TOXIC[::2]]
    labels = pa.table(
        {"doc_id": labelled_ids, "toxic": [int(n in TOXIC) for n in labelled_ids]}
    )
    corpus_dir = write_test_export(
        tmp_path_factory.mktemp("corpus"), {"labels": labels}
    )
    df = add_conflicting_columns(make_documents_df(spark, make_synthetic_rows()))
    results = {"input": df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, corpus_dir))
        results[name] = df.collect()
    return results


def ids(rows):
    return {row.doc_id for row in rows}


def test_filters_drop_targeted_documents_and_keep_clean_ones(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == set(TOXIC)
    assert ids(stages["toxicity"]) - ids(stages["language_id"]) >= IDS_WITHOUT_LETTERS
    assert ids(stages["language_id"]) - ids(stages["near_duplicates"]) == set(
        NEAR_COPIES
    )
    assert ids(stages["near_duplicates"]) >= set(CLEAN)
    assert len(ids(stages["near_duplicates"])) == len(stages["near_duplicates"])


def test_mixing_samples_smaller_source_at_higher_rate(stages):
    def compute_sampling_rate(source):
        snapshots = stages["near_duplicates"], stages["mixing"]
        before, after = (
            sum(row.source == source for row in rows) for rows in snapshots
        )
        return after / before

    assert 0 < compute_sampling_rate("s0") < compute_sampling_rate("s1")


def test_rows_are_unchanged_until_tokenization(stages):
    assert all(row in stages["input"] for row in stages["mixing"])
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    expected = {row.doc_id: tokenizer.encode(row.text).ids for row in stages["mixing"]}
    assert {row.doc_id: row.ids for row in stages["bpe"]} == expected


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    empty_labels = pa.table(
        {name: pa.array([], pa.int64()) for name in ("doc_id", "toxic")}
    )
    corpus_dir = write_test_export(
        tmp_path,
        {"documents": make_documents_df(spark, []).toArrow(), "labels": empty_labels},
    )
    assert (
        corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id", "ids", "n_tokens")
        .isEmpty()
    )
