"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
are filters that return input rows unchanged. `run` checkpoints each stage's output as Parquet in
the shared checkpoint directory, so losing an executor recomputes at most part of one stage.

Extra columns pass through the first four stages regardless of their names. Each text is evaluated
in full, and null text is treated as empty. Duplicate rows are retained until near-duplicate
removal. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.llm import bpe
from tablelift.llm.jobs import WORD_TOKENIZER, read_documents, read_table
from tablelift.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    is_accepted,
)
from tablelift.llm.mixing import sample_mixture, with_mixing_columns
from tablelift.llm.near_duplicates import drop_near_duplicates
from tablelift.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    build_toxicity_examples,
)
from tablelift.llm.vocabularies import vocabulary_path
from tablelift.workspace import IterationCheckpoints


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the corpus labels.

    If there are no labels, no documents are dropped.
    """
    model = fit_toxicity_model(
        build_toxicity_examples(docs, read_table(spark, sf_dir, "labels"))
    )
    return _unwrap_documents(
        score_toxicity(_wrap_documents(docs, "text"), model).filter(~F.col("is_toxic"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages declared in the corpus.

    Texts that are null, empty or contain no letters are dropped. If no document declares a
    language, all documents are dropped.
    """
    identified_df = identify_languages(
        _wrap_documents(docs, "text"), fit_language_identifier(docs)
    )
    return _unwrap_documents(identified_df.filter(is_accepted()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing across sources, languages and topics.

    Null counts as its own source, language or topic.
    """
    annotated_df = with_mixing_columns(
        _wrap_documents(docs, "doc_id", "text", "source", "lang")
    )
    return _unwrap_documents(sample_mixture(annotated_df).filter("sampled"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text of each document."""
    input_df = docs.select("doc_id", "lang", "source", "text")
    encoded_df = bpe.round_trip(input_df, vocabulary_path(WORD_TOKENIZER))
    return encoded_df.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_documents(spark, sf_dir)
    checkpoints = IterationCheckpoints(spark)
    for _, stage in STAGES:
        docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns plus the full row as a struct.

    Nesting the row prevents the operator's output from overwriting the original columns.
    """
    return docs.select(*input_columns, F.struct("*").alias("document"))


def _unwrap_documents(df: DataFrame) -> DataFrame:
    return df.select("document.*")
