import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelift.llm import bpe, segments
from tablelift.llm.arrays import lengths_to_offsets
from tablelift.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, read_table, token_digests
from tablelift.llm.merges import MAX_SHORT_WORD_LENGTH, MergeTable
from tablelift.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

MERGE_RULES = [
    (0, 0, 3),
    (1, 2, 4),
    (3, 0, 5),
    (0, 1, 6),
    (3, 3, 7),
    (0, 4, 8),
    (7, 7, 9),
    (2, 3, 10),
]
FRAGMENTS = [
    *"ab 'sdt  \n\t\r\x0b\x1c\x00.,!9ÉΣİß中\u00a0\u0085\u2028\u2003\u3000\u0301",
    *("\U0001f600", "<|endoftext|>", "<|startoftext|>", " the", "ing", "a" * 70),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BpeCodec(Path(path).read_text())


def reference_bpe_merge(word):
    while True:
        candidates = [
            (rank, position)
            for rank, (left, right, _) in enumerate(MERGE_RULES)
            for position in range(len(word) - 1)
            if word[position : position + 2] == [left, right]
        ]
        if not candidates:
            return word
        rank, position = min(candidates)
        word = [*word[:position], MERGE_RULES[rank][2], *word[position + 2 :]]


def round_trip_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2))
        | st.lists(st.integers(0, 2), min_size=MAX_SHORT_WORD_LENGTH)
    )
)
def test_merges_lowest_rank_leftmost_pair_first_in_short_and_long_words(words):
    symbols = np.array([symbol for word in words for symbol in word], np.int32)
    ids, offsets = MergeTable(MERGE_RULES).apply(
        symbols, lengths_to_offsets([len(word) for word in words])
    )
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_bpe_merge(word) for word in words]


@settings(deadline=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    actual = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    assert list(actual) == [round_trip_with_library(library, text) for text in texts]


def test_full_cache_does_not_change_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(segments, "MEMORY_BYTES", 60)
    for text in ("one two three two", "four two five", "one five six"):
        assert codec.encode(pa.array([text])).to_pylist() == [
            round_trip_with_library(library, text)[0]
        ]


def test_edge_case_rows_round_trip_without_shuffle(spark, path, library):
    df = add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    for result_df in (bpe.round_trip(df, path), bpe.decode(bpe.encode(df, path), path)):
        actual = [(row.ids, row.decoded, row.fields) for row in result_df.collect()]
        assert actual == [
            (*round_trip_with_library(library, text), {"mine": "fields"})
            for _, text in make_edge_case_rows()
        ]
        assert "Exchange" not in get_physical_plan(result_df)
    assert bpe.round_trip(make_documents_df(spark, []), path).isEmpty()


def test_decode_skips_null_and_out_of_range_ids(spark, path, library):
    ids_df = make_df(
        spark, "ids array<long>", [(None,), ([],), ([300, None, -1, 2**40, 160],)]
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, path).collect()]
    assert decoded == ["", "", library.decode([300, 160])]


def test_rejects_tokenizer_with_unsupported_options(path):
    definition = json.loads(Path(path).read_text())
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(json.dumps(definition))


def test_token_digests_match_reference_for_every_document(spark, data_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    corpus_path = str(data_dir / "sf0.001")
    expected = set()
    for row in read_table(spark, corpus_path, "documents").collect():
        ids, decoded = round_trip_with_library(tokenizer, row.text)
        texts = (" ".join(map(str, ids)), decoded)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.add((row.doc_id, len(ids), *digests))
    assert set(token_digests(spark, corpus_path).collect()) == expected
