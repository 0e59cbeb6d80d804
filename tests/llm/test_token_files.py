import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tablelift.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, read_table, stored_tokens
from tablelift.llm.token_files import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tablelift.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

END_TOKEN_ID = 0


def make_corpus_rows():
    rng = random.Random(1)
    fragments = [*"a9é.,  \n\u00a0\u2003", "'s", "<|endoftext|>"]
    rows = [(7 * n - 50, generate_prose(rng, n), "north") for n in range(120)]
    rows += [(2000 + n, "".join(rng.choices(fragments, k=12))) for n in range(300)]
    rows += [*make_edge_case_rows(), (2**62, "b"), (2**62, "a")]
    return rng.sample(rows, len(rows))


def build_expected_rows(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    expected = []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1])
    ):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_TOKEN_ID,
        ]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return expected


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "tokens")
    df = add_conflicting_columns(make_documents_df(spark, make_corpus_rows()))
    layout = StorageLayout(row_group_bytes=4096, page_rows=8)
    write_tokens(
        df,
        path,
        vocabulary_path(BYTE_TOKENIZER),
        END_TOKEN_ID,
        ["lang"],
        layout,
        shards=3,
    )
    return path


def iter_column_chunks(path, column_prefix):
    for file in Path(path, "tokens").glob("*.parquet"):
        footer = pq.read_metadata(file)
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            chunks = map(row_group.column, range(row_group.num_columns))
            yield from (
                chunk
                for chunk in chunks
                if chunk.path_in_schema.startswith(column_prefix)
            )


def test_token_ids_round_trip_in_document_order(spark, store):
    actual = read_tokens(spark, store)
    assert actual.filter("lang = 'north'").count() == 120
    expected = build_expected_rows(make_corpus_rows(), vocabulary_path(BYTE_TOKENIZER))
    assert actual.drop("lang").orderBy("start").collect() == expected


def test_files_have_small_row_groups_dictionary_encoding_and_page_indexes(store):
    id_chunks = list(iter_column_chunks(store, "ids"))
    assert len(id_chunks) > 3 and any(
        "RLE_DICTIONARY" in chunk.encodings for chunk in id_chunks
    )
    assert all(chunk.has_offset_index for chunk in id_chunks)
    assert all(chunk.has_column_index for chunk in iter_column_chunks(store, "offset"))


def test_metadata_query_pushes_down_filter_and_prunes_token_column(spark, store):
    plan = get_physical_plan(
        read_tokens(spark, store).filter("doc_id = 20").select("n_tokens", "lang")
    )
    assert "EqualTo(doc_id,20)" in plan and "ids#" not in plan


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (700, 705), (5000, 80_000), (10**6, 10**7)]
)
def test_reads_arbitrary_token_range(spark, store, start, stop):
    expected_rows = build_expected_rows(
        make_corpus_rows(), vocabulary_path(BYTE_TOKENIZER)
    )
    stream = [token for *_, ids in expected_rows for token in ids]
    actual = read_token_range(spark, store, start, stop).orderBy("start").collect()
    assert [token for row in actual for token in row.ids] == stream[start:stop]
    assert all(
        row.ids == stream[row.start : row.start + row.n_tokens] for row in actual
    )


def test_round_trip_with_delta_encoding_and_word_tokenizer(spark, output):
    tokenizer_path = vocabulary_path(WORD_TOKENIZER)
    df = make_documents_df(spark, make_corpus_rows())
    write_tokens(
        df, output, tokenizer_path, END_TOKEN_ID, layout=StorageLayout("delta")
    )
    assert all(
        "DELTA_BINARY_PACKED" in chunk.encodings
        for chunk in iter_column_chunks(output, "ids")
    )
    actual = read_tokens(spark, output).orderBy("start").collect()
    assert actual == build_expected_rows(make_corpus_rows(), tokenizer_path)


def test_tokenizer_with_multiword_tokens_encodes_unsplit_texts(spark, tmp_path, output):
    tokenizer_path = str(tmp_path / "own.json")
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_TOKENIZER))
    tokenizer.add_tokens(["again and"])
    tokenizer.save(tokenizer_path)
    write_tokens(
        make_documents_df(spark, make_edge_case_rows()),
        output,
        tokenizer_path,
        END_TOKEN_ID,
    )
    actual = read_tokens(spark, output).orderBy("start").collect()
    assert actual == build_expected_rows(make_edge_case_rows(), tokenizer_path)


def test_empty_store_can_be_read_but_not_overwritten(spark, output):
    args = (
        make_documents_df(spark, []),
        output,
        vocabulary_path(BYTE_TOKENIZER),
        END_TOKEN_ID,
    )
    write_tokens(*args)
    assert (
        read_tokens(spark, output).isEmpty()
        and read_token_range(spark, output, 0, 9).isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(*args)
    with pytest.raises(ValueError, match="shard"):
        write_tokens(*args, metadata=["Shard"])


def test_job_reads_offsets_and_checksums_from_files(spark, data_dir, output):
    corpus_dir = str(data_dir / "sf0.001")
    rows = read_table(spark, corpus_dir, "documents").collect()
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in build_expected_rows(rows, vocabulary_path(BYTE_TOKENIZER))
    ]
    assert (
        stored_tokens(spark, corpus_dir, output).orderBy("start").collect() == expected
    )
