import pytest

from tablelift import DataError
from tablelift.operators.upserts import (
    insert_if_absent,
    get_latest_per_key,
    merge,
    validate_candidates,
    update_else_insert,
    upsert,
)
from tests.support import to_multiset, make_df

KEY = ["field", "owner"]
VALUES_SCHEMA = "field bigint, owner bigint, value string"
STORED_ROWS = [(1, 10, None, "a"), (2, 10, None, "b"), (9, 11, 5, "c")]


@pytest.fixture
def table(spark):
    return make_df(spark, f"id bigint, {VALUES_SCHEMA}", STORED_ROWS)


@pytest.fixture
def source(spark):
    return make_df(
        spark,
        VALUES_SCHEMA,
        [(10, None, None), (10, 6, "same field"), (12, None, "new field")],
    )


def test_upsert_updates_all_matching_rows_and_inserts_new_keys(table, source):
    updated_rows = [(1, 10, None, None), (2, 10, None, None), STORED_ROWS[2]]
    inserted_rows = [(10, 10, 6, "same field"), (11, 12, None, "new field")]
    assert to_multiset(upsert(table, source, KEY, id_column="id")) == to_multiset(
        updated_rows + inserted_rows
    )


def test_existing_row_suppresses_all_inserts_in_its_batch(table, source):
    upserted_df = upsert(table, source, KEY, batch_by=["field"])
    assert to_multiset(upserted_df.filter("id IS NULL")) == to_multiset(
        [(None, 12, None, "new field")]
    )


def test_insert_if_absent_preserves_existing_rows(table, source):
    result_df = insert_if_absent(table, source, KEY)
    assert to_multiset(result_df) == to_multiset(
        [*STORED_ROWS, (None, 10, 6, "same field"), (None, 12, None, "new field")]
    )


def test_merge_does_not_reuse_deleted_row_ids(spark, table):
    changes = [(11, 5, None, True), (12, 1, "new", False), (13, 1, None, True)]
    changes = make_df(spark, f"{VALUES_SCHEMA}, gone boolean", changes)
    merged_df = merge(table, changes, KEY, delete_flag="gone", id_column="id")
    assert to_multiset(merged_df) == to_multiset([*STORED_ROWS[:2], (10, 12, 1, "new")])


@pytest.mark.parametrize("operator", [upsert, insert_if_absent])
def test_duplicate_source_keys_are_rejected(spark, table, operator):
    with pytest.raises(DataError, match=r"\(12, None\)"):
        operator(
            table,
            make_df(spark, VALUES_SCHEMA, [(12, None, "a"), (12, None, "b")]),
            KEY,
        )


def test_invalid_candidates_are_rejected_with_reason(spark):
    rows = [
        (1, 1, "copy"),
        (1, 1, "copy"),
        (2, None, "a"),
        (2, None, None),
        (None, 1, "a"),
    ]
    accepted_df, rejected_df = validate_candidates(
        make_df(spark, VALUES_SCHEMA, rows), KEY, required=["field"]
    )
    assert to_multiset(accepted_df) == to_multiset(rows[:1])
    reasons = ["conflicting_values", "conflicting_values", "missing_key"]
    assert to_multiset(rejected_df) == to_multiset(
        (*row, reason) for row, reason in zip(rows[2:], reasons)
    )


def test_get_latest_per_key_keeps_latest_row_with_null_value(spark):
    df = make_df(
        spark,
        "k int, at int, value string",
        [(1, 2, None), (1, 1, "a"), (1, None, "b")],
    )
    assert to_multiset(get_latest_per_key(df, ["k"], ["at"])) == to_multiset(
        [(1, 2, None)]
    )


def test_update_else_insert_skips_all_inserts_if_any_key_matches(table, source):
    updated_df = update_else_insert(table, source, KEY)
    assert to_multiset(updated_df) == to_multiset(
        [(1, 10, None, None), (2, 10, None, None), STORED_ROWS[2]]
    )
    inserted_df = update_else_insert(table, source.filter("value IS NOT NULL"), KEY)
    assert inserted_df.count() == len(STORED_ROWS) + 2
