from pathlib import Path

import pyarrow as pa
import pytest

from tablelift import load_tables, migrate
from tablelift.jobs.audits import table_checksums
from tablelift.jobs.migration import migration_change_log, migration_rehearsal
from tablelift.operators.diff import diff_row_counts, diff_rows, summarize_changes
from tablelift.plans.post import blank_unported_views
from tablelift.reports.changes import build_change_log, summarize_module_changes
from tablelift.schema import GROUP_LINKS, SCHEMAS, UNITS_OF_MEASURE
from tests.small_database import TABLES
from tests.support import (
    make_arrow_table,
    to_multiset,
    write_test_export,
    make_df,
    get_join_input_schemas,
    get_scanned_files,
)

SCHEMA = "id bigint, a string, b string"
LONG_TEXT = "x" * 100_000


def test_diff_compares_all_columns_without_truncation(spark):
    before = [(1, None, "x"), (2, LONG_TEXT + "a"), (3, LONG_TEXT), (4, ""), (5,), (6,)]
    after = [
        (1, "x", None),
        (2, LONG_TEXT + "b"),
        (3, LONG_TEXT),
        (4, None),
        (5,),
        (7,),
        (8,),
    ]
    before = make_df(spark, SCHEMA, before)
    after = make_df(spark, SCHEMA, after)
    assert to_multiset(summarize_changes(before, after, ["id"])) == to_multiset(
        [(6, 7, 2, 3, 1)]
    )
    changes_df = diff_rows(before, after, ["id"])
    change_kinds_df = changes_df.selectExpr("coalesce(old.id, new.id)", "change_kind")
    expected = {
        1: "update",
        2: "update",
        4: "update",
        6: "delete",
        7: "insert",
        8: "insert",
    }
    assert to_multiset(change_kinds_df) == to_multiset(expected.items())


@pytest.mark.parametrize(
    ("after", "kinds", "states_read", "most_scans"),
    [
        ([(1, "a"), (2, "b")], [], [], 0),
        ([(1, "a")], ["delete"], ["before"], 2),
        ([(1, "a"), (2, "b"), (3, "c")], ["insert"], ["after"], 3),
        ([(1, "a"), (2, None)], ["update"], ["after", "before"], 4),
        ([(2, None)], ["delete", "update"], ["after", "before"], 4),
    ],
)
def test_diff_scans_only_snapshots_with_changed_rows(
    spark, tmp_path, after, kinds, states_read, most_scans
):
    snapshots = [
        load_tables(
            spark, write_test_export(tmp_path / name, {UNITS_OF_MEASURE: rows})
        )[UNITS_OF_MEASURE]
        for name, rows in (("before", [(1, "a"), (2, "b")]), ("after", after))
    ]
    changes_df = diff_rows(*snapshots, ["id"])
    assert sorted(row.change_kind for row in changes_df.collect()) == kinds
    scanned_dirs = sorted(
        Path(files[0]).parent.name for files in get_scanned_files(changes_df)
    )
    assert [name for name in scanned_dirs if name in ("before", "after")] == states_read
    assert len(scanned_dirs) <= most_scans


@pytest.mark.parametrize(
    ("before", "after", "expected"),
    [
        ([], [], []),
        (
            [(None, "a"), (1, None)],
            [],
            [("delete", None, None), ("delete", (1, None), None)],
        ),
        (
            [(None, "a")],
            [(None, "a")],
            [("delete", None, None), ("insert", None, None)],
        ),
        ([(1, "a"), (1, "a")], [], [("delete", (1, "a"), None)] * 4),
        (
            [(1, "a")],
            [(1, "a"), (1, "")],
            [("update", (1, "a"), (1, new)) for new in ("a", "")],
        ),
    ],
)
def test_diff_keeps_changes_with_null_or_duplicate_keys(spark, before, after, expected):
    snapshots = (
        make_df(spark, "id bigint, a string", rows) for rows in (before, after)
    )
    assert to_multiset(diff_rows(*snapshots, ["id"])) == to_multiset(expected)


def test_keyless_diff_counts_duplicate_rows(spark):
    before = make_df(spark, "a string", [(None,), (None,), (None,), ("",), ("same",)])
    after = make_df(spark, "a string", [(None,), ("",), ("",), ("same",)])
    assert to_multiset(diff_row_counts(before, after)) == to_multiset(
        [(None, 3, 1), ("", 1, 2)]
    )
    assert to_multiset(summarize_changes(before, after, [])) == to_multiset(
        [(5, 4, 1, 0, 2)]
    )
    assert to_multiset(diff_rows(before, after, [])) == to_multiset(
        [("delete", (None,), None), ("delete", (None,), None), ("insert", None, ("",))]
    )


def test_keyless_diff_handles_large_duplicate_counts(spark):
    duplicates_df = spark.range(250_001).selectExpr("1 AS a")
    assert diff_rows(duplicates_df.limit(0), duplicates_df, []).count() == 250_001


def test_column_missing_from_one_snapshot_is_treated_as_null(spark):
    before = make_df(spark, "id int, a string", [(1, "x"), (2, "x")])
    after = make_df(
        spark, "b string, a string, id bigint", [(None, "x", 1), ("new", "x", 2)]
    )
    assert to_multiset(summarize_changes(before, after, ["id"])) == to_multiset(
        [(2, 2, 0, 1, 0)]
    )


def test_export_checksums_differ_only_for_modified_table(spark, small_export, tmp_path):
    modified_tables = {name: rows[::-1] for name, rows in TABLES.items()}
    modified_tables["res_users"] = modified_tables["res_users"][1:]
    export_dirs = small_export, write_test_export(tmp_path, modified_tables)
    checksums = [
        set(table_checksums(spark, export_dir).collect()) for export_dir in export_dirs
    ]
    assert {row.table_name for row in checksums[0] ^ checksums[1]} == {"res_users"}


def test_map_comparison_ignores_entry_order(spark):
    schema = "id int, tags array<map<string, string>>"
    before = make_df(
        spark, schema, [(1, [[("a", "1"), ("b", "2")]]), (2, [[("a", None)], None])]
    )
    after = make_df(
        spark, schema, [(1, [[("b", "2"), ("a", "1")]]), (2, [None, [("a", None)]])]
    )
    assert to_multiset(
        diff_rows(before, after, ["id"]).select("new.id")
    ) == to_multiset([(2,)])
    assert to_multiset(summarize_changes(before, after, [])) == to_multiset(
        [(2, 2, 1, 0, 1)]
    )


def test_dry_run_and_change_log_support_map_and_dotted_columns(spark, tmp_path):
    def add_extra_columns(table):
        arrow_table = make_arrow_table(SCHEMAS[table], TABLES[table])
        labels = pa.array(
            [[("en", "x")]] * len(arrow_table), pa.map_(pa.string(), pa.string())
        )
        return arrow_table.append_column("labels", labels).append_column(
            "x.y", [["z"] * len(arrow_table)]
        )

    input_dir = write_test_export(
        tmp_path,
        {
            **TABLES,
            **{
                name: add_extra_columns(name)
                for name in (UNITS_OF_MEASURE, GROUP_LINKS)
            },
        },
    )
    counts = {
        row.table_name: row[3:6]
        for row in migration_rehearsal(spark, input_dir).collect()
    }
    assert (counts[UNITS_OF_MEASURE], counts[GROUP_LINKS]) == ((0, 1, 0), (2, 0, 0))
    change_log_df = migration_change_log(spark, input_dir).filter(
        f"table_name = '{UNITS_OF_MEASURE}'"
    )
    assert to_multiset(change_log_df.select("column_name", "new_value")) == to_multiset(
        [("name", "PCE")]
    )


def test_full_outer_join_inputs_exclude_view_bodies(
    spark, small_export, output, written_tables
):
    migrate(spark, small_export, output, [blank_unported_views])
    before = load_tables(spark, small_export)
    after = load_tables(spark, output)
    report_dfs = [
        build_change_log(before, after),
        summarize_module_changes(before, after),
    ]
    all_dfs = [*report_dfs, *(df for df, _ in written_tables)]
    join_schemas = [
        schema for df in all_dfs for schema in get_join_input_schemas(df, "FullOuter")
    ]
    assert join_schemas and not any("arch_db" in schema for schema in join_schemas)
