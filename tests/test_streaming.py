"""Test each stream across several micro-batches and a restart that replays the last batch."""

from functools import partial
from pathlib import Path

import pytest

from tablelift import load_tables
from tablelift.cli import main
from tablelift.schema import DEFAULT_CHANGES, DEFAULTS, STAGED_RECORDS, VIEWS
from tablelift.streaming import defaults, links, views, volume
from tablelift.streaming.feed import FileStreamSource
from tests.small_database import GROUP, TABLES, make_timestamp
from tests.support import to_multiset, write_rows


@pytest.fixture
def deliver(tmp_path, output):
    source = FileStreamSource(str(tmp_path / "feed"), files_per_batch=1)

    def run_with_restart(
        start_query, table, first_batch, second_batch, batch_after_restart
    ):
        write_rows(f"{source.path}/first.parquet", table, first_batch)
        write_rows(f"{source.path}/second.parquet", table, second_batch)
        start_query(source, output).awaitTermination()
        # Simulate a crash after batch 1 was written but before Spark committed it to the checkpoint.
        for commit_file in Path(output, "progress", "commits").glob("*1*"):
            commit_file.unlink()
        write_rows(f"{source.path}/third.parquet", table, batch_after_restart)
        start_query(source, output).awaitTermination()

    return run_with_restart


def test_late_and_duplicate_edits_do_not_overwrite_newer_edits(
    spark, small_export, output, deliver
):
    edits = TABLES[DEFAULT_CHANGES]
    stale_edits = [
        (20, make_timestamp(0), "set", 101, None, "0"),
        (21, make_timestamp(0), "unset", 106, None),
    ]
    start_query = partial(defaults.merge_defaults, spark, small_export)
    deliver(
        start_query, DEFAULT_CHANGES, edits[::2], edits[1::2], [*stale_edits, edits[3]]
    )
    assert to_multiset(defaults.read_current_defaults(spark, output)) == to_multiset(
        [
            (106, None, '"newer"', 1),
            (107, None, "2", 6),
            (107, 2, None, 5),
            (107, 3, " 1e3 ", None),
            (108, 1, "[]", None),
            (900, 1, "3", 7),
        ]
    )
    rejected_df = load_tables(spark, output)[defaults.REJECTED_EDITS]
    assert to_multiset(rejected_df.select("change_id")) == to_multiset(
        [(9,), (10,), (11,)]
    )


def test_published_defaults_reflect_all_edits_across_restarts(
    spark, small_export, tmp_path, output
):
    def publish_and_export(name, edits):
        feed_dir = tmp_path / "feed"
        export_dir = str(tmp_path / name)
        write_rows(feed_dir / f"{name}.parquet", DEFAULT_CHANGES, edits)
        merge_args = [
            "merge-defaults",
            "--input",
            small_export,
            "--feed",
            str(feed_dir),
        ]
        assert main([*merge_args, "--output", output]) == 0
        assert main(["publish-defaults", "--output", output]) == 0
        assert main(["export", "--input", output, "--output", export_dir]) == 0
        exported_db = load_tables(spark, export_dir)
        columns = ["field_id", "user_id", "json_value"]
        merged_df = exported_db[defaults.MERGED_DEFAULTS]
        assert to_multiset(exported_db[DEFAULTS].select(*columns)) == to_multiset(
            merged_df.select(*columns)
        )
        return {
            (row.field_id, row.user_id): row for row in exported_db[DEFAULTS].collect()
        }

    first = publish_and_export("first", TABLES[DEFAULT_CHANGES])
    assert (
        first[106, None] == (1, 106, None, '"newer"', make_timestamp(2, 30))
        and (101, None) not in first
    )
    second = publish_and_export(
        "second",
        [
            (30, make_timestamp(9), "unset", 106, None),
            (31, make_timestamp(0), "set", 101, None),
        ],
    )
    assert second == {key: row for key, row in first.items() if key != (106, None)}


def test_new_links_are_appended_exactly_once(spark, small_export, output, deliver):
    def make_request(record_id, target):
        return (
            record_id,
            "12.0",
            "account",
            "group_account_invoice",
            GROUP,
            None,
            *target,
        )

    activity_ref = ("partner_statement", "group_activity_statement")
    outstanding_ref = ("partner_statement", "group_outstanding_statement")
    deliver(
        partial(links.link_groups, spark, small_export),
        STAGED_RECORDS,
        [
            make_request(1, activity_ref),
            make_request(1, activity_ref),
            make_request(2, ("no", "such")),
        ],
        [make_request(3, activity_ref), make_request(4, (None, None))],
        [make_request(5, activity_ref), make_request(6, outstanding_ref)],
    )
    assert to_multiset(links.read_added_links(spark, output)) == to_multiset(
        [(10, 11), (10, 12)]
    )
    unresolved_df = load_tables(spark, output)[links.UNRESOLVED_REQUESTS]
    assert to_multiset(unresolved_df.select("record_id")) == to_multiset([(2,), (4,)])


def test_streamed_views_are_blanked_and_original_bodies_are_backed_up(
    spark, small_export, output, deliver
):
    rows = TABLES[VIEWS]
    deliver(
        partial(views.blank_views, spark, small_export),
        VIEWS,
        rows[:2],
        rows[2:5],
        rows[5:],
    )
    expected = [
        (
            (*row[:5], "<data/>", row[6], True, row[5])
            if row.id in (2, 3)
            else (*row, False, None)
        )
        for row in load_tables(spark, small_export, VIEWS)[VIEWS].collect()
    ]
    assert to_multiset(views.read_migrated_views(spark, output)) == to_multiset(
        expected
    )


def test_edits_are_deduplicated_and_counted_by_event_time_hour(
    spark, output, deliver, configure
):
    # In this time zone, 02:00-03:00 on the day of the edits falls in the DST gap.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    edits = TABLES[DEFAULT_CHANGES]
    late_edit = (20, make_timestamp(1, 59), "unset", 1)
    start_query = partial(volume.count_edits, spark)
    deliver(start_query, DEFAULT_CHANGES, edits[:6], edits[5:], [*edits, late_edit])
    assert to_multiset(volume.read_hourly_counts(spark, output)) == to_multiset(
        [
            (make_timestamp(1), 1, 1, 0),
            (make_timestamp(2), 1, 0, 0),
            (make_timestamp(3), 2, 1, 0),
            (make_timestamp(4), 2, 1, 0),
            (make_timestamp(5), 0, 0, 3),
        ]
    )
    assert "RocksDB" in Path(output, "progress", "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
