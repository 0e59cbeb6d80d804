from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablelift import CommitError, SchemaError, StepFailed, load_tables, migrate, step
from tablelift.jobs.migration import migrate_through_versions
from tablelift.operators.mutations import update
from tablelift.plans.journal import read_journal
from tablelift.plans.post import normalize_user_preference, rename_unit, set_leave_unit
from tablelift.plans.repairs import rename_models
from tablelift.plans.step import combine_steps
from tablelift.schema import LEAVE_TYPES, UNITS_OF_MEASURE, USERS
from tests.small_database import TABLES
from tests.support import to_multiset, write_test_export, read_file_contents

both_units = combine_steps("both_units", rename_unit, set_leave_unit)


@step(changes=[USERS])
def deactivate_users(database):
    return database.with_tables({USERS: update(database[USERS], {"active": False})})


def fail_in_second_table(database):
    failing_assignment = {"name": F.raise_error("disk on fire")}
    failing_df = update(database[LEAVE_TYPES], failing_assignment, F.col("id") == 3)
    return rename_unit(database).with_tables({LEAVE_TYPES: failing_df})


def must_not_run(database):
    pytest.fail("a step ran that should not have")


@pytest.fixture
def source(tmp_path):
    return write_test_export(
        tmp_path / "input",
        {name: TABLES[name] for name in (USERS, UNITS_OF_MEASURE, LEAVE_TYPES)},
    )


def test_failed_step_is_atomic_and_restart_resumes_from_it(spark, source, output):
    input_before = read_file_contents(source)
    first, second, third = steps = [
        normalize_user_preference,
        both_units,
        deactivate_users,
    ]
    failing_step = replace(second, apply=fail_in_second_table)
    steps_with_failure = [first, failing_step, replace(third, apply=must_not_run)]
    with pytest.raises(StepFailed, match="(?s)'both_units' failed.*disk on fire"):
        migrate(spark, source, output, steps_with_failure, count_changes=True)

    committed_db = load_tables(spark, output)
    assert to_multiset(committed_db[UNITS_OF_MEASURE]) == to_multiset(
        load_tables(spark, source)[UNITS_OF_MEASURE]
    )
    assert committed_db[USERS].filter("chatter_position <> 'sided'").isEmpty()
    journal_df = read_journal(spark, output)
    assert to_multiset(
        journal_df.select("step_no", "table_name", "status", "updated")
    ) == to_multiset(
        [
            (1, USERS, "committed", 2),
            (2, UNITS_OF_MEASURE, "failed", 0),
            (2, LEAVE_TYPES, "failed", 0),
            (3, USERS, "skipped", 0),
        ]
    )
    assert journal_df.filter("error LIKE '%disk on fire%'").count() == 2

    migrated_db = migrate(
        spark, source, output, [replace(first, apply=must_not_run), second, third]
    )
    assert migrated_db[UNITS_OF_MEASURE].filter("name = 'PCE'").count() == 1
    assert to_multiset(read_journal(spark, output).select("status")) == to_multiset(
        [("committed",)] * 4
    )

    output_before = read_file_contents(output)
    migrate(
        spark,
        source,
        output,
        [replace(completed_step, apply=must_not_run) for completed_step in steps],
    )
    assert read_file_contents(output) == output_before
    assert read_file_contents(source) == input_before


def test_resume_rejects_different_steps_or_input(spark, source, small_export, output):
    migrate(spark, source, output, [rename_unit])
    with pytest.raises(CommitError, match="other steps.*rename_unit"):
        migrate(spark, source, output, [set_leave_unit, rename_unit])
    with pytest.raises(CommitError, match="was made from"):
        migrate(spark, small_export, output, [rename_unit])


def test_fingerprint_ignores_mapping_order():
    original = rename_models({"a": "b", "c": "d"})
    reordered = rename_models({"c": "d", "a": "b"})
    assert original.fingerprint == reordered.fingerprint


def test_step_cannot_write_to_read_only_table(spark, source, output):
    with pytest.raises(StepFailed, match="must declare.*res_users"):
        migrate(
            spark,
            source,
            output,
            [replace(deactivate_users, changes=(), reads=[USERS])],
        )
    assert load_tables(spark, output)[USERS].filter("active").count() == 2


def test_empty_version_list_patches_no_views(spark, small_export):
    views_df = migrate_through_versions(spark, small_export, versions=())
    assert to_multiset(views_df.select("patched_by")) == to_multiset([(None,)] * 8)


def test_missing_table_fails_before_any_write(spark, tmp_path, output):
    source = write_test_export(
        tmp_path / "input", {UNITS_OF_MEASURE: TABLES[UNITS_OF_MEASURE]}
    )
    with pytest.raises(SchemaError, match=LEAVE_TYPES):
        migrate(spark, source, output, [rename_unit, set_leave_unit])
    assert not read_file_contents(output)


def test_step_can_depend_on_created_table_but_cannot_drop_undeclared_table(
    spark, source, output
):
    @step(reads=[UNITS_OF_MEASURE], creates=["backup"])
    def back_up(database):
        return database.with_tables({"backup": database[UNITS_OF_MEASURE]})

    @step(reads=["backup"])
    def drop_users(database):
        return database.drop([USERS])

    with pytest.raises(StepFailed, match="drop_users.*must declare.*res_users"):
        migrate(spark, source, output, [back_up, drop_users])
    assert set(load_tables(spark, output).tables) == {
        USERS,
        UNITS_OF_MEASURE,
        LEAVE_TYPES,
        "backup",
    }
