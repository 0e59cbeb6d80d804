"""Test migration step behavior that is not visible in the reports returned by the jobs."""

import pytest

from tablelift import DataError, SchemaError, load_tables, migrate, sql_step
from tablelift.jobs import defaults as default_jobs
from tablelift.jobs.migration import upgrade_all_modules
from tablelift.plans import post
from tablelift.plans.statements import configure_statements
from tablelift.schema import (
    DEFAULTS,
    FIELDS,
    GROUP_LINKS,
    MODULES,
    REGISTRY,
    SCHEMAS,
    VIEWS,
)
from tests.small_database import TABLES
from tests.support import to_multiset, make_df

UNRELATED_DEFAULT = (1, 106, 7, '"x"', None)


@pytest.fixture(scope="module")
def database(spark, small_export):
    return load_tables(spark, small_export)


def replace_table(database, table, rows):
    return database.with_tables({table: make_df(database.spark, SCHEMAS[table], rows)})


def test_blanking_misses_views_if_module_states_are_settled_first(database):
    def get_blanked_view_ids(db):
        views_df = post.blank_unported_views(db)[VIEWS]
        return {row.id for row in views_df.exceptAll(database[VIEWS]).collect()}

    assert get_blanked_view_ids(database) == {2, 3}
    assert get_blanked_view_ids(post.settle_module_states(database)) == {3}


def test_statement_defaults_are_inserted_when_no_wizard_default_exists(database):
    configured_db = configure_statements(
        replace_table(database, DEFAULTS, [UNRELATED_DEFAULT])
    )
    settings = {101: '"days"', 102: "true", 103: "false", 104: "false"}
    inserted_rows = [
        (field_id - 99, field_id, None, value, None)
        for field_id, value in settings.items()
    ]
    assert to_multiset(configured_db[DEFAULTS]) == to_multiset(
        [UNRELATED_DEFAULT, *inserted_rows]
    )
    assert to_multiset(configured_db[GROUP_LINKS]) == to_multiset(
        [*TABLES[GROUP_LINKS], (10, 11), (10, 12)]
    )


def test_existing_statement_default_is_updated_by_field_and_suppresses_inserts(
    database,
):
    existing_rows = [UNRELATED_DEFAULT, (106, 101, 7, '"months"')]
    configured_db = configure_statements(
        replace_table(database, DEFAULTS, existing_rows)
    )
    assert to_multiset(configured_db[DEFAULTS]) == to_multiset(
        [UNRELATED_DEFAULT, (106, 101, 7, '"days"', None)]
    )


def test_statement_step_reports_all_validation_errors(database):
    invalid_db = replace_table(
        database, DEFAULTS, [(1, 101, None, '"days"'), (2, 105, None, '"y"')]
    )
    invalid_db = invalid_db.with_tables(
        {REGISTRY: database[REGISTRY].filter("id <> 13")}
    )
    with pytest.raises(
        DataError, match="groups.*group_outstanding_statement.*fields.*date_end"
    ):
        configure_statements(invalid_db)


@pytest.mark.parametrize(
    ("job", "table", "columns", "expected"),
    [
        (
            default_jobs.merge_default_changes,
            "rejected_edits",
            ["change_id", "reason"],
            [(9, "unknown_kind"), (10, "unknown_kind"), (11, "missing_field")],
        ),
        (
            default_jobs.seed_edited_defaults,
            "rejected_candidates",
            ["field_id", "reason"],
            [(None, "missing_key")]
            + [(field_id, "conflicting_values") for field_id in (106, 107) * 2],
        ),
        (
            default_jobs.validate_default_values,
            "quarantine",
            ["id", "verdict"],
            [(2, "bad"), (4, "no_field")],
        ),
    ],
    ids=["edits", "candidates", "values"],
)
def test_rejected_rows_are_quarantined(
    spark, small_export, output, job, table, columns, expected
):
    job(spark, small_export, output)
    assert to_multiset(
        load_tables(spark, output)[table].select(*columns)
    ) == to_multiset(expected)


def test_upgrade_updates_fields_views_and_registry_of_installed_modules(
    spark, small_export, output
):
    report_df = upgrade_all_modules(spark, small_export, output)
    assert to_multiset(
        report_df.filter("version_before IS DISTINCT FROM version_after")
    ) == to_multiset(
        [
            ("account", "installed", "11.0.1.1", "12.0.1.1", 1, 1),
            ("d'orvan_tools", "installed", "9.0.2.3", "12.0.2.3", 0, 0),
        ]
    )
    upgraded_db = load_tables(spark, output)
    assert (
        upgraded_db[VIEWS].filter("id = 1").first().arch_db
        == '<list><field name="title"/></list>'
    )
    assert to_multiset(
        upgraded_db[FIELDS].filter("name = 'title'").select("id")
    ) == to_multiset([(108,)])
    assert upgraded_db[REGISTRY].filter("name = 'field_card__title'").count() == 2


def test_sql_step_binds_parameters_and_rejects_column_changes(
    spark, small_export, output
):
    queries = {
        MODULES: "SELECT * FROM {ir_module_module} WHERE name <> :name AND state IN ('installed')",
        REGISTRY: """
            SELECT entry.* FROM {ir_model_data} AS entry
            SEMI JOIN {ir_module_module} AS owner ON owner.name = module AND owner.name = :name
        """,
    }
    custom_step = sql_step("own", queries, {"name": "d'orvan_tools"})
    migrated_db = migrate(spark, small_export, output, [custom_step])
    assert to_multiset(migrated_db[MODULES].select("name")) == to_multiset(
        [("account",)]
    )
    assert to_multiset(migrated_db[REGISTRY].select("name")) == to_multiset(
        [("admin",)]
    )
    with pytest.raises(SchemaError, match="other columns"):
        sql_step("narrow", {MODULES: "SELECT id FROM {ir_module_module}"})(migrated_db)
