"""Compare every job expressible in SQL with DuckDB, on generated and handwritten datasets."""

import pytest

from tablelift.jobs import (
    audits_sql,
    defaults_sql,
    groups_sql,
    migration_sql,
    orders_sql,
    registry_sql,
    repairs_sql,
    steps_sql,
    upgrades_sql,
    views_sql,
)
from tablelift.jobs.catalog import JOBS
from tests.small_database import TABLES_MISSING_GROUP
from tests.support import (
    assert_equals_sql,
    write_test_export,
    get_physical_plan,
    run_cases,
)

EXPECTED_SQL = {
    "migrate_database": migration_sql.MIGRATED_DATABASE,
    "pre_migration": migration_sql.PREPARED_DATABASE,
    "post_migration": migration_sql.FINALIZED_DATABASE,
    "migrate_through_versions": migration_sql.VIEWS_AFTER_VERSIONS,
    "migration_rehearsal": migration_sql.CHANGES_PER_TABLE,
    "migration_step_log": migration_sql.CHANGES_PER_STEP,
    "migration_change_log": migration_sql.CHANGE_LOG,
    "snapshot_publish": migration_sql.PREFERENCES_PER_SNAPSHOT,
    "seed_modules": steps_sql.SEEDED_MODULES,
    "purge_deprecated": steps_sql.PURGED_REGISTRY,
    "blank_unported_views": steps_sql.BLANKED_VIEWS,
    "settle_module_states": steps_sql.FINALIZED_MODULES,
    "configure_statements": steps_sql.CONFIGURED_STATEMENTS,
    "normalize_user_preference": steps_sql.NORMALIZED_USERS,
    "rename_unit": steps_sql.RENAMED_UNITS,
    "set_leave_unit": steps_sql.HOURLY_LEAVE_TYPES,
    "module_upgrade_order": upgrades_sql.UPGRADE_ORDER,
    "registry_lookup": registry_sql.LOOKED_UP_ENTRIES,
    "record_owners": registry_sql.RECORD_OWNERS,
    "first_match": registry_sql.FIRST_MATCHES,
    "resolve_refs": registry_sql.RESOLVED_REFERENCES,
    "assign_ids": registry_sql.NUMBERED_NEW_NAMES,
    "move_entries": registry_sql.MOVED_ENTRIES,
    "unlock_shipped_entries": registry_sql.UNLOCKED_ENTRIES,
    "merge_default_changes": defaults_sql.MERGED_DEFAULTS,
    "upsert_by_row": defaults_sql.DEFAULTS_UPSERTED_BY_ROW,
    "upsert_by_batch": defaults_sql.DEFAULTS_UPSERTED_BY_FIELD,
    "seed_edited_defaults": defaults_sql.SEEDED_DEFAULTS,
    "fill_boolean_defaults": defaults_sql.FILLED_BOOLEAN_DEFAULTS,
    "validate_default_values": defaults_sql.VALIDATED_DEFAULTS,
    "legacy_default_update_audit": defaults_sql.MISDIRECTED_UPDATES,
    "statement_defaults": defaults_sql.STATEMENT_DEFAULTS,
    "encode_user_settings": defaults_sql.USER_SETTINGS_AS_JSON,
    "field_storage_types": defaults_sql.FIELD_STORAGE_TYPES,
    "patch_views": views_sql.PATCHED_VIEWS,
    "load_staged_views": views_sql.LOADED_VIEWS,
    "unported_module_report": views_sql.UNPORTED_MODULES,
    "blanked_view_descendants": views_sql.BLANKED_VIEW_DESCENDANTS,
    "view_load_order": views_sql.LOAD_ORDER,
    "link_refs": groups_sql.LINKS_WITH_MISSING_ONES,
    "append_links": groups_sql.LINKS_WITH_ALL_REQUESTS,
    "implied_group_closure": groups_sql.IMPLIED_GROUPS,
    "implied_group_cycles": groups_sql.GROUP_CYCLES,
    "statement_access_gain": groups_sql.ACCESS_GAINED,
    "rename_models": repairs_sql.RENAMED_MODELS,
    "keyless_table_diff": repairs_sql.REGISTRY_CONTENT_CHANGES,
    "merge_duplicate_fields": repairs_sql.MERGED_FIELDS,
    "purge_uninstalled_views": repairs_sql.WITHOUT_UNINSTALLED_VIEWS,
    "purge_orphan_registry": repairs_sql.REGISTRY_WITHOUT_ORPHANS,
    "purge_dangling_defaults": repairs_sql.DEFAULTS_WITH_FIELD_AND_USER,
    "drop_tables_cascade": repairs_sql.CASCADE_OUTCOMES,
    "custom_step": orders_sql.OPEN_ORDERS_AND_LINES,
    "snapshot_scan": audits_sql.REQUIRED_COLUMN_EXTENTS,
    "pending_work_probe": audits_sql.PENDING_WORK,
    "migration_preflight": audits_sql.PREFLIGHT_FINDINGS,
    "duplicate_key_audit": audits_sql.DUPLICATE_KEYS,
    "dangling_reference_audit": audits_sql.DANGLING_REFERENCES,
}

GROUP_DEPENDENT_JOBS = (
    "configure_statements",
    "migrate_database",
    "migration_step_log",
    "migration_preflight",
    "statement_access_gain",
)

CASES = [(job, dataset) for job in EXPECTED_SQL for dataset in ("generated", "small")]
CASES += [(job, "without a group") for job in GROUP_DEPENDENT_JOBS]


@pytest.fixture(scope="module")
def folders(data_dir, small_export, tmp_path_factory):
    return {
        "generated": str(data_dir / "sf0.001"),
        "small": small_export,
        "without a group": write_test_export(
            tmp_path_factory.mktemp("refused"), TABLES_MISSING_GROUP
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(job, dataset):
        df = JOBS[job](spark, folders[dataset])
        return get_physical_plan(df), df.toArrow()

    return run_cases(request, run_job)


@pytest.mark.filterwarnings("ignore::tablelift.errors.RunIncomplete")
@pytest.mark.parametrize(("job", "dataset"), CASES)
def test_job_matches_reference_sql(results, folders, job, dataset):
    plan, actual = results[job, dataset].result()
    assert_equals_sql(actual, EXPECTED_SQL[job], folders[dataset])
    for unscalable_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "Window ",
    ):
        assert unscalable_operator not in plan
