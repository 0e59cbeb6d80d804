"""Expected results of the migration jobs, as DuckDB SQL queries built on `steps_sql`."""

from tablelift.jobs.steps_sql import (
    BLANKING_CTES,
    EXPORTED_DEFAULTS_CTES,
    EXPORTED_REGISTRY_CTES,
    EXPORTED_VIEWS_CTES,
    HOURLY_LEAVE_TYPES,
    NORMALIZED_USERS,
    PREPARED_REGISTRY_CTES,
    RENAMED_UNITS,
    RETIRED_MODELS,
    MODULE_FINALIZATION_CTES,
    STATEMENT_CTES,
)
from tablelift.jobs.views_sql import TARGETED_RECORDS_CTES

_OLD_MODULE_ID = "CASE WHEN id IN (SELECT id FROM ir_module_module) THEN id END"

# The last three steps run only if `configure_statements` succeeds.
_POST_CTES = f"""{EXPORTED_DEFAULTS_CTES}, {BLANKING_CTES}, {MODULE_FINALIZATION_CTES}, {STATEMENT_CTES},
final_modules AS (FROM settled_modules),
final_layouts AS (FROM blanked_layouts),
final_defaults AS (FROM configured_defaults),
final_links AS (FROM configured_links),
final_users AS (
    FROM ({NORMALIZED_USERS}) WHERE (FROM configured)
    UNION ALL FROM res_users WHERE NOT (FROM configured)
),
final_units AS (
    FROM ({RENAMED_UNITS}) WHERE (FROM configured)
    UNION ALL FROM uom_uom WHERE NOT (FROM configured)
),
final_leave_types AS (
    FROM ({HOURLY_LEAVE_TYPES}) WHERE (FROM configured)
    UNION ALL FROM hr_leave_type WHERE NOT (FROM configured)
)"""

_MIGRATION_CTES = f"{PREPARED_REGISTRY_CTES}, {EXPORTED_VIEWS_CTES}, {_POST_CTES}"

_LIST_MODULES_AND_REGISTRY = f"""
SELECT 'ir_module_module' AS table_name, {_OLD_MODULE_ID} AS row_id, NULL::BIGINT AS ref_id, name,
       state AS value
FROM final_modules
UNION ALL SELECT 'ir_model_data', id, res_id, name, model FROM registry
"""

LIST_ALL_TABLES = f"""{_LIST_MODULES_AND_REGISTRY}
UNION ALL SELECT 'ir_ui_view', id, inherit_id, name, arch_db FROM final_layouts
UNION ALL SELECT 'ir_model_fields', id, NULL, name, NULL FROM ir_model_fields
UNION ALL SELECT 'ir_default', id, field_id, NULL, json_value FROM final_defaults
UNION ALL SELECT 'res_groups_implied_rel', gid, hid, NULL, NULL FROM final_links
UNION ALL SELECT 'res_users', id, NULL, NULL, chatter_position FROM final_users
UNION ALL SELECT 'uom_uom', id, NULL, name, NULL FROM final_units
UNION ALL SELECT 'hr_leave_type', id, NULL, name, request_unit FROM final_leave_types
"""

MIGRATED_DATABASE = f"WITH {_MIGRATION_CTES} {LIST_ALL_TABLES}"

PREPARED_DATABASE = f"""
WITH {PREPARED_REGISTRY_CTES}, final_modules AS (FROM modules) {_LIST_MODULES_AND_REGISTRY}
"""

FINALIZED_DATABASE = f"""
WITH {EXPORTED_REGISTRY_CTES}, {EXPORTED_VIEWS_CTES}, {_POST_CTES} {LIST_ALL_TABLES}
"""

VIEWS_AFTER_VERSIONS = f"""
WITH {PREPARED_REGISTRY_CTES}, {TARGETED_RECORDS_CTES},
last_patches AS (
    SELECT * FROM aimed_records WHERE target_version IN ('10.0', '11.0', '12.0')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY target_version DESC, record_id DESC) = 1
),
layouts AS (
    SELECT id, if(record_id IS NULL, stored.arch_db, last_patches.arch_db) AS arch_db,
           target_version AS patched_by
    FROM ir_ui_view AS stored LEFT JOIN last_patches USING (id)
), {BLANKING_CTES}
SELECT * FROM blanked_layouts
"""

_CHANGE_LOG_CTES = f"""{_MIGRATION_CTES},
change_log(table_name, row_id, ref_id, name, change_kind, column_name, old_value, new_value) AS (
    SELECT 'ir_model_data', id, res_id, name, 'delete', NULL, model, NULL
    FROM ir_model_data WHERE model IN {RETIRED_MODELS}
    UNION ALL
    SELECT 'crm_tracking_campaign', id, NULL, name, 'delete', NULL, NULL, NULL
    FROM crm_tracking_campaign
    UNION ALL
    SELECT 'ir_module_module', NULL, NULL, name, 'insert', NULL, NULL, state
    FROM final_modules ANTI JOIN ir_module_module USING (id)
    UNION ALL
    SELECT 'res_groups_implied_rel', gid, hid, NULL, 'insert', NULL, NULL, NULL FROM new_links
    UNION ALL
    SELECT 'ir_default', NULL, field_id, NULL, 'insert', NULL, NULL, json_value FROM new_defaults
    UNION ALL
    SELECT 'ir_module_module', id, NULL, b.name, 'update', 'state', a.state, b.state
    FROM ir_module_module a JOIN final_modules b USING (id) WHERE a.state IS DISTINCT FROM b.state
    UNION ALL
    SELECT 'ir_ui_view', id, b.inherit_id, b.name, 'update', 'arch_db', a.arch_db, b.arch_db
    FROM ir_ui_view a JOIN final_layouts b USING (id) WHERE a.arch_db IS DISTINCT FROM b.arch_db
    UNION ALL
    SELECT 'ir_default', id, b.field_id, NULL, 'update', 'json_value', a.json_value, b.json_value
    FROM ir_default a JOIN final_defaults b USING (id)
    WHERE a.json_value IS DISTINCT FROM b.json_value
    UNION ALL
    SELECT 'res_users', id, NULL, NULL, 'update', 'chatter_position',
           a.chatter_position, b.chatter_position
    FROM res_users a JOIN final_users b USING (id)
    WHERE a.chatter_position IS DISTINCT FROM b.chatter_position
    UNION ALL
    SELECT 'uom_uom', id, NULL, b.name, 'update', 'name', a.name, b.name
    FROM uom_uom a JOIN final_units b USING (id) WHERE a.name IS DISTINCT FROM b.name
    UNION ALL
    SELECT 'hr_leave_type', id, NULL, b.name, 'update', 'request_unit',
           a.request_unit, b.request_unit
    FROM hr_leave_type a JOIN final_leave_types b USING (id)
    WHERE a.request_unit IS DISTINCT FROM b.request_unit
),
change_counts AS (
    SELECT table_name,
           count(*) FILTER (change_kind = 'insert') AS inserted,
           count(*) FILTER (change_kind = 'update') AS updated,
           count(*) FILTER (change_kind = 'delete') AS deleted,
           any_value(rows_before) AS rows_before
    FROM (
        SELECT 'ir_module_module' AS table_name, count(*) AS rows_before FROM ir_module_module
        UNION ALL SELECT 'ir_model_data', count(*) FROM ir_model_data
        UNION ALL SELECT 'ir_ui_view', count(*) FROM ir_ui_view
        UNION ALL SELECT 'ir_model_fields', count(*) FROM ir_model_fields
        UNION ALL SELECT 'ir_default', count(*) FROM ir_default
        UNION ALL SELECT 'res_groups_implied_rel', count(*) FROM res_groups_implied_rel
        UNION ALL SELECT 'res_users', count(*) FROM res_users
        UNION ALL SELECT 'uom_uom', count(*) FROM uom_uom
        UNION ALL SELECT 'hr_leave_type', count(*) FROM hr_leave_type
        UNION ALL SELECT 'crm_tracking_campaign', count(*) FROM crm_tracking_campaign
    ) LEFT JOIN change_log USING (table_name)
    GROUP BY table_name
)"""

CHANGE_LOG = f"WITH {_CHANGE_LOG_CTES} SELECT * FROM change_log"

CHANGES_PER_TABLE = f"""
WITH {_CHANGE_LOG_CTES}
SELECT table_name, rows_before, rows_before + inserted - deleted AS rows_after,
       inserted, updated, deleted, table_name = 'crm_tracking_campaign' AS dropped
FROM change_counts
"""

# Only the modules table is modified twice: step 4 also updates the rows inserted by step 1.
CHANGES_PER_STEP = f"""
WITH {_CHANGE_LOG_CTES}
SELECT step_no, step_name, table_name,
       CASE WHEN step_no < 5 OR (FROM configured) THEN 'committed'
            WHEN step_no = 5 THEN 'failed' ELSE 'skipped' END AS status,
       if(step_no = 4, 0, counts.inserted) AS inserted,
       CASE step_no WHEN 1 THEN 0 WHEN 4 THEN counts.updated + counts.inserted
                    ELSE counts.updated END AS updated,
       deleted
FROM (VALUES (1, 'seed_modules', 'ir_module_module'),
             (2, 'purge_deprecated', 'ir_model_data'),
             (2, 'purge_deprecated', 'crm_tracking_campaign'),
             (3, 'blank_unported_views', 'ir_ui_view'),
             (4, 'settle_module_states', 'ir_module_module'),
             (5, 'configure_statements', 'res_groups_implied_rel'),
             (5, 'configure_statements', 'ir_default'),
             (6, 'normalize_user_preference', 'res_users'),
             (7, 'rename_unit', 'uom_uom'),
             (8, 'set_leave_unit', 'hr_leave_type')) AS steps(step_no, step_name, table_name)
JOIN change_counts AS counts USING (table_name)
"""

PREFERENCES_PER_SNAPSHOT = f"""
SELECT 0 AS snapshot_no, 'res_users' AS table_name, id, chatter_position AS value FROM res_users
UNION ALL SELECT unnest([1, 2]), 'res_users', id, chatter_position FROM ({NORMALIZED_USERS})
UNION ALL SELECT unnest([0, 1]), 'uom_uom', id, name FROM uom_uom
UNION ALL SELECT 2, 'uom_uom', id, name FROM ({RENAMED_UNITS})
UNION ALL SELECT unnest([0, 1]), 'hr_leave_type', id, request_unit FROM hr_leave_type
UNION ALL SELECT 2, 'hr_leave_type', id, request_unit FROM ({HOURLY_LEAVE_TYPES})
"""
