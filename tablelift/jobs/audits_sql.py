"""DuckDB reference queries for the audit jobs."""

from tablelift.jobs.steps_sql import (
    EXPORTED_DEFAULTS_CTES,
    EXPORTED_REGISTRY_CTES,
    GROUP_CTES,
    RETIRED_MODELS,
    WIZARD_CTES,
)


def _column_extents_sql(table: str, numeric_columns: str = "", texts: str = "") -> str:
    aggregates = {name: (f"max({name})", "NULL") for name in numeric_columns.split()}
    aggregates.update(
        {name: ("NULL", f"max(length({name}))") for name in texts.split()}
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
                   count(*) FILTER ({name} IS NULL) AS null_count,
                   {max_number}::BIGINT AS max_number, {max_length}::BIGINT AS max_length
            FROM {table}"""
        for name, (max_number, max_length) in aggregates.items()
    )


def _duplicate_keys_sql(
    table: str, first_key: str, second_key: str, value_columns: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, {first_key}::VARCHAR AS key_1, {second_key}::VARCHAR AS key_2,
           count(*) AS row_count, count(DISTINCT row({value_columns})) > 1 AS conflicting
    FROM {table} GROUP BY {first_key}, {second_key} HAVING count(*) > 1"""


def _dangling_references_sql(table: str, column: str, parent_keys_sql: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
           count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL AND ({column} IN ({parent_keys_sql})) IS NOT TRUE
    GROUP BY {column}"""


REQUIRED_COLUMN_EXTENTS = " UNION ALL ".join(
    [
        _column_extents_sql("ir_module_module", "id", "name state"),
        _column_extents_sql("ir_model_data", "res_id", "module name model"),
        _column_extents_sql("ir_ui_view", "id", "arch_db"),
        _column_extents_sql("ir_model_fields", "id", "model name"),
        _column_extents_sql("ir_default", "id field_id", "json_value"),
        _column_extents_sql("res_groups_implied_rel", "gid hid"),
        _column_extents_sql("res_users", texts="chatter_position"),
        _column_extents_sql("uom_uom", "id", "name"),
        _column_extents_sql("hr_leave_type", texts="request_unit"),
    ]
)

PENDING_WORK = f"""
WITH {EXPORTED_DEFAULTS_CTES}, {WIZARD_CTES}
SELECT probe, probe IN (SELECT name FROM ir_module_module) AS found
FROM (VALUES ('database_cleanup'), ('base_technical_features'), ('account_financial_report'))
     AS helper(probe)
UNION ALL
SELECT 'pending_modules', count(*) > 0 FROM ir_module_module
WHERE state IN ('to install', 'to upgrade')
UNION ALL SELECT 'retired_entries', count(*) > 0 FROM ir_model_data WHERE model IN {RETIRED_MODELS}
UNION ALL SELECT 'wizard_defaults', count(*) > 0 FROM wizard_defaults
UNION ALL SELECT 'stray_defaults', count(*) > 0 FROM wizard_defaults WHERE setting IS NULL
UNION ALL SELECT 'other_positions', count(*) > 0 FROM res_users WHERE chatter_position <> 'sided'
UNION ALL
SELECT 'other_leave_units', count(*) > 0 FROM hr_leave_type
WHERE request_unit IS DISTINCT FROM 'hour'
"""

PREFLIGHT_FINDINGS = f"""
WITH {EXPORTED_REGISTRY_CTES}, {EXPORTED_DEFAULTS_CTES}, {GROUP_CTES}, {WIZARD_CTES}
SELECT 'stray_default' AS finding, id AS row_id, name AS detail, true AS blocking
FROM wizard_defaults WHERE setting IS NULL
UNION ALL SELECT 'missing_group', NULL, name, true FROM statement_groups WHERE candidates = 0
UNION ALL SELECT 'ambiguous_group', NULL, name, false FROM statement_groups WHERE candidates > 1
UNION ALL SELECT 'untyped_entry', id, module, false FROM registry WHERE model IS NULL
UNION ALL
SELECT 'unjudged_view', id, module, false FROM registry
WHERE model = 'ir.ui.view' AND module NOT IN (SELECT name FROM modules WHERE state IS NOT NULL)
UNION ALL SELECT 'null_position', id, login, false FROM res_users WHERE chatter_position IS NULL
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    [
        _duplicate_keys_sql("ir_model_data", "module", "name", "model, res_id"),
        _duplicate_keys_sql("ir_model_fields", "model", "name", "ttype, relation"),
        _duplicate_keys_sql("ir_default", "field_id", "user_id", "json_value"),
        _duplicate_keys_sql("res_groups_implied_rel", "gid", "hid", "gid"),
    ]
)

_GROUP_IDS = "SELECT res_id FROM ir_model_data WHERE model = 'res.groups'"

DANGLING_REFERENCES = " UNION ALL ".join(
    [
        _dangling_references_sql(
            "ir_model_data", "module", "SELECT name FROM ir_module_module"
        ),
        _dangling_references_sql(
            "ir_ui_view", "inherit_id", "SELECT id FROM ir_ui_view"
        ),
        _dangling_references_sql(
            "ir_default", "field_id", "SELECT id FROM ir_model_fields"
        ),
        _dangling_references_sql("ir_default", "user_id", "SELECT id FROM res_users"),
        _dangling_references_sql("res_groups_implied_rel", "gid", _GROUP_IDS),
        _dangling_references_sql("res_groups_implied_rel", "hid", _GROUP_IDS),
    ]
)
