"""DuckDB SQL for the expected result of each migration step, plus fragments for multi-step runs.

Constants whose names end in `_CTES` are lists of common table expressions. They read `modules`,
`registry`, `layouts`, `fields` and `defaults`, which the enclosing query must define.
"""

RETIRED_MODELS = (
    "('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source')"
)

SEEDED_MODULES = """
SELECT * FROM ir_module_module
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM ir_module_module) + n AS id, name, 'to install' AS state
FROM (VALUES ('database_cleanup', 3), ('base_technical_features', 2),
             ('account_financial_report', 1)) AS helper(name, n)
WHERE name NOT IN (SELECT name FROM ir_module_module)
"""

PURGED_REGISTRY = f"""
SELECT * FROM ir_model_data WHERE model IS NULL OR model NOT IN {RETIRED_MODELS}
"""

EXPORTED_REGISTRY_CTES = (
    "modules AS (FROM ir_module_module), registry AS (FROM ir_model_data)"
)
PREPARED_REGISTRY_CTES = (
    f"modules AS ({SEEDED_MODULES}), registry AS ({PURGED_REGISTRY})"
)
EXPORTED_DEFAULTS_CTES = (
    "fields AS (FROM ir_model_fields), defaults AS (FROM ir_default)"
)
EXPORTED_VIEWS_CTES = "layouts AS (FROM ir_ui_view)"

BLANKING_CTES = """
unported AS (
    SELECT DISTINCT res_id AS id
    FROM registry JOIN modules ON registry.module = modules.name
    WHERE model = 'ir.ui.view' AND state <> 'installed' AND res_id IS NOT NULL
),
blanked_layouts AS (
    SELECT * REPLACE (if(id IN (FROM unported), '<data/>', arch_db) AS arch_db) FROM layouts
)"""

MODULE_FINALIZATION_CTES = """
settled_modules AS (
    SELECT * REPLACE (if(state IN ('to install', 'to upgrade'), 'installed', state) AS state)
    FROM modules
)"""

GROUP_CTES = """
statement_groups AS (
    SELECT wanted.name, min(res_id) AS id, count(DISTINCT res_id) AS candidates
    FROM (VALUES ('account', 'group_account_invoice'),
                 ('partner_statement', 'group_activity_statement'),
                 ('partner_statement', 'group_outstanding_statement')) AS wanted(module, name)
    LEFT JOIN registry ON registry.module = wanted.module AND registry.name = wanted.name
                      AND model = 'res.groups'
    GROUP BY wanted.name
),
statement_links AS (
    SELECT DISTINCT invoicing.id AS gid, implied.id AS hid
    FROM statement_groups AS invoicing JOIN statement_groups AS implied
      ON invoicing.name = 'group_account_invoice' AND implied.name <> invoicing.name
    WHERE (SELECT count(id) FROM statement_groups) = 3
)"""

WIZARD_CTES = """
wizard_fields AS (
    SELECT id AS field_id, model, name,
           CASE name WHEN 'aging_type' THEN '"days"'
                     WHEN 'show_aging_buckets' THEN 'true'
                     WHEN 'filter_partners_non_due' THEN 'false'
                     WHEN 'filter_negative_balances' THEN 'false' END AS setting
    FROM fields
    WHERE model IN ('statement.common.wizard', 'activity.statement.wizard',
                    'outstanding.statement.wizard')
),
wizard_defaults AS (SELECT id, name, setting FROM defaults JOIN wizard_fields USING (field_id))"""

STATEMENT_CTES = f"""{GROUP_CTES}, {WIZARD_CTES},
configured AS (
    SELECT EXISTS (FROM statement_links)
           AND NOT EXISTS (FROM wizard_defaults WHERE setting IS NULL) AS succeeded
),
new_links AS (
    SELECT * FROM statement_links WHERE (FROM configured)
    EXCEPT SELECT gid, hid FROM res_groups_implied_rel
),
new_defaults AS (
    SELECT field_id, setting AS json_value FROM wizard_fields
    WHERE setting IS NOT NULL AND (FROM configured) AND NOT EXISTS (FROM wizard_defaults)
),
configured_links AS (SELECT gid, hid FROM res_groups_implied_rel UNION ALL FROM new_links),
configured_defaults AS (
    SELECT id, field_id,
           if((FROM configured), coalesce(setting, json_value), json_value) AS json_value
    FROM defaults LEFT JOIN wizard_fields USING (field_id)
    UNION ALL BY NAME FROM new_defaults
)"""

LIST_LINKS_AND_DEFAULTS = """
SELECT 'res_groups_implied_rel' AS table_name, gid AS row_id, hid AS ref_id, NULL AS json_value
FROM configured_links
UNION ALL SELECT 'ir_default', id, field_id, json_value FROM configured_defaults
"""

BLANKED_VIEWS = f"""
WITH {EXPORTED_REGISTRY_CTES}, {EXPORTED_VIEWS_CTES}, {BLANKING_CTES} SELECT * FROM blanked_layouts
"""

FINALIZED_MODULES = f"WITH {EXPORTED_REGISTRY_CTES}, {MODULE_FINALIZATION_CTES} SELECT * FROM settled_modules"

CONFIGURED_STATEMENTS = f"""
WITH {EXPORTED_REGISTRY_CTES}, {EXPORTED_DEFAULTS_CTES}, {STATEMENT_CTES} {LIST_LINKS_AND_DEFAULTS}
"""

NORMALIZED_USERS = """
SELECT * REPLACE (CASE WHEN chatter_position IS NOT NULL THEN 'sided' END AS chatter_position)
FROM res_users
"""

RENAMED_UNITS = "SELECT * REPLACE (if(id = 1, 'PCE', name) AS name) FROM uom_uom"

HOURLY_LEAVE_TYPES = "SELECT * REPLACE ('hour' AS request_unit) FROM hr_leave_type"
