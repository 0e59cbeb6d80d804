"""Expected results of the cleanup and rename jobs, as DuckDB SQL queries."""

from tablelift.jobs.steps_sql import PURGED_REGISTRY


def _rename_model_sql(column: str) -> str:
    return f"""CASE {column} WHEN 'contact.card' THEN 'party.card'
        WHEN 'goods.measure' THEN 'goods.article' WHEN 'goods.article' THEN 'goods.ware'
        WHEN 'staff.absence' THEN 'staff.leave' ELSE {column} END AS {column}"""


RENAMED_MODELS = f"""
SELECT 'ir_model_fields' AS table_name, id, {_rename_model_sql("model")}, {_rename_model_sql("relation")}
FROM ir_model_fields
UNION ALL SELECT 'ir_model_data', id, {_rename_model_sql("model")}, NULL FROM ir_model_data
UNION ALL SELECT 'ir_ui_view', id, {_rename_model_sql("model")}, NULL FROM ir_ui_view
"""

REGISTRY_CONTENT_CHANGES = f"""
SELECT module, name, model, res_id,
       count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
FROM (
    SELECT module, name, model, res_id, false AS is_after FROM ir_model_data
    UNION ALL SELECT module, name, {_rename_model_sql("model")}, res_id, true FROM ({PURGED_REGISTRY})
)
GROUP BY ALL HAVING count_before <> count_after
"""

MERGED_FIELDS = """
WITH replacements AS (
    SELECT id AS old_id, min(id) OVER (PARTITION BY model, name) AS new_id
    FROM ir_model_fields WHERE model IS NOT NULL AND name IS NOT NULL
    QUALIFY old_id <> new_id
)
SELECT 'ir_default' AS table_name, id, coalesce(new_id, field_id) AS ref_id
FROM ir_default LEFT JOIN replacements ON old_id = field_id
UNION ALL
SELECT 'ir_model_data', id, if(model = 'ir.model.fields', coalesce(new_id, res_id), res_id)
FROM ir_model_data LEFT JOIN replacements ON old_id = res_id
UNION ALL
SELECT 'ir_model_fields', id, NULL FROM ir_model_fields ANTI JOIN replacements ON old_id = id
"""

WITHOUT_UNINSTALLED_VIEWS = """
WITH RECURSIVE doomed(id) AS (
    SELECT stored.id
    FROM ir_ui_view AS stored
    JOIN ir_model_data AS entry ON entry.model = 'ir.ui.view' AND entry.res_id = stored.id
    LEFT JOIN ir_module_module AS m ON m.name = entry.module
    GROUP BY stored.id HAVING count(*) = count(*) FILTER (state = 'uninstalled')
    UNION
    SELECT child.id FROM doomed JOIN ir_ui_view AS child ON child.inherit_id = doomed.id
)
SELECT 'ir_ui_view' AS table_name, id, inherit_id AS ref_id
FROM ir_ui_view ANTI JOIN doomed USING (id)
UNION ALL
SELECT 'ir_model_data', id, res_id FROM ir_model_data
WHERE (model = 'ir.ui.view' AND res_id IN (FROM doomed)) IS NOT TRUE
"""

REGISTRY_WITHOUT_ORPHANS = """
SELECT * FROM ir_model_data
WHERE CASE model
    WHEN 'ir.ui.view' THEN res_id IN (SELECT id FROM ir_ui_view)
    WHEN 'ir.model.fields' THEN res_id IN (SELECT id FROM ir_model_fields)
    WHEN 'res.users' THEN res_id IN (SELECT id FROM res_users)
    WHEN 'uom.uom' THEN res_id IN (SELECT id FROM uom_uom)
    WHEN 'hr.leave.type' THEN res_id IN (SELECT id FROM hr_leave_type)
    WHEN 'crm.tracking.campaign' THEN res_id IN (SELECT id FROM crm_tracking_campaign)
    ELSE true END
"""

DEFAULTS_WITH_FIELD_AND_USER = """
SELECT * FROM ir_default
WHERE field_id IN (SELECT id FROM ir_model_fields)
  AND (user_id IS NULL OR user_id IN (SELECT id FROM res_users))
"""

CASCADE_OUTCOMES = """
SELECT * FROM (VALUES
    ('crm_tracking_campaign', 'dropped', NULL),
    ('crm_tracking_medium', 'absent', NULL),
    ('crm_tracking_source', 'absent', NULL),
    ('campaign_names', 'dropped', NULL),
    ('campaign_refs', 'dropped', NULL),
    ('ir_model_data', 'kept', (SELECT count(*) FROM ir_model_data)),
    ('res_users', 'kept', (SELECT count(*) FROM res_users)),
    ('group_refs', 'kept', (SELECT count(*) FROM ir_model_data WHERE model = 'res.groups')),
    ('active_users', 'kept', (SELECT count(*) FROM res_users WHERE active))
) AS outcomes(object_name, outcome, row_count)
"""
