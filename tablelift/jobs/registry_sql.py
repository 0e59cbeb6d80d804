"""Expected results of the registry jobs, as DuckDB SQL queries."""

LOOKED_UP_ENTRIES = """
SELECT id, module, name, model, res_id FROM ir_model_data
WHERE module IN ('account', 'partner_statement', 'd''orvan_tools', 'x'' OR ''1''=''1')
  AND model <> 'ir.model.fields'
"""

RECORD_OWNERS = """
WITH records(model, res_id, record_name) AS (
    SELECT 'ir.ui.view', id, name FROM ir_ui_view
    UNION ALL SELECT 'ir.model.fields', id, name FROM ir_model_fields
    UNION ALL SELECT 'res.users', id, login FROM res_users
    UNION ALL SELECT 'uom.uom', id, name FROM uom_uom
    UNION ALL SELECT 'hr.leave.type', id, name FROM hr_leave_type
)
SELECT entry.id AS registry_id, model, res_id, record_name, module, state
FROM ir_model_data AS entry
JOIN records USING (model, res_id)
JOIN ir_module_module AS m ON m.name = entry.module
"""

FIRST_MATCHES = """
SELECT module, model, name, res_id, id AS registry_id,
       count(*) OVER (PARTITION BY module, model, name) AS matches
FROM ir_model_data WHERE model IS NOT NULL AND res_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY module, model, name ORDER BY res_id, id) = 1
"""

RESOLVED_REFERENCES = """
SELECT record_id, module, model, name, min(res_id) AS res_id, count(DISTINCT res_id) AS candidates
FROM staged_records LEFT JOIN ir_model_data USING (module, model, name)
GROUP BY ALL
"""

NUMBERED_NEW_NAMES = """
SELECT module, name,
       (SELECT coalesce(max(id), 0) FROM ir_model_data)
           + row_number() OVER (ORDER BY module, name) AS id
FROM (
    SELECT module, name FROM staged_records WHERE module IS NOT NULL AND name IS NOT NULL
    EXCEPT SELECT module, name FROM ir_model_data
)
"""

MOVED_ENTRIES = """
SELECT * FROM ir_model_data WHERE module NOT IN ('velmor_stock', '__imported__')
UNION ALL
SELECT * REPLACE ('bedrock' AS module, module || '_' || name AS name, true AS noupdate)
FROM ir_model_data WHERE module IN ('velmor_stock', '__imported__')
"""

UNLOCKED_ENTRIES = """
SELECT * FROM ir_model_data ANTI JOIN staged_records USING (module, name, model)
UNION ALL BY NAME
SELECT * REPLACE (false AS noupdate)
FROM ir_model_data SEMI JOIN staged_records USING (module, name, model)
"""
