"""DuckDB SQL for the expected results of the view jobs."""

from tablelift.jobs.steps_sql import (
    BLANKING_CTES,
    EXPORTED_REGISTRY_CTES,
    EXPORTED_VIEWS_CTES,
)

TARGETED_RECORDS_CTES = """
view_names AS (
    SELECT module, name, model, min(res_id) AS id FROM ir_model_data
    WHERE model = 'ir.ui.view' AND res_id IS NOT NULL GROUP BY ALL
),
aimed_records AS (
    SELECT id, record_id, target_version, arch_db
    FROM staged_records JOIN view_names USING (module, name, model)
)"""

_PATCHING_CTES = f"""{TARGETED_RECORDS_CTES},
winners AS (
    SELECT * FROM aimed_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1
),
patched AS (
    SELECT stored.* REPLACE (if(record_id IS NULL, stored.arch_db, winners.arch_db) AS arch_db)
    FROM ir_ui_view AS stored LEFT JOIN winners ON winners.id = stored.id
)"""

PATCHED_VIEWS = f"WITH {_PATCHING_CTES} SELECT * FROM patched"

LOADED_VIEWS = f"""
WITH {_PATCHING_CTES},
unregistered AS (
    SELECT module, name, arch_db
    FROM staged_records ANTI JOIN view_names USING (module, name, model)
    WHERE model = 'ir.ui.view' AND module IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY module, name ORDER BY record_id DESC) = 1
),
ids_in_use AS (
    SELECT id FROM ir_ui_view UNION ALL SELECT inherit_id FROM ir_ui_view
    UNION ALL SELECT res_id FROM ir_model_data WHERE model = 'ir.ui.view'
)
SELECT id, id AS old_id, name, arch_db, NULL AS new_module FROM patched
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ids_in_use) + row_number() OVER (ORDER BY module, name),
       NULL, name, arch_db, module
FROM unregistered
"""

UNPORTED_MODULES = """
WITH owned AS (
    SELECT DISTINCT module, stored.id, length(arch_db) AS body_length
    FROM ir_model_data AS entry JOIN ir_ui_view AS stored ON stored.id = entry.res_id
    WHERE entry.model = 'ir.ui.view'
),
in_use AS (
    SELECT id FROM owned
    WHERE module IN (SELECT name FROM ir_module_module WHERE state = 'installed')
)
SELECT m.name AS module, state, state IN ('to install', 'to upgrade') AS will_settle,
       (SELECT count(*) FROM ir_model_data AS entry WHERE entry.module = m.name) AS entry_count,
       count(owned.id) AS view_count,
       count(*) FILTER (owned.id IN (FROM in_use)) AS shared_view_count,
       coalesce(sum(body_length), 0)::BIGINT AS body_length
FROM ir_module_module AS m LEFT JOIN owned ON owned.module = m.name
WHERE state <> 'installed'
GROUP BY m.name, state
"""

BLANKED_VIEW_DESCENDANTS = f"""
WITH RECURSIVE {EXPORTED_REGISTRY_CTES}, {EXPORTED_VIEWS_CTES}, {BLANKING_CTES},
heirs(id, blanked_ancestor_id, hops) AS (
    SELECT id, id, 0 FROM layouts SEMI JOIN unported USING (id)
    UNION ALL
    SELECT child.id, blanked_ancestor_id, hops + 1
    FROM heirs JOIN layouts AS child ON child.inherit_id = heirs.id
    WHERE child.id NOT IN (FROM unported)
)
SELECT * FROM heirs WHERE hops > 0
"""

LOAD_ORDER = """
WITH RECURSIVE placed(id, status, root_id, depth) AS (
    SELECT id, if(inherit_id IS NULL, 'ok', 'missing_parent'),
           if(inherit_id IS NULL, id, NULL), if(inherit_id IS NULL, 0, NULL)
    FROM ir_ui_view WHERE inherit_id IS NULL OR inherit_id NOT IN (SELECT id FROM ir_ui_view)
    UNION ALL
    SELECT child.id, status, root_id, depth + 1
    FROM placed JOIN ir_ui_view AS child ON child.inherit_id = placed.id
)
SELECT id, coalesce(status, 'loop') AS status, root_id, depth
FROM ir_ui_view LEFT JOIN placed USING (id)
"""
