"""Expected results of the upgrade jobs, where they can be expressed in DuckDB SQL."""

UPGRADE_ORDER = """
WITH RECURSIVE needs AS (
    SELECT DISTINCT module_id, need.name, needed.id AS needed_id,
           state IS DISTINCT FROM 'installed' AS is_unmet
    FROM ir_module_module_dependency AS need
    LEFT JOIN ir_module_module AS needed ON needed.name = need.name
    WHERE need.name IS NOT NULL
),
reached(id, other) AS (
    SELECT id, id FROM ir_module_module
    UNION
    SELECT id, needed_id FROM reached JOIN needs ON module_id = other WHERE needed_id IS NOT NULL
),
on_circle AS (SELECT module_id FROM needs JOIN reached ON id = needed_id AND other = module_id),
troubles AS (
    SELECT id, min(name) FILTER (is_unmet) AS blocked_by,
           bool_or(other IN (FROM on_circle)) AS loops
    FROM reached LEFT JOIN needs ON module_id = other
    GROUP BY id
),
walks(id, other, hops) AS (
    SELECT id, id, 0 FROM troubles WHERE blocked_by IS NULL AND NOT loops
    UNION
    SELECT id, needed_id, hops + 1 FROM walks JOIN needs ON module_id = other
),
waves AS (SELECT id, max(hops) AS wave FROM walks GROUP BY id)
SELECT id, name,
       CASE WHEN blocked_by IS NOT NULL THEN 'blocked' WHEN loops THEN 'loop' ELSE 'ready' END
           AS status,
       wave, blocked_by
FROM ir_module_module JOIN troubles USING (id) LEFT JOIN waves USING (id)
WHERE state = 'installed'
"""
