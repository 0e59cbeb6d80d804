"""Expected results of the access group jobs, as DuckDB SQL queries."""

from tablelift.jobs.steps_sql import EXPORTED_REGISTRY_CTES, GROUP_CTES

REQUESTED_LINKS_CTES = """
group_names AS (
    SELECT module, name, min(res_id) AS id FROM ir_model_data
    WHERE model = 'res.groups' AND res_id IS NOT NULL GROUP BY ALL
),
requested AS (
    SELECT a.id AS gid, b.id AS hid
    FROM staged_records AS request
    JOIN group_names AS a ON a.module = request.module AND a.name = request.name
    JOIN group_names AS b ON b.module = request.ref_module AND b.name = request.ref_name
    WHERE request.model = 'res.groups'
),
missing_links AS (FROM requested EXCEPT SELECT gid, hid FROM res_groups_implied_rel)"""

LINKS_WITH_MISSING_ONES = f"""
WITH {REQUESTED_LINKS_CTES}
SELECT gid, hid, false AS added FROM res_groups_implied_rel
UNION ALL SELECT gid, hid, true FROM missing_links
"""

LINKS_WITH_ALL_REQUESTS = f"""
WITH {REQUESTED_LINKS_CTES}
SELECT gid, hid, false AS added FROM res_groups_implied_rel
UNION ALL SELECT gid, hid, true FROM requested
"""

# The recursion is capped at the number of reachable groups, which no shortest path can exceed.
_SHORTEST_PATHS_CTES = """
reach(gid, hid) AS (
    SELECT gid, hid FROM links
    UNION SELECT reach.gid, links.hid FROM reach JOIN links ON links.gid = reach.hid
),
walks(gid, hid, hops, longest) AS (
    SELECT gid, gid, 0, count(*) FROM reach GROUP BY gid
    UNION
    SELECT walks.gid, links.hid, hops + 1, longest
    FROM walks JOIN links ON links.gid = walks.hid WHERE hops < longest
),
shortest AS (SELECT gid, hid, min(hops) AS hops FROM walks WHERE gid <> hid GROUP BY ALL)"""

IMPLIED_GROUPS = f"""
WITH RECURSIVE links AS (FROM res_groups_implied_rel), {_SHORTEST_PATHS_CTES} SELECT * FROM shortest
"""

GROUP_CYCLES = f"""
WITH RECURSIVE links AS (FROM res_groups_implied_rel), {_SHORTEST_PATHS_CTES}
SELECT there.gid AS group_id, min(there.hid) AS circle_id, count(*) AS circle_size
FROM reach AS there JOIN reach AS back ON back.gid = there.hid AND back.hid = there.gid
GROUP BY there.gid
"""

ACCESS_GAINED = f"""
WITH RECURSIVE {EXPORTED_REGISTRY_CTES}, {GROUP_CTES},
links AS (FROM (SELECT gid, hid FROM res_groups_implied_rel UNION ALL FROM statement_links)),
{_SHORTEST_PATHS_CTES},
reach_before(gid, hid) AS (
    SELECT gid, hid FROM res_groups_implied_rel
    UNION
    SELECT reach_before.gid, link.hid
    FROM reach_before JOIN res_groups_implied_rel AS link ON link.gid = reach_before.hid
)
SELECT gid, hid AS gained_id, hops FROM shortest ANTI JOIN reach_before USING (gid, hid)
"""
