"""Expected results of the default value jobs, as DuckDB SQL queries."""

from tablelift.jobs.steps_sql import EXPORTED_DEFAULTS_CTES, WIZARD_CTES

# Union the `kept` and `added` CTEs, assigning new IDs to the added rows.
_LIST_WITH_NEW_IDS = """
SELECT id, id AS old_id, field_id, user_id, json_value, write_date FROM kept
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(id), 0) FROM ir_default)
              + row_number() OVER (ORDER BY field_id, user_id NULLS FIRST) AS id
FROM added
"""

_KEY_JOIN_CONDITION = "stored.field_id = edit.field_id AND stored.user_id IS NOT DISTINCT FROM edit.user_id"

LATEST_PER_KEY = """
QUALIFY row_number() OVER (
    PARTITION BY field_id, user_id ORDER BY changed_at DESC, change_id DESC
) = 1"""

MERGED_DEFAULTS = f"""
WITH edits AS (
    SELECT * FROM default_changes WHERE change_kind IN ('set', 'unset') AND field_id IS NOT NULL
    {LATEST_PER_KEY}
),
kept AS (
    SELECT * FROM ir_default AS stored ANTI JOIN edits AS edit ON {_KEY_JOIN_CONDITION}
    UNION ALL
    SELECT stored.* REPLACE (edit.json_value AS json_value, changed_at AS write_date)
    FROM ir_default AS stored JOIN edits AS edit ON {_KEY_JOIN_CONDITION} WHERE change_kind = 'set'
),
added AS (
    SELECT field_id, user_id, json_value, changed_at AS write_date
    FROM edits AS edit ANTI JOIN ir_default AS stored ON {_KEY_JOIN_CONDITION} WHERE change_kind = 'set'
)
{_LIST_WITH_NEW_IDS}"""

_UPDATING_CTES = f"""
edits AS (
    SELECT field_id, user_id, json_value FROM default_changes
    WHERE change_kind = 'set' AND field_id IS NOT NULL {LATEST_PER_KEY}
),
kept AS (
    SELECT stored.* REPLACE (
        if(edit.field_id IS NULL, stored.json_value, edit.json_value) AS json_value
    )
    FROM ir_default AS stored LEFT JOIN edits AS edit ON {_KEY_JOIN_CONDITION}
)"""

DEFAULTS_UPSERTED_BY_ROW = f"""
WITH {_UPDATING_CTES},
added AS (SELECT * FROM edits AS edit ANTI JOIN ir_default AS stored ON {_KEY_JOIN_CONDITION})
{_LIST_WITH_NEW_IDS}"""

DEFAULTS_UPSERTED_BY_FIELD = f"""
WITH {_UPDATING_CTES}, added AS (SELECT * FROM edits ANTI JOIN ir_default USING (field_id))
{_LIST_WITH_NEW_IDS}"""

SEEDED_DEFAULTS = f"""
WITH undisputed AS (
    FROM (SELECT DISTINCT field_id, user_id, json_value FROM default_changes
          WHERE change_kind = 'set' AND field_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY field_id, user_id) = 1
),
kept AS (FROM ir_default),
added AS (SELECT * FROM undisputed AS edit ANTI JOIN ir_default AS stored ON {_KEY_JOIN_CONDITION})
{_LIST_WITH_NEW_IDS}"""

FILLED_BOOLEAN_DEFAULTS = f"""
WITH kept AS (FROM ir_default),
added AS (
    SELECT id AS field_id, NULL::BIGINT AS user_id, 'false' AS json_value
    FROM ir_model_fields AS field
    WHERE ttype = 'boolean' AND NOT EXISTS (FROM ir_default AS d WHERE d.field_id = field.id)
)
{_LIST_WITH_NEW_IDS}"""

VALIDATED_DEFAULTS = r"""
WITH typed AS (
    SELECT d.id, field_id, json_value, ttype, field.id IS NULL AS has_no_field,
           CASE WHEN ttype = 'boolean' THEN 'true|false'
                WHEN ttype IN ('char', 'text', 'selection', 'date')
                    THEN '"([^"\\\x00-\x1f]|\\(["\\/bfnrt]|u[[:xdigit:]]{4}))*"'
                WHEN ttype IN ('integer', 'float', 'many2one')
                    THEN '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?' END AS pattern
    FROM ir_default AS d LEFT JOIN ir_model_fields AS field ON field.id = d.field_id
)
SELECT id, field_id, json_value, ttype,
       CASE WHEN has_no_field THEN 'no_field'
            WHEN json_value IS NULL THEN 'no_value'
            WHEN pattern IS NULL THEN 'unchecked'
            WHEN regexp_full_match(json_value, '[ \t\r\n]*(null|' || pattern || ')[ \t\r\n]*')
                THEN 'ok'
            ELSE 'bad' END AS verdict
FROM typed
"""

STATEMENT_DEFAULTS = f"""
WITH {EXPORTED_DEFAULTS_CTES}, {WIZARD_CTES}
SELECT id, field_id, json_value, model, name, setting
FROM defaults JOIN wizard_fields USING (field_id)
"""

MISDIRECTED_UPDATES = f"""
WITH {EXPORTED_DEFAULTS_CTES}, {WIZARD_CTES}
SELECT d.id, d.field_id, d.json_value,
       coalesce(own.setting, d.json_value) AS intended_value,
       coalesce(mistaken.setting, d.json_value) AS legacy_value
FROM defaults AS d
LEFT JOIN wizard_defaults AS own ON own.id = d.id
LEFT JOIN wizard_defaults AS mistaken ON mistaken.id = d.field_id
WHERE intended_value IS DISTINCT FROM legacy_value
"""

USER_SETTINGS_AS_JSON = r"""
SELECT id,
       CASE WHEN signature IS NULL THEN 'null' WHEN signature = '' THEN '""'
       ELSE '"' || array_to_string([
           CASE WHEN c IN ('"', '\') THEN '\' || c
                WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn.fr'[unicode(c) - 7]
                WHEN unicode(c) < 32 THEN printf('\u%04x', unicode(c))
                ELSE c END
           FOR c IN string_split(signature, '')
       ], '') || '"' END AS signature_json,
       coalesce(active::VARCHAR, 'null') AS active_json
FROM res_users
"""

FIELD_STORAGE_TYPES = """
SELECT id, ttype,
       CASE WHEN ttype IN ('char', 'selection') THEN 'varchar'
            WHEN ttype IN ('integer', 'many2one') THEN 'int8'
            WHEN ttype IN ('text', 'date') THEN ttype
            WHEN ttype = 'boolean' THEN 'bool'
            WHEN ttype = 'float' THEN 'float8' END AS storage_type,
       storage_type IS NOT NULL AS known
FROM ir_model_fields
"""
