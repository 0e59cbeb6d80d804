"""A small synthetic test database in which nearly every row is an edge case.

Rows follow the column order of the declared schemas; trailing nulls are omitted.
"""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa

from tablelift import schema

LARGE_ID = 2**53 + 1
EDITED_AT = datetime(2021, 3, 14, 2, 30, 0, 123456)
VIEW = schema.VIEW_MODEL
GROUP = schema.GROUP_MODEL
FIELD = schema.FIELD_MODEL


def make_timestamp(hour, minute=0):
    return datetime(2024, 3, 10, hour, minute)


TABLES = {
    schema.MODULES: [
        (1, "account", "installed", "11.0.1.1", EDITED_AT),
        (2, "partner_statement", "to upgrade", "11.0.1.0"),
        (3, "database_cleanup", "uninstalled"),
        (4, "addon_a", "to install"),
        (5, "addon_b", None),
        (6, "Base_Technical_Features", "Installed", "9.0.1.0"),
        (7, "d'orvan_tools", "installed", "9.0.2.3"),
    ],
    schema.REGISTRY: [
        (1, "account", "view_a", VIEW, 1, False, EDITED_AT),
        (2, "partner_statement", "view_b", VIEW, 2, True),
        (3, "addon_a", "view_b_alias", VIEW, 2),
        (4, "database_cleanup", "view_c", VIEW, 3),
        (5, "addon_b", "view_d", VIEW, 4),
        (6, "addon_a", "partner_x", "contact.card", 5),
        (7, "ghost", "view_f", VIEW, 6),
        (8, "addon_a", "view_gone", VIEW, 99),
        (9, "account", "group_account_invoice", GROUP, 20),
        (10, "account", "group_account_invoice", GROUP, 10),
        (11, "account", "group_account_invoice", GROUP, None),
        (12, "partner_statement", "group_activity_statement", GROUP, 11),
        (13, "partner_statement", "group_outstanding_statement", GROUP, 12),
        (14, "crm", "c1", "crm.tracking.campaign", 1),
        (15, "crm", "m1", "crm.tracking.medium", 1),
        (16, "crm", "s1", "crm.tracking.source", 1),
        (17, "crm", "untyped", None, 1),
        (18, "crm", "look_alike", "crm.tracking.source ", 1),
        (19, "account", "view_b_shared", VIEW, 2),
        (20, "account", "view_empty", VIEW, None),
        (21, "account", "field_card__caption", FIELD, 108),
        (22, "account", "field_card__caption", FIELD, 108),
        (23, "__imported__", "measure", "goods.measure", 108),
        (24, "__imported__", "measure", "goods.article", 108),
        (25, "database_cleanup", "view_missing_parent", VIEW, 500),
        (LARGE_ID, "d'orvan_tools", "admin", "res.users", LARGE_ID),
    ],
    schema.VIEWS: [
        (
            1,
            "a",
            "contact.card",
            None,
            True,
            '<tree><field name="caption"/></tree>',
            EDITED_AT,
        ),
        (2, "b", "goods.measure", 1, False, "<form>\U0001f600</form>"),
        (3, "c", None, 1, None, None),
        (4, "d", "goods.article", 3, True, "<form/>"),
        (5, None, None, 4, True, "NULL"),
        (6, "self", None, 6, True, ""),
        (7, "orphan", None, 500, True, "<data/>"),
        (8, "into loop", None, 6, True, "line\nbreak"),
    ],
    schema.FIELDS: [
        (101, "statement.common.wizard", "aging_type", "selection"),
        (102, "activity.statement.wizard", "show_aging_buckets", "boolean"),
        (103, "outstanding.statement.wizard", "filter_partners_non_due", "boolean"),
        (104, "outstanding.statement.wizard", "filter_negative_balances", "boolean"),
        (105, "statement.common.wizard", "date_end", "date"),
        (106, "contact.card", "aging_type", "char"),
        (107, "contact.card", "caption", "float"),
        (108, "contact.card", "caption", "many2many", "staff.absence"),
        (109, None, "caption"),
        (110, None, "caption"),
    ],
    schema.DEFAULTS: [
        (1, 106, None, '"x"', EDITED_AT),
        (2, 106, None, "'y'"),
        (3, 108, 1, "[]"),
        (4, None, 77, "1"),
        (5, 107, 2, None),
        (6, 107, 3, " 1e3 "),
        (106, 101, None, '"months"'),
    ],
    schema.GROUP_LINKS: [
        (10, 1),
        (10, 1),
        (11, 1),
        (11, 13),
        (13, 30),
        (30, 10),
        (31, 30),
        (31, 12),
        (40, 40),
        (41, 42),
        (42, 41),
        (42, 42),
    ],
    schema.USERS: [
        (1, "ada", True, "normal", 'a "quote", a \\ and \x1f', EDITED_AT),
        (2, "bo", False, "sided", ""),
        (3, None, None, None, None),
        (LARGE_ID, "cy", True, "", "123"),
    ],
    schema.UNITS_OF_MEASURE: [
        (1, "Unit", Decimal("999999999999.999999"), True),
        (2, "Unit"),
        (3, None),
    ],
    schema.LEAVE_TYPES: [
        (1, "a", "day", date(2020, 2, 29)),
        (2, "b", "hour"),
        (3, None, None),
    ],
    schema.CAMPAIGNS: [(1, "spring"), (2, None)],
    schema.STAGED_RECORDS: [
        (1, "12.0", "account", "view_a", VIEW, "<twelve/>"),
        (1, "12.0", "account", "view_a", VIEW, "<twelve/>"),
        (2, "10.0", "account", "view_a", VIEW, "<ten/>"),
        (3, "10.0", "partner_statement", "view_b", VIEW, "<first name/>"),
        (4, "10.0", "addon_a", "view_b_alias", VIEW, "<second name/>"),
        (5, "11.0", "addon_b", "view_d", VIEW, None),
        (6, None, "ghost", "view_f", VIEW, "<no version/>"),
        (7, "11.0", "addon_a", "view_gone", VIEW, "<nowhere/>"),
        (8, "11.0", "account", "view_empty", VIEW, "<old/>"),
        (9, "10.0", "account", "view_empty", VIEW, "<new/>"),
        (10, "10.0", "account", "View_a", VIEW, "<misspelt/>"),
        (11, "10.0", None, "view_a", VIEW, "<no module/>"),
        (12, "10.0", "crm", "untyped", None),
        *[
            (
                record_id,
                "12.0",
                "account",
                "group_account_invoice",
                GROUP,
                None,
                module,
                name,
            )
            for record_id, module, name in [
                (13, "partner_statement", "group_activity_statement"),
                (13, "partner_statement", "group_activity_statement"),
                (14, "account", "group_account_invoice"),
                (15, "account", "view_a"),
                (16, None, None),
            ]
        ],
    ],
    schema.DEFAULT_CHANGES: [
        (1, make_timestamp(2, 30), "set", 106, None, '"newer"'),
        (2, make_timestamp(1), "set", 106, None, '"late"'),
        (3, make_timestamp(3), "unset", 101, None),
        (4, make_timestamp(3), "set", 107, 2, "1"),
        (5, make_timestamp(3), "set", 107, 2, None),
        (6, make_timestamp(4), "set", 107, None, "2"),
        (6, make_timestamp(4), "set", 107, None, "2"),
        (7, make_timestamp(4), "set", 900, 1, "3"),
        (8, make_timestamp(4), "unset", 901, 1),
        (9, make_timestamp(5), "SET", 106, None, "4"),
        (10, make_timestamp(5), None, 106, None, "5"),
        (11, make_timestamp(5), "set", None, 77, "6"),
    ],
    schema.MODULE_DEPENDENCIES: [
        (1, "d'orvan_tools"),
        (1, "d'orvan_tools"),
        (1, None),
        (99, "account"),
    ],
    schema.CUSTOM_VIEWS: [
        (1, None, "contact.card", "<field name='caption'/><field name='x'/>")
    ],
    schema.RELEASE_CHANGES: [(1, "contact.card", "caption", "title")],
    "orders": pa.table(
        {"o_orderkey": [1, 2, 3, 4], "o_orderstatus": ["F", "O", None, "f"]}
    ),
    "lineitem": pa.table(
        {
            "l_orderkey": [1, 1, 2, 2, 3, 9],
            "l_linenumber": pa.array([1, 2, 1, 1, None, 1], pa.int32()),
            "l_linestatus": ["O", "F", "F", "F", None, "O"],
        }
    ),
}

EMPTY_TABLES = {name: rows[:0] for name, rows in TABLES.items()}

# The statement step fails on this dataset because a required group has no registry row.
TABLES_MISSING_GROUP = {
    **TABLES,
    schema.REGISTRY: [row for row in TABLES[schema.REGISTRY] if row[0] != 13],
}
