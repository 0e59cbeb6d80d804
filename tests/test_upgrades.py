"""Test field changes, field mentions in view bodies, module upgrade order and view restoration."""

import re
from collections import Counter
from xml.parsers import expat

import pytest

from tablelift import load_tables, migrate, sql_step
from tablelift.jobs import upgrades
from tablelift.plans.post import blank_unported_views, settle_module_states
from tablelift.schema import (
    FIELDS,
    MODULE_DEPENDENCIES,
    MODULES,
    RELEASE_CHANGES,
    VIEW_TABLES,
    VIEWS,
)
from tests.support import to_multiset, write_test_export

# Synthetic view bodies, some deliberately truncated. Braces mark each expected field mention.
VIEW_BODIES = [
    "",
    '<form><field name="{a}"/><field\n name = \'{b}\'></field><field name="{c}"/></form>',
    """<field string="x > name='a'" filename="a" name="{a}"/><fieldset name="a">""",
    '<!-- <field name="a"/> --> 1 < 2 <field name="{a}"/><!-- <field name="b"/>',
    """<group help="<field name='a'/>"><field name="{}"/><field/><field name="{b}"/></group>""",
    '<field name="{a}"><tree/><field name="{b}"/></field><tree><field name="{a}"/></tree>',
    '<field name="{a}"><group><form><field name="a"><tree><field name="a"/></tree></field>'
    '<field name="b"/></form><field name="{b}"/></group></field><form><field name="{b}"/></form>',
    '<field name="{a}"><tree editable="1"><field name="b"/>',
    '<field name="{a}"/><field name="b"',
    """<field name="{a}"/><button help="cut <field name='b'/>""",
    '<field name="{a}"><form><field name="b"/></form></field>' * 3000,
]


def reference_field_mentions(body):
    """Return the field mentions a strict XML parser finds in a possibly truncated view body."""
    parser = expat.ParserCreate()
    tag_stack = []
    mentions = []

    def handle_start_element(tag, attributes):
        tags_in_field = (
            tag_stack[tag_stack.index("field") :] if "field" in tag_stack else []
        )
        if (
            tag == "field"
            and "name" in attributes
            and not {"form", "tree"} & set(tags_in_field)
        ):
            mentions.append(attributes["name"])
        tag_stack.append(tag)

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _: tag_stack.pop(),
    )
    parser.Parse(f"<root>{body or ''}", False)
    return mentions


@pytest.fixture(scope="module")
def generated(spark, data_dir):
    export_dir = str(data_dir / "sf0.01")
    tables = load_tables(
        spark, export_dir, FIELDS, RELEASE_CHANGES, *VIEW_TABLES
    ).tables
    return export_dir, {name: df.collect() for name, df in tables.items()}


def test_unknown_view_fields_match_reference_parser(spark, generated):
    export_dir, tables = generated
    defined_fields = {(field.model, field["name"]) for field in tables[FIELDS]}
    expected = [
        (table, view.id, view.model, name, count)
        for table in VIEW_TABLES
        for view in tables[table]
        for name, count in Counter(reference_field_mentions(view.arch_db)).items()
        if view.model is not None and (view.model, name) not in defined_fields
    ]
    assert to_multiset(upgrades.unknown_view_fields(spark, export_dir)) == to_multiset(
        expected
    )


def test_alter_fields_applies_latest_change_and_propagates_renames_to_views(
    spark, generated
):
    export_dir, tables = generated
    latest_changes = {
        (change.model, change["name"]): change
        for change in sorted(tables[RELEASE_CHANGES])
    }
    actual = {
        row[:2]: row[2:] for row in upgrades.alter_fields(spark, export_dir).collect()
    }
    assert len(actual) == sum(len(tables[name]) for name in (FIELDS, *VIEW_TABLES))
    renames = {}
    for field in tables[FIELDS]:
        key = (field.model, field["name"])
        new_values = (
            latest_changes[key][-2:]
            if key in latest_changes and None not in key
            else (None, None)
        )
        name, ttype = (
            old if new is None else new for old, new in zip(field[2:4], new_values)
        )
        assert actual[FIELDS, field.id] == (name, ttype, None)
        renames[key] = name

    changed_count = 0
    for table in VIEW_TABLES:
        for view in tables[table]:
            old_names, body = (
                reference_field_mentions(view.arch_db),
                actual[table, view.id][-1],
            )
            new_names = [renames.get((view.model, name), name) for name in old_names]
            assert (body == view.arch_db) == (new_names == old_names)
            # New names are inserted unescaped, even if they contain the enclosing quote character.
            assert (
                "'" in "".join(new_names) or reference_field_mentions(body) == new_names
            )
            changed_count += new_names != old_names
    assert changed_count > 100


def test_modules_are_ordered_topologically_unless_blocked_or_cyclic(spark, tmp_path):
    dependencies = {
        "base": [],
        "sale": ["base", "base"],
        "shop": ["sale", "base", None],
        "vain": ["vain"],
        "fan": ["vain", "base"],
        "stuck": ["old", "fan"],
        "old": ["Base"],
    }
    ids = {name: i for i, name in enumerate(dependencies)}
    tables = {
        MODULES: [
            (ids[name], name, None if name == "old" else "installed")
            for name in dependencies
        ],
        MODULE_DEPENDENCIES: [
            (ids[name], dep) for name in dependencies for dep in dependencies[name]
        ]
        + [(99, "x")],
    }
    assert to_multiset(
        upgrades.module_upgrade_order(spark, write_test_export(tmp_path, tables)).drop(
            "id"
        )
    ) == to_multiset(
        [
            ("base", "ready", 0, None),
            ("sale", "ready", 1, None),
            ("shop", "ready", 2, None),
            ("vain", "loop", None, None),
            ("fan", "loop", None, None),
            ("stuck", "blocked", None, "Base"),
        ]
    )


def test_view_is_restored_once_all_blocking_modules_are_ported(
    spark, small_export, tmp_path
):
    def restore_views(source, ported_modules, output):
        views_df = upgrades.restore_blanked_views(
            spark, source, small_export, ported_modules, output
        )
        return to_multiset(
            views_df.filter("outcome <> 'not_blanked'").select(
                "id", "arch_db", "outcome"
            )
        )

    blanked_dir, partial_dir, restored_dir, rerun_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    edit_query = "FROM {ir_ui_view} |> SET arch_db = if(id = 3, '<newer/>', arch_db)"
    steps = [
        blank_unported_views,
        settle_module_states,
        sql_step("edit", {VIEWS: edit_query}),
    ]
    migrate(spark, small_export, blanked_dir, steps)
    rewritten_row = (3, "<newer/>", "rewritten")
    original_body = "<form>\U0001f600</form>"
    ported_modules = ["database_cleanup", "partner_statement", "addon_a"]
    assert restore_views(blanked_dir, ported_modules[:2], partial_dir) == to_multiset(
        [(2, "<data/>", "waiting"), rewritten_row]
    )
    assert restore_views(partial_dir, ported_modules, restored_dir) == to_multiset(
        [(2, original_body, "restored"), rewritten_row]
    )
    assert restore_views(restored_dir, ported_modules, rerun_dir) == to_multiset(
        [(2, original_body, "rewritten"), rewritten_row]
    )
    assert (
        load_tables(spark, partial_dir)[VIEWS].filter("id = 2").first().arch_db
        == "<data/>"
    )
