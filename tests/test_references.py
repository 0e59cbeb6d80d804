import pytest

from tablelift import DataError, load_tables
from tablelift.jobs import groups, registry
from tablelift.operators.references import resolve_refs, validate_links
from tablelift.plans.links import UNRESOLVED_REQUESTS, link_staged_groups
from tablelift.schema import GROUP_LINKS, REGISTRY
from tests.small_database import TABLES
from tests.support import to_multiset, make_df, get_physical_plan, get_plan_nodes


def test_strict_resolution_reports_missing_references(spark, small_export):
    with pytest.raises(DataError, match="unresolved references.*View_a"):
        registry.resolve_refs(spark, small_export, strict=True)


def test_strict_resolution_picks_lowest_of_multiple_ids(spark, small_export):
    ref = ("account", "res.groups", "group_account_invoice")
    refs_df = make_df(spark, "module string, model string, name string", [ref])
    resolved_df = resolve_refs(
        refs_df, load_tables(spark, small_export, REGISTRY)[REGISTRY], strict=True
    )
    assert to_multiset(resolved_df) == to_multiset([(*ref, 10, 2)])


def test_error_includes_path_to_all_unresolved_references(spark, small_export):
    refs = [("m", "x", f"unknown{i}") for i in range(11)]
    refs_df = make_df(spark, "module string, model string, name string", refs)
    with pytest.raises(DataError, match="all 11 are in") as exc_info:
        resolve_refs(
            refs_df, load_tables(spark, small_export, REGISTRY)[REGISTRY], strict=True
        )
    assert to_multiset(
        spark.read.parquet(str(exc_info.value).rpartition(" are in ")[2])
    ) == to_multiset(refs)


def test_resolution_semi_joins_registry_before_aggregating(spark, small_export):
    nodes = get_plan_nodes(registry.resolve_refs(spark, small_export))
    (semi_join,) = [
        node for node in nodes if node.simpleString(9).startswith("Join LeftSemi")
    ]
    assert (
        "res_id" in semi_join.left().toString()
        and "Aggregate" not in semi_join.left().toString()
    )


def test_rejected_link_reports_missing_endpoint(spark):
    links_df = make_df(
        spark, "gid bigint, hid bigint", [(1, 2), (None, 2), (1, None), (None, None)]
    )
    assert to_multiset(validate_links(links_df).rejected) == to_multiset(
        [
            (None, 2, "missing_source"),
            (1, None, "missing_target"),
            (None, None, "missing_both"),
        ]
    )


def test_unresolved_links_are_quarantined_or_fail_in_strict_mode(
    spark, small_export, output
):
    groups.link_refs(spark, small_export, output)
    unresolved_df = load_tables(spark, output)[UNRESOLVED_REQUESTS].select(
        "record_id", "reason"
    )
    assert to_multiset(unresolved_df) == to_multiset(
        [(15, "missing_target"), (16, "missing_target")]
    )
    with pytest.raises(DataError, match="unresolved links.*view_a"):
        groups.link_refs(spark, small_export, strict=True)


def test_link_step_is_idempotent(spark, small_export):
    link_step = link_staged_groups()
    linked_db = link_step(link_step(load_tables(spark, small_export)))
    assert to_multiset(linked_db[GROUP_LINKS]) == to_multiset(
        [*TABLES[GROUP_LINKS], (10, 10), (10, 11)]
    )


def test_lookup_values_are_treated_as_literals_and_pushed_down(spark, small_export):
    result_df = registry.registry_lookup(
        spark, small_export, ["ghost", "' OR ''='", "%"], "' --"
    )
    assert [row.id for row in result_df.collect()] == [7]
    assert "In(module" in get_physical_plan(result_df).partition("PushedFilters")[2]
