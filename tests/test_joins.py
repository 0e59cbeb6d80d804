import pytest
from pyspark.sql import functions as F

from tablelift import Database, load_tables
from tablelift.operators.joins import join_on_keys
from tablelift.operators.mutations import update_matching
from tablelift.plans.statements import configure_statements
from tablelift.reports.views import compute_load_order
from tablelift.schema import DEFAULTS, VIEWS
from tests.support import to_multiset, make_df, get_physical_plan, get_plan_nodes

# Lower the AQE thresholds so that a few thousand rows count as a skewed partition.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, 60_000),
        ("left", True, 90_000),
        ("left_semi", False, 60_000),
        ("left_anti", False, 30_000),
    ],
)
def test_hot_key_triggers_skew_join(spark, configure, how, nulls_match, expected):
    configure(LOW_SKEW_THRESHOLDS)
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    grouped_df = spark.range(45_000).groupBy((F.col("id") * 2).alias("k")).count()
    joined_df = join_on_keys(skewed_df, grouped_df, ["k"], how, nulls_match=nulls_match)
    agg_df = joined_df.agg(F.count("*"), F.max(F.hash("*")))
    assert agg_df.collect()[0][0] == expected
    assert "skew=true" in get_physical_plan(agg_df)


@pytest.mark.parametrize("nulls_match", [False, True])
def test_null_safe_join_is_opt_in_and_matches_per_column(spark, nulls_match):
    left_df = make_df(spark, "a int, b int", [(1, None), (None, 1), (1, 1)])
    right_df = make_df(spark, "b bigint, a bigint", [(None, 1), (1, 1)])
    matched_df = join_on_keys(
        left_df, right_df, ["a", "b"], "left_semi", nulls_match=nulls_match
    )
    assert to_multiset(matched_df) == to_multiset(
        [(1, 1), (1, None)] if nulls_match else [(1, 1)]
    )


@pytest.mark.parametrize(
    ("own_type", "other_type", "stray"),
    [("bigint", "double", 1.5), ("int", "bigint", 2**32 + 1)],
)
def test_join_keys_of_different_types_match_only_when_equal(
    spark, own_type, other_type, stray
):
    target_df = make_df(spark, f"id {own_type}, hit boolean", [(1, False), (2, False)])
    keys_df = make_df(spark, f"id {other_type}", [(stray,), (2,)])
    updated_df = update_matching(target_df, keys_df, ["id"], {"hit": True})
    assert (updated_df.dtypes, to_multiset(updated_df)) == (
        target_df.dtypes,
        to_multiset([(1, False), (2, True)]),
    )


def uses_skew_join(df):
    agg_df = df.agg(F.max(F.hash("*")))
    agg_df.collect()
    return "skew=true" in get_physical_plan(agg_df)


def test_load_order_uses_skew_join_for_view_with_many_children(
    spark, configure, written_tables
):
    configure(LOW_SKEW_THRESHOLDS)
    parent_expr = "xxhash64(if(id % 3 = 0, 0L, id DIV 2))"
    views_df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", f"if(id = 0, NULL, {parent_expr}) AS inherit_id"
    )
    assert (
        compute_load_order(Database({VIEWS: views_df})).filter("status = 'ok'").count()
        == 90_000
    )
    assert any(uses_skew_join(df) for df, _ in written_tables)


def test_defaults_of_skewed_field_are_split_across_tasks(
    spark, configure, small_export, monkeypatch
):
    configure(LOW_SKEW_THRESHOLDS)
    defaults_df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id",
        "if(id % 3 = 0, 101, id + 200) AS field_id",
        "'1' AS json_value",
    )
    database = load_tables(spark, small_export).with_tables({DEFAULTS: defaults_df})
    captured_dfs = []
    for action in ("isEmpty", "take"):

        def spy_action(df, *args, original_action=getattr(type(defaults_df), action)):
            captured_dfs.append(df)
            return original_action(df, *args)

        monkeypatch.setattr(type(defaults_df), action, spy_action)
    assert uses_skew_join(configure_statements(database)[DEFAULTS])
    joins = [
        node
        for df in captured_dfs
        for node in get_plan_nodes(df)
        if node.nodeName() == "Join"
    ]
    assert [join.right().nodeName() for join in joins] == ["Aggregate"] * 2
    assert all("Range" in join.right().toString() for join in joins)
