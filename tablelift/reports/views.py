"""Reports on views: the impact of blanking, the inheritance hierarchy and unknown fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.functions.markup import mentions
from tablelift.operators.hierarchy import mark_ancestors, find_nearest_marked_ancestors
from tablelift.operators.joins import flag_matching, join_on_keys, anti_join
from tablelift.operators.mutations import union_all
from tablelift.operators.sampling import is_sampled
from tablelift.ownership import (
    INSTALLED,
    PENDING_STATES,
    get_registry_entries,
    build_marked_view_tree,
    get_module_states,
    get_owned_records,
    get_unported_view_ids,
)
from tablelift.schema import FIELDS, REGISTRY, VIEW_MODEL, VIEW_TABLES, VIEWS
from tablelift.workspace import materialize


def summarize_unported_modules(database: Database) -> DataFrame:
    """Return registry entry count, view count and total markup length per non-installed module.

    `shared_view_count` counts its views that an installed module also references and would lose.
    """
    states = get_module_states(database)
    entries = get_registry_entries(database, VIEW_MODEL)
    unported = states.filter(F.col("state") != INSTALLED)
    installed_views = get_owned_records(
        entries, states.filter(F.col("state") == INSTALLED)
    )
    view_lengths = database[VIEWS].select("id", F.length("arch_db").alias("length"))
    views = flag_matching(
        view_lengths, installed_views, ["id"], "shared", hot_keys=False
    )

    unported_entries = join_on_keys(entries, unported, ["module"], "left_semi")
    view_counts = (
        join_on_keys(
            unported_entries.selectExpr("module", "res_id AS id").distinct(),
            views,
            ["id"],
        )
        .groupBy("module")
        .agg(
            F.count("*").alias("view_count"),
            F.count_if("shared").alias("shared_view_count"),
            F.sum("length").alias("body_length"),
        )
    )
    entry_counts = (
        database[REGISTRY].groupBy("module").agg(F.count("*").alias("entry_count"))
    )
    return (
        unported.withColumn("will_settle", F.col("state").isin(*PENDING_STATES))
        .join(entry_counts, "module", "left")
        .join(view_counts, "module", "left")
        .fillna(0)
    )


def find_blanked_view_descendants(database: Database) -> DataFrame:
    """Return non-blanked views with a blanked ancestor, with the nearest one and its distance."""
    ancestors = find_nearest_marked_ancestors(
        build_marked_view_tree(database, get_unported_view_ids(database))
    )
    descendants = ancestors.filter("outcome = 'marked' AND hops > 0")
    return descendants.select(
        "id", F.col("top_id").alias("blanked_ancestor_id"), "hops"
    )


def find_unknown_fields(database: Database) -> DataFrame:
    """Return each `field_name` a view references but its model lacks, with a `mentions` count."""
    field_name = F.explode(mentions("arch_db")).alias("field_name")
    field_refs = union_all(
        database[table].select(
            F.lit(table).alias("table_name"), "id", "model", field_name
        )
        for table in VIEW_TABLES
    ).filter("model IS NOT NULL")
    defined_fields = database[FIELDS].selectExpr("model", "name AS field_name")
    unknown_refs = anti_join(field_refs, defined_fields, ["model", "field_name"])
    return unknown_refs.groupBy(*unknown_refs.columns).agg(
        F.count("*").alias("mentions")
    )


def compute_load_order(database: Database) -> DataFrame:
    """Return each view's `root_id` and `depth`; ordering by depth loads parents before children.

    `status` is `ok`, or `missing_parent` or `loop` (a cycle) if the view has no valid load order.
    """
    return find_nearest_marked_ancestors(
        _build_view_tree(database, F.lit(False))
    ).selectExpr(
        "id",
        "if(outcome = 'root', 'ok', outcome) AS status",
        "top_id AS root_id",
        "hops AS depth",
    )


def sample_view_ids(database: Database, fraction: float, seed: int) -> DataFrame:
    """Return each view `id`, flagged `picked` if sampled and `kept` if it or a descendant is."""
    in_sample = is_sampled(F.col("id"), fraction, seed)
    marked_tree = mark_ancestors(_build_view_tree(database, in_sample))
    return marked_tree.select(
        "id", in_sample.alias("picked"), F.col("marked").alias("kept")
    )


def filter_database_to_views(database: Database, view_ids: DataFrame) -> Database:
    """Return a database of only the given views and their registry rows. Ids must be unique."""
    view_ids = materialize(view_ids.select("id"))
    views = join_on_keys(database[VIEWS], view_ids, ["id"], "left_semi", hot_keys=False)
    res_ids = view_ids.withColumnRenamed("id", "res_id")
    entries = join_on_keys(
        get_registry_entries(database, VIEW_MODEL), res_ids, ["res_id"], "left_semi"
    )
    return Database({VIEWS: views, REGISTRY: entries})


def _build_view_tree(database: Database, is_marked: Column) -> DataFrame:
    return (
        database[VIEWS]
        .selectExpr("id", "inherit_id AS parent_id")
        .withColumn("marked", is_marked)
    )
