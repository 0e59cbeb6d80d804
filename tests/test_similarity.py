"""Test the edit-distance join against a brute-force comparison of all pairs."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablelift.jobs.registry import suggest_missing_refs
from tablelift.operators.similarity import find_closest_matches, find_fuzzy_matches
from tablelift.reports.registry import suggest_names
from tablelift.schema import REGISTRY, STAGED_RECORDS
from tests.support import to_multiset, connect_duckdb, write_test_export, make_df


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(row[-1] + 1, previous_row[j] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def make_random_names(seed):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("ab\u00e9\U0001f600", k=rng.randrange(7)))
        for _ in range(300)
    )
    return sorted(
        {(rng.choice("xy"), rng.choice(["", "view_"]) + word) for word in words}
    )


@pytest.mark.parametrize(
    ("max_distance", "probes_per_block"), [(2, 1000), (2, 3), (1, 20)]
)
def test_finds_all_fuzzy_matches_regardless_of_block_size(
    spark, max_distance, probes_per_block
):
    probes = make_random_names(1)
    names = make_random_names(2)
    expected = [
        (probe, name, distance)
        for probe in probes
        for name in names
        if probe[0] == name[0]
        and (distance := edit_distance(probe[1], name[1])) <= max_distance
    ]
    matches_df = find_fuzzy_matches(
        make_df(spark, "kind string, name string", [*probes, ("x", None), (None, "a")]),
        make_df(spark, "kind string, name string", [*names, ("x", None), (None, "a")]),
        "name",
        within=["kind"],
        max_distance=max_distance,
        probes_per_block=probes_per_block,
    )
    assert to_multiset(matches_df.distinct()) == to_multiset(expected)


def test_finds_closest_sequential_names_without_materializing_all_pairs(
    spark, written_tables
):
    rng = random.Random(3)
    names = [f"view_{i:04d}" for i in range(1000)]
    probes = sorted(
        {rng.choice(names)[:-1] + rng.choice(["x", "xy", "xyz"]) for _ in range(200)}
    )
    best_matches = {
        probe: min((edit_distance(probe, name), name) for name in names)
        for probe in probes
    }
    input_dfs = (
        make_df(spark, "name string", zip(values)) for values in (probes, names)
    )
    matches_df = find_closest_matches(*input_dfs, "name").select(
        "probe.name", "distance", "match.name"
    )
    assert to_multiset(matches_df) == to_multiset(
        (probe, *pair) for probe, pair in best_matches.items() if pair[0] <= 2
    )
    assert max(count for _, count in written_tables) < 10 * len(names)


def test_suggests_closest_registered_names(spark, data_dir):
    export_dir = data_dir / "sf0.01"
    registered = defaultdict(dict)
    with connect_duckdb(export_dir) as conn:
        registry_query = (
            "SELECT module, model, name, min(res_id) FROM ir_model_data GROUP BY ALL"
        )
        for module, model, name, res_id in conn.sql(registry_query).fetchall():
            if res_id is not None:
                registered[module, model][name] = res_id
        staged_refs = conn.sql(
            "SELECT DISTINCT module, model, name FROM staged_records"
        ).fetchall()

    expected = []
    for module, model, name in staged_refs:
        ids_by_name = registered[module, model]
        if None not in (module, model, name) and name not in ids_by_name:
            best = min(
                (
                    (edit_distance(name, candidate), candidate)
                    for candidate in ids_by_name
                ),
                default=(3, None),
            )
            suggestion = (
                (best[1], best[0], ids_by_name[best[1]])
                if best[0] <= 2
                else (None, None, None)
            )
            expected.append((module, model, name, *suggestion))
    assert {row[4] for row in expected} == {1, 2, None}
    assert to_multiset(suggest_missing_refs(spark, str(export_dir))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_closest_names_in_oversized_blocks(spark, max_distance):
    probes = make_random_names(4)
    names = make_random_names(5)
    expected = []
    for kind, probe in probes:
        best = min(
            (edit_distance(probe, name), name) for group, name in names if group == kind
        )
        if best[0] <= max_distance:
            expected.append(((kind, probe), best))
    input_dfs = (
        make_df(spark, "kind string, name string", rows) for rows in (probes, names)
    )
    options = {
        "max_distance": max_distance,
        "probes_per_block": 20,
        "closest_only": True,
    }
    matches_df = find_fuzzy_matches(*input_dfs, "name", within=["kind"], **options)
    closest_df = matches_df.groupBy("probe").agg(
        F.min(F.struct("distance", "match.name"))
    )
    assert to_multiset(closest_df) == to_multiset(expected)


def test_registry_is_scanned_once_for_grouping_and_once_for_matching(
    spark, tmp_path, scans
):
    registry_rows = [(i, "m", f"name_{i:05d}", "x", i) for i in range(10_000)]
    staged_rows = [(1, None, "m", "name_0004?", "x"), (2, None, "m", "n??e_00077", "x")]
    source = write_test_export(
        tmp_path, {REGISTRY: registry_rows, STAGED_RECORDS: staged_rows}
    )
    suggestions_df = suggest_missing_refs(spark, source).select("distance", "res_id")
    assert to_multiset(suggestions_df) == to_multiset([(1, 40), (2, 77)])
    rows_read = sum(
        pq.read_metadata(file).num_rows for files in scans for file in files
    )
    assert len(registry_rows) < rows_read < 2.1 * len(registry_rows)


def test_suggestions_handle_nulls_duplicates_and_empty_tables(spark):
    schema = "module string, model string, name string, res_id bigint"
    null_key_rows = [
        (None, "x", "view", 1),
        ("m", None, "view", 1),
        ("m", "x", None, 1),
    ]
    duplicate_rows = [("m", "x", "view", res_id) for res_id in (9, 7, 7, None)]
    edge_case_rows = [("m", "x", "no id", None), ("m", "x", "", 3)]
    registry_df = make_df(
        spark, schema, [*null_key_rows, *duplicate_rows, *edge_case_rows]
    )
    ref_rows = [("m", "x", name, 5) for name in ("view", "viw", "viw", "no id", "ab")]
    refs_df = make_df(spark, schema, [*null_key_rows, *ref_rows, ("m", "y", "view")])

    def get_suggestions(refs_df, registry_df):
        return to_multiset(suggest_names(refs_df, registry_df).drop("module", "model"))

    no_match = (None, None, None)
    expected = [
        ("viw", "view", 1, 7),
        ("ab", "", 2, 3),
        ("no id", *no_match),
        ("view", *no_match),
    ]
    assert get_suggestions(refs_df, registry_df) == to_multiset(expected)
    all_unmatched = [
        (name, *no_match) for name in ("view", "view", "viw", "no id", "ab")
    ]
    assert get_suggestions(refs_df, registry_df.limit(0)) == to_multiset(all_unmatched)
    assert not get_suggestions(refs_df.limit(0), registry_df)
