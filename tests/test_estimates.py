"""Test that estimates, samples and predictions stay within their documented bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablelift import load_tables
from tablelift.jobs import audits, registry, views
from tablelift.operators.profile import (
    compute_balanced_ranges,
    estimate_distinct_counts,
)
from tablelift.operators.sampling import is_sampled
from tablelift.reports.registry import predict_models
from tablelift.schema import REGISTRY, SCHEMAS, VIEWS
from tests.support import to_multiset, connect_duckdb, make_df


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    profile = audits.approx_column_profile(spark, str(input_dir)).collect()
    assert len(profile) == 24
    with connect_duckdb(input_dir) as connection:
        for table, column, row_count, null_count, estimate in profile:
            count_exprs = (
                f"count(*), count(*) - count({column}), count(DISTINCT {column})"
            )
            *exact_counts, distinct_count = connection.execute(
                f"SELECT {count_exprs} FROM {table}"
            ).fetchone()
            assert [row_count, null_count] == exact_counts
            assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)
            assert estimate <= row_count - null_count


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    df = make_df(spark, "a string, b date", [("",), ("",), (None,)])
    assert to_multiset(estimate_distinct_counts(df)) == to_multiset(
        [("a", 3, 1, 1), ("b", 3, 3, 0)]
    )
    assert to_multiset(estimate_distinct_counts(df.limit(0))) == to_multiset(
        [("a", 0, 0, 0), ("b", 0, 0, 0)]
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [-(2**63), *range(13), 2**63 - 1],
        list(range(17)),
        [*range(30_000), *range(2**62, 2**62 + 20_000)],
    ],
    ids=len,
)
def test_ranges_are_contiguous_and_balanced(spark, ids):
    ranges = sorted(
        compute_balanced_ranges(
            make_df(spark, "id bigint", zip(ids)), "id", 16
        ).collect()
    )
    assert [row.range_no for row in ranges] == list(range(1, min(len(ids), 16) + 1))
    next_low = min(ids, default=None)
    for row in ranges:
        assert row.low_id == next_low
        assert row.row_count == sum(row.low_id <= value <= row.high_id for value in ids)
        assert abs(row.row_count - len(ids) / len(ranges)) <= len(ids) / 100 + 1
        next_low = row.high_id + 1
    assert not ids or next_low == max(ids) + 1


def test_sample_includes_ancestors_and_registry_entries(spark, data_dir, output):
    input_dir = data_dir / "sf0.01"
    report_rows = views.rehearsal_sample(spark, str(input_dir), output).collect()
    with connect_duckdb(input_dir) as connection:
        views_by_id = {row[0]: row for row in connection.table(VIEWS).fetchall()}
        entries = connection.sql(
            "FROM ir_model_data WHERE model = 'ir.ui.view'"
        ).fetchall()

    sampled_ids = [row.id for row in report_rows if row.picked]
    included_ids = set()
    assert (
        abs(len(sampled_ids) - len(views_by_id) / 10)
        <= 1.5 * len(views_by_id) ** 0.5 + 1
    )
    for view_id in sampled_ids:
        while view_id in views_by_id and view_id not in included_ids:
            included_ids.add(view_id)
            view_id = views_by_id[view_id][3]
    entry_counts = Counter(entry[4] for entry in entries)
    actual = [(row.id, row.kept, row.entry_count) for row in report_rows]
    assert to_multiset(actual) == to_multiset(
        (view_id, view_id in included_ids, entry_counts[view_id])
        for view_id in views_by_id
    )
    sample = load_tables(spark, output)
    assert to_multiset(sample[VIEWS]) == to_multiset(
        views_by_id[view_id] for view_id in included_ids
    )
    assert to_multiset(sample[REGISTRY]) == to_multiset(
        entry for entry in entries if entry[4] in included_ids
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_ids(num_partitions, fraction, seed):
        ids_df = spark.range(2000, numPartitions=num_partitions)
        return set(ids_df.filter(is_sampled(F.col("id"), fraction, seed)).collect())

    assert sample_ids(1, 0.1, 7) == sample_ids(5, 0.1, 7) != sample_ids(5, 0.1, 8)
    assert (len(sample_ids(1, 0, 7)), len(sample_ids(1, 1, 7))) == (0, 2000)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_model_predictions_match_or_beat_prefix_baseline(spark, data_dir, scale):
    with connect_duckdb(data_dir / scale) as connection:
        prefix_query = "SELECT id, split_part(name, '_', 1), model FROM ir_model_data"
        rows = connection.sql(prefix_query).fetchall()
    train_counts, test_rows = defaultdict(Counter), {}
    for row_id, prefix, model in rows:
        if model is not None and row_id % 5:
            train_counts[prefix][model] += 1
            train_counts[None][model] += 1
        else:
            test_rows[row_id] = (prefix, model)
    baseline = {
        key: min(counts, key=lambda m: (-counts[m], m))
        for key, counts in train_counts.items()
    }

    predictions = registry.infer_registry_model(spark, str(data_dir / scale)).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (k, v[1] is not None) for k, v in test_rows.items()
    )
    assert {row.predicted_model for row in predictions} <= train_counts[None].keys()
    correct_count = sum(
        row.predicted_model == test_rows[row.id][1] for row in predictions
    )
    assert correct_count >= sum(
        baseline.get(key, baseline[None]) == m for key, m in test_rows.values()
    )


def test_holdout_rows_are_scored_but_excluded_from_training(spark):
    rows = [(1, "m", "view_a", "view"), (2, "m", "", None), (10, "m", "view_b", "view")]
    rows += [(n, "m", "view_a", "held out") for n in (11, 12, 13)]
    registry_df = make_df(spark, SCHEMAS[REGISTRY], rows)
    predictions_df, accuracy = predict_models(registry_df, hold_out=F.col("id") >= 10)
    assert to_multiset(predictions_df) == to_multiset(
        (row[0], row[0] >= 10, "view") for row in rows[1:]
    )
    assert accuracy == 0.25
    untrained_df = predict_models(registry_df, hold_out=F.lit(True)).predictions
    assert to_multiset(untrained_df.select("predicted_model")) == to_multiset(
        [(None,)] * len(rows)
    )
