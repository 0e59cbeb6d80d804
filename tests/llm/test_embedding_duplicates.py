import math

import numpy as np
import pytest

from tablelift.llm import embedding_duplicates, jobs_sql
from tablelift.llm.embedding_duplicates import group_similar_vectors
from tablelift.llm.jobs import similar_vector_groups
from tablelift.llm.subspaces import KdTree, Subspaces
from tests.llm.corpora import reference_connected_components, add_conflicting_columns
from tests.support import assert_equals_sql, to_multiset, make_df


def make_clustered_vectors(dimension):
    """Generate clusters with near-threshold cosine similarity, a dense cluster, and duplicates."""
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(12, dimension))
    clusters = np.repeat(centroids, 20, axis=0) + 0.34 * rng.normal(
        size=(240, dimension)
    )
    dense = centroids[0] + 1e-4 * rng.normal(size=(150, dimension))
    return rng.permutation(
        np.vstack((clusters, dense, clusters[:30], 3 * clusters[:5]))
    ).astype("f4")


def brute_force_duplicates(vectors, threshold):
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    groups = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, group, n == group)
        for n, group in groups.items()
    ]


@pytest.mark.parametrize(
    ("dimension", "threshold", "block_size", "cell_rows", "max_depth"),
    [(64, 0.9, 8, 8192, 14), (21, 0.9, 4, 50, 14), (10, 0.8, 8, 16, 2)],
    ids=["usual", "deep trees", "crowded cells"],
)
def test_groups_match_brute_force(
    spark, monkeypatch, dimension, threshold, block_size, cell_rows, max_depth
):
    monkeypatch.setattr(embedding_duplicates, "MAX_DEPTH", max_depth)
    vectors = make_clustered_vectors(dimension)
    df = make_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    actual = group_similar_vectors(df, threshold, block_size, cell_rows)
    assert to_multiset(actual) == to_multiset(
        brute_force_duplicates(vectors, threshold)
    )


def test_block_range_join_has_full_recall_with_few_candidates():
    subspaces = Subspaces(dimension=16, threshold=0.9, block_size=4)
    points = subspaces.block(
        subspaces.codes(np.random.default_rng(1).normal(size=(600, 16))), 1
    )
    point_ids, cell_ids = KdTree.fit(points[:300], depth=7).place(
        points, subspaces.budget
    )
    in_cell = np.zeros((600, 128), bool)
    in_cell[point_ids, cell_ids] = True
    is_candidate = in_cell[:, in_cell.argmax(axis=1)]
    is_close = ((points[:, None].astype(int) - points) ** 2).sum(
        axis=2
    ) <= subspaces.budget
    assert (is_candidate | is_candidate.T)[is_close].all()
    assert is_candidate.mean() < 0.15


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid * 2)]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-320, 1e-320]),
    ]
    rows += [(4, [-1.0, -1.0]), (None, [1.0, 1.0])]
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    unmatched = [(vec_id, 0, vec_id, True) for vec_id in (4, None, *range(10, 24))]
    matched = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert to_multiset(
        group_similar_vectors(add_conflicting_columns(df))
    ) == to_multiset(unmatched + matched)
    assert group_similar_vectors(df.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    actual = similar_vector_groups(spark, str(data_dir / "sf0.001")).toArrow()
    assert_equals_sql(actual, jobs_sql.SIMILAR_VECTOR_GROUPS, data_dir / "sf0.001")
