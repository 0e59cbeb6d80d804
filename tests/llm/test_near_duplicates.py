import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablelift.llm import jobs_sql, near_duplicates
from tablelift.llm.arrays import unpack_rows
from tablelift.llm.jobs import near_duplicate_groups
from tablelift.llm.near_duplicates import (
    TaskSizes,
    drop_near_duplicates,
    group_near_duplicates,
)
from tablelift.llm.odd_sketches import SketchConfig, hamming_distances
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    reference_connected_components,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_equals_sql, to_multiset

TINY_TASKS = TaskSizes(
    block_rows=4, crowd_rows=4, quota_growth=2, cell_shingles=500, cell_pairs=5
)


def make_shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicates(rows):
    shingle_sets = [
        (doc_id, make_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    groups = reference_connected_components(dict(shingle_sets), edges)
    return [
        (
            doc_id,
            len(make_shingles(text)),
            groups.get(doc_id),
            groups.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def make_word_sequence(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_adversarial_corpus():
    """Build a corpus of transitive matches, borderline pairs, a loose cluster, and boilerplate."""
    rng = random.Random(1)
    texts = [
        make_word_sequence("chain", start, start + 60) for start in range(0, 90, 6)
    ]
    texts += [make_word_sequence("at", 0, 34), make_word_sequence("at", 0, 44)]
    texts += [make_word_sequence("under", 0, 78), make_word_sequence("under", 0, 103)]
    for variant in range(40):
        words = make_word_sequence("cloud", 0, 100).split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(100)] = f"edit{variant}"
        texts.append(" ".join(words))
    texts += [
        f"{make_word_sequence('passage', 0, 60)} {make_word_sequence(f'own{n}x', 0, 6 + n)}"
        for n in range(20)
    ]
    texts += ["Two Words", "two\nwords", "words two", "a a a a a", "a a a a a a a"] * 3
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, "two words"),
        (0, make_word_sequence("under", 0, 80)),
    ]


@pytest.mark.parametrize(
    "sizes",
    [TaskSizes(), TINY_TASKS],
    ids=["usual", "tiny tasks"],
)
def test_groups_match_brute_force(spark, configure, sizes):
    configure(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(10 * sizes.block_rows)}
    )
    rows = make_adversarial_corpus()
    actual = group_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows)), sizes=sizes
    )
    assert to_multiset(actual) == to_multiset(brute_force_duplicates(rows))


def test_large_group_verifies_about_one_pair_per_member(spark, monkeypatch):
    original_verify = near_duplicates._confirmed
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_spy)
    rows = [
        (n, f"{make_word_sequence('common', 0, 60)} own{n % 2000}") for n in range(3000)
    ]
    actual = group_near_duplicates(make_documents_df(spark, rows))
    assert to_multiset(actual.groupBy("component_id").count()) == to_multiset(
        [(0, 3000)]
    )
    assert sum(pair_counts) < 2 * 2000


def test_false_positive_candidates_do_not_mask_true_match(spark):
    # Sketches this small barely discriminate, so the only true match is often a late candidate.
    sketch_config = SketchConfig(sketch_bits=64, parity_bits=64, deviations=99)
    passage = make_word_sequence("passage", 0, 300)
    rows = [
        (n, f"{passage} {make_word_sequence(f'own{n % 12}x', 0, 55 + n // 12)}")
        for n in range(16)
    ]
    sizes = TaskSizes(quota_growth=3)
    actual = group_near_duplicates(make_documents_df(spark, rows), sketch_config, sizes)
    assert to_multiset(actual) == to_multiset(brute_force_duplicates(rows))


def test_documents_sharing_only_boilerplate_are_not_compared_pairwise(
    spark, monkeypatch
):
    original_tile_rows = near_duplicates.tile_rows
    max_bucket_sizes = []

    def tile_rows_spy(members_df, *args, **kwargs):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_tile_rows(members_df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "tile_rows", tile_rows_spy)
    rows = [
        (
            n,
            f"{make_word_sequence('passage', 0, 60)} {make_word_sequence(f'own{n}x', 0, 25)}",
        )
        for n in range(2000)
    ]
    rows += [(2000, f"{rows[7][1]} more")]
    actual = group_near_duplicates(
        make_documents_df(spark, rows), sizes=TaskSizes(crowd_rows=20)
    )
    assert to_multiset(actual.filter("NOT kept")) == to_multiset([(2000, 82, 7, False)])
    assert max_bucket_sizes[0] > 500 and max(max_bucket_sizes[1:], default=0) <= 22


def test_sketch_distances_estimate_high_jaccard_similarities():
    sketch_config = SketchConfig()
    shifts = np.array([0, 10, 50, 140] * 50)
    texts = [
        make_word_sequence(f"w{n}x", start, start + 1004)
        for n, shift in enumerate(shifts)
        for start in (0, shift)
    ]
    sketches = unpack_rows(
        sketch_config.signatures(pa.array(texts)).field("sketch"), np.uint64
    )
    distances = hamming_distances(sketches[::2], sketches[1::2])
    errors = (
        sketch_config.similarity(distances) - (1000 - shifts) / (1000 + shifts)
    ).reshape(-1, 4)
    assert (np.sqrt((errors**2).mean(axis=0)) <= [0, 0.015, 0.03, 0.04]).all()
    assert distances.max() <= sketch_config.max_distance


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = make_word_sequence("w", 0, 40)
    rows = [
        (3, f"{text} more"),
        (2, text, "a"),
        (2, text, "a"),
        (4, ""),
        (5, ""),
        (None, text),
    ]
    df = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "lang")) == to_multiset(
        [(2, "a"), (4, None), (5, None), (None, None)]
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    actual = near_duplicate_groups(spark, str(data_dir / "sf0.01")).toArrow()
    assert_equals_sql(actual, jobs_sql.NEAR_DUPLICATE_GROUPS, data_dir / "sf0.01")
