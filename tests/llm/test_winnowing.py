import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tablelift.llm import winnowing
from tablelift.llm.winnowing import (
    fingerprint,
    jaccard_similarity,
    find_shared_hashes,
    add_fingerprints,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import make_df, get_physical_plan

SPARK_SEED = 42


def reference_rolling_hashes(tokens, k):
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), SPARK_SEED) for token in tokens
    ]
    token_hashes += [0] * (k - len(token_hashes)) if token_hashes else []
    rolling_hash, hashes = 0, []
    for position, token_hash in enumerate(token_hashes):
        outgoing = token_hashes[position - k] << k if position >= k else 0
        rolling_hash = (rolling_hash << 1 ^ token_hash ^ outgoing) % 2**64
        hashes.append(rolling_hash - 2**64 * (rolling_hash >= 2**63))
    return hashes[k - 1 :]


def reference_fingerprint(text, k, window):
    words = split_words((text or "").lower())
    hashes = reference_rolling_hashes(
        [word[i : i + 32] for word in words for i in range(0, len(word), 32)], k
    )
    positions = set()
    for start in range(max(len(hashes) - window + 1, bool(hashes))):
        window_positions = range(start, min(start + window, len(hashes)))
        positions.add(
            min(window_positions, key=lambda position: (hashes[position], -position))
        )
    return [(position, hashes[position]) for position in sorted(positions)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 4), (3, 7)])
def test_fingerprints_match_rolling_hash_reference(spark, k, window):
    rng = random.Random(k)
    rows_with_ties = [(n, " ".join(rng.choices("ab", k=n))) for n in range(40)]
    rows = [*rows_with_ties, (50, generate_prose(rng, 300)), *make_edge_case_rows()]
    fingerprinted_df = add_fingerprints(
        add_conflicting_columns(make_documents_df(spark, rows)), k=k, window=window
    )
    assert [row.fingerprint for row in fingerprinted_df.collect()] == [
        reference_fingerprint(text, k, window) for _, text in rows
    ]


def test_ties_select_rightmost_position(spark):
    entries = (
        make_documents_df(spark, [(1, "a " * 9)])
        .select(fingerprint("text", k=2, window=4))
        .first()[0]
    )
    assert [entry.position for entry in entries] == [3, 4, 5, 6, 7]


def test_shared_passage_at_guarantee_threshold_matches_at_correct_offset(spark):
    rng, pairs = random.Random(2), []
    for _ in range(100):
        passage = [f"shared{rng.random()}" for _ in range(5 + 8 - 1)]
        left_offset = rng.randrange(30)
        right_offset = rng.randrange(30)
        offsets = {"l": left_offset, "r": right_offset}
        texts = [
            " ".join([filler] * n + passage + [filler] * 9)
            for filler, n in offsets.items()
        ]
        pairs.append((*texts, left_offset - right_offset))
    matches_df = make_df(spark, "a string, b string, shift int", pairs).select(
        "shift", find_shared_hashes(fingerprint("a"), fingerprint("b")).alias("shared")
    )
    for shift, shared in matches_df.collect():
        assert {match.left - match.right for match in shared} == {shift}


def test_jaccard_similarity_reflects_text_overlap(spark):
    rng = random.Random(3)
    text = generate_prose(rng, 900)
    other_text = generate_prose(rng, 900, "south")
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (text, f"{text} {other_text}"),
        (text, other_text),
    ]
    pairs += [(None, ""), (text, "")]
    similarity = jaccard_similarity(fingerprint("a"), fingerprint("b"))
    actual = [
        row[0]
        for row in make_df(spark, "a string, b string", pairs)
        .select(similarity)
        .collect()
    ]
    assert actual == [1, pytest.approx(0.5, abs=0.05), 0, 1, 0]


def test_supports_character_level_tokens(spark):
    fingerprint_col = winnowing.format_fingerprint(
        fingerprint("text", token=winnowing.CHARACTER_PATTERN)
    )
    df = make_documents_df(
        spark, [(1, "A do run run run, a do run run"), (2, "adorunrunrun,adorunrun")]
    )
    spaced, unspaced = (row[0] for row in df.select(fingerprint_col).collect())
    assert spaced == unspaced and spaced.count(":") > 1


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("text"))
    plan = get_physical_plan(add_fingerprints(df))
    assert "Python" not in plan and "Exchange" not in plan
    assert add_fingerprints(make_documents_df(spark, [])).isEmpty()
