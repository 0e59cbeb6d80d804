"""Exact edit-distance join that uses blocking to avoid all-pairs comparison within a group.

If a name is split into k + 1 segments, any string within k edits of it contains one of those
segments unchanged, at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
An equi-join on segments therefore finds every candidate. Names that share a segment form a block.
Common prefixes make some blocks oversized; in those, the shared segment is removed from both sides,
which keeps them within k edits, and the remainders are split again. No candidate is ever dropped.

A string within e < k edits contains one of the last e + 1 segments unchanged, so the first split,
the only one applied to all names, can be reused to search at every smaller distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.operators.joins import join_on_keys, semi_join, anti_join
from tablelift.operators.mutations import union_all
from tablelift.workspace import materialize, materialize_with_aggregates

# Costs measured in comparisons: roughly that of re-splitting one name, and the minimum for a pass.
_COMPARISONS_PER_SPLIT = 16
_COMPARISONS_PER_PASS = 1_000_000


class _PendingBlocks(NamedTuple):
    """Rows still to be matched, and the maximum number of probes per block after the next split."""

    probes: DataFrame
    names: DataFrame
    most_probes: int
    whole_texts: bool = False


def find_closest_matches(
    probes: DataFrame,
    names: DataFrame,
    text: str,
    *,
    within: Sequence[str] = (),
    max_distance: int = 2,
) -> DataFrame:
    """Return the closest `find_fuzzy_matches` row per matched probe, breaking ties by `text`."""
    matches = find_fuzzy_matches(
        probes, names, text, within=within, max_distance=max_distance, closest_only=True
    )
    return materialize(_keep_closest(matches, text, "probe"))


def find_fuzzy_matches(
    probes: DataFrame,
    names: DataFrame,
    text: str,
    *,
    within: Sequence[str] = (),
    max_distance: int = 2,
    probes_per_block: int = 64,
    closest_only: bool = False,
) -> DataFrame:
    """Match each probe to the rows of `names` whose `text` is at most `max_distance` edits away.

    Both sides must be equal on the `within` columns. Edits are counted in Unicode code points. The
    result holds the two rows as the structs `probe` and `match`, plus their `distance`; a pair can
    appear once per shared segment. Blocks with more than `probes_per_block` probes are split again,
    as are smaller ones while many names remain. This bounds the comparisons per name without
    changing which pairs are found. With `closest_only`, a pair may be omitted if its probe has a
    closer match: at each distance, oversized blocks are searched only for probes with no match at
    a smaller one, since every additional edit multiplies both the candidates and the pairs.
    """
    length = F.length(text)
    candidate_lengths = F.sequence(
        F.greatest(length - max_distance, F.lit(0)), length + max_distance
    )
    probes = _build_initial_blocks(
        probes, text, within, "probe", F.explode(candidate_lengths)
    )
    names = _build_initial_blocks(names, text, within, "match", length)
    probe, match = F.col("probe"), F.col("match")
    distance = F.levenshtein(probe[text], match[text], max_distance)
    # Block keys are hashes, so recheck the group columns to guard against collisions.
    for name in within:
        distance = F.when(probe[name] == match[name], distance)

    compare = partial(
        _compare_blocks,
        text=text,
        distance=distance,
        probes_per_block=probes_per_block,
        closest_only=closest_only,
    )
    initial_blocks = _PendingBlocks(probes, names, probes_per_block, whole_texts=True)
    pairs, oversized = compare(initial_blocks, max_distance)
    results = [pairs]
    distances = range(1, max_distance + 1) if closest_only else [max_distance]
    for edits in distances if oversized else ():
        segment_filter = F.col("piece") >= max_distance - edits
        probes = oversized.probes.filter(segment_filter)
        names = oversized.names.filter(segment_filter)
        if closest_only:
            closer_matches = union_all(results).filter(F.col("distance") < edits)
            probes, unmatched_count = materialize_with_aggregates(
                anti_join(probes, closer_matches, ["probe"]), F.count("*")
            )
            if not unmatched_count:
                continue
        pending = _PendingBlocks(probes, names, oversized.most_probes)
        while pending:
            pairs, pending = compare(pending, edits)
            results.append(pairs)
        if edits < max_distance:
            results = [materialize(_keep_closest(union_all(results), text, "probe"))]
    return union_all(results)


def _compare_blocks(
    blocks: _PendingBlocks,
    edits: int,
    *,
    text: str,
    distance: Column,
    probes_per_block: int,
    closest_only: bool,
) -> tuple[DataFrame, _PendingBlocks | None]:
    """Split blocks once and return the matches from small blocks, plus any oversized blocks."""
    probes = _split_into_segments(blocks.probes, edits, max_shift=edits)
    names = _split_into_segments(blocks.names, edits, max_shift=0)
    # Splitting a remainder of at most k characters cannot rule out any candidates.
    probe_counts = probes.filter(F.col("size") > edits).groupBy("block").count()
    oversized, oversized_count = materialize_with_aggregates(
        probe_counts.filter(F.col("count") > blocks.most_probes).select("block"),
        F.count("*"),
    )
    block_probes = probes.select("block", "probe")
    if oversized_count:
        # Replace an oversized block's probes with one null, so the same join selects its names.
        block_probes = join_on_keys(block_probes, oversized, ["block"], "left_anti")
        block_probes = block_probes.unionByName(oversized, allowMissingColumns=True)
    if blocks.whole_texts:
        candidates = _join_first_split(names, block_probes, text, edits)
    else:
        candidates = join_on_keys(names, block_probes, ["block"])
    candidates = candidates.withColumn("distance", distance)
    if not oversized_count:
        return _filter_within_distance(candidates), None

    probe = F.col("probe")
    pending_name = F.when(probe.isNull(), F.struct(*names.columns)).alias("going_on")
    matched = F.when(probe.isNotNull(), F.col("match")).alias("match")
    candidates = candidates.filter("probe IS NULL OR distance >= 0")
    candidates = candidates.select(pending_name, probe, matched, "distance")
    candidates, pending_count = materialize_with_aggregates(
        (
            _keep_closest(candidates, text, "going_on", "probe")
            if closest_only
            else candidates
        ),
        F.count("going_on"),
    )
    if not pending_count:
        return _filter_within_distance(candidates), None
    split_threshold = max(
        _COMPARISONS_PER_SPLIT, _COMPARISONS_PER_PASS // pending_count
    )
    names = candidates.filter("probe IS NULL").select("going_on.*")
    probes = materialize(semi_join(probes, names, ["block"]).distinct())
    return _filter_within_distance(candidates), _PendingBlocks(
        probes, names, min(probes_per_block, split_threshold)
    )


def _join_first_split(
    names: DataFrame, block_probes: DataFrame, text: str, edits: int
) -> DataFrame:
    """Join on block. Every name is shuffled here, so flatten it and rebuild its remainder later."""
    fields = {
        f"match_{i}": field.name
        for i, field in enumerate(names.schema["match"].dataType)
    }
    flattened = names.select("block", "piece", "match.*").toDF(
        "block", "piece", *fields
    )
    match = F.struct(*[F.col(alias).alias(name) for alias, name in fields.items()])
    size = F.length(match[text])
    remainder = _remove_segment(match[text], size, *_segment_bounds(size, edits))
    return join_on_keys(flattened, block_probes, ["block"]).withColumns(
        {"match": match, **remainder}
    )


def _filter_within_distance(candidates: DataFrame) -> DataFrame:
    return candidates.select("probe", "match", "distance").filter("distance >= 0")


def _keep_closest(pairs: DataFrame, text: str, *keys: str) -> DataFrame:
    best = F.min(
        F.struct("distance", F.col("match")[text].alias("text"), "match")
    ).alias("best")
    return pairs.groupBy(*keys).agg(best).select(*keys, "best.match", "best.distance")


def _build_initial_blocks(
    df: DataFrame, text: str, within: Sequence[str], alias: str, size: Column
) -> DataFrame:
    """Assign rows to blocks by group and `size`, the length of the names they can match."""
    with_size = df.dropna(subset=[text, *within]).select(
        F.struct("*").alias(alias), F.col(text).alias("rest"), size.alias("size")
    )
    return with_size.withColumn(
        "block", F.xxhash64(*[F.col(alias)[name] for name in within], "size")
    )


def _split_into_segments(df: DataFrame, max_distance: int, max_shift: int) -> DataFrame:
    """Explode rows by segment and shift, moving that segment from the text into the block key."""
    segment, shift, size, remainder = (
        F.col(name) for name in ("piece", "shift", "size", "rest")
    )
    # Some unchanged segment i has at most i edits before it and at most k - i after it.
    positions = [
        F.struct(F.lit(index).alias("piece"), F.lit(offset).alias("shift"))
        for index in range(max_distance + 1)
        for offset in range(-min(index, max_shift), min(index, max_shift) + 1)
    ]
    base_start, width = _segment_bounds(size, max_distance)
    start = base_start + shift
    edits_after = F.abs(F.length(remainder) - size - shift)
    block = F.xxhash64("block", segment, F.substring(remainder, start + 1, width))
    return (
        df.drop("piece")
        .select("*", F.inline(F.array(*positions)))
        .filter(
            start.between(0, F.length(remainder) - width)
            & (edits_after <= max_distance - segment)
        )
        .withColumns({"block": block, **_remove_segment(remainder, size, start, width)})
        .drop("shift")
    )


def _segment_bounds(size: Column, max_distance: int) -> tuple[Column, Column]:
    """Return the start and width of the segment indexed by `piece` in a name of length `size`."""
    segment = F.col("piece")
    num_segments = max_distance + 1
    start = F.floor(segment * size / num_segments).cast("int")
    return start, F.floor((segment + 1) * size / num_segments).cast("int") - start


def _remove_segment(
    text: Column, size: Column, start: Column, width: Column
) -> dict[str, Column]:
    """Return the `rest` and `size` columns after removing a segment from `text`."""
    remainder = F.concat(F.left(text, start), F.substr(text, start + width + 1))
    return {"rest": remainder, "size": size - width}
