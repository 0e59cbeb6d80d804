"""Mixing a corpus to target shares of tokens along several columns at once, in SQL functions.

Documents are summed into cells, one per combination of the columns' values. Iterative proportional
fitting then rakes the cells' weights: column after column, they are scaled so that each value gets
its tokens, until nothing moves. A cell's weight is its documents' probability of being drawn. The
documents themselves are only aggregated and looked up, so a dominant source is no hot key.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelift.functions.literals import map_value
from tablelift.llm.frames import WORD_PATTERN, deterministic_uniform, unique_column_name
from tablelift.operators.joins import join_on_keys
from tablelift.workspace import IterationCheckpoints

MAX_SMALL_TABLE_BYTES = 8 << 20

# What a text has to mention to be filed under a topic, for corpora that come without topics.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "technical": (" = ", "://", "();"),
    "contact": ("@", "phone"),
}

_CELL_BYTES = 64
_ITERATIONS_PER_LOCAL_JOB = 4
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FixedShares:
    """Target shares by value, `None` included. They need not add up to one.

    A value that is not listed gets nothing, and the share of a value without tokens goes to the
    others.
    """

    shares: Mapping[object, float]

    def __post_init__(self) -> None:
        if min(self.shares.values(), default=0) < 0:
            raise ValueError("shares must not be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        """A value's claim on the budget, relative to the others'."""
        listed = {
            key: float(share) for key, share in self.shares.items() if key is not None
        }
        share = F.coalesce(map_value(value, listed), F.lit(0.0))
        return F.when(value.isNull(), self.shares.get(None, 0.0)).otherwise(share)


@dataclass(frozen=True)
class TemperedShares:
    """Target shares in proportion to a power of each value's tokens: 1 keeps them, 0 evens them."""

    power: float

    def weight(self, value: Column, tokens: Column) -> Column:
        """A value's claim on the budget, relative to the others'."""
        return F.pow(tokens, self.power)


Targets = Mapping[str, FixedShares | TemperedShares]

BALANCED_TARGETS: Targets = {
    "topic": TemperedShares(0.9),
    "lang": TemperedShares(0.7),
    "source": TemperedShares(0.5),
}


def with_mixing_columns(
    documents: DataFrame, cues: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add `n_tokens`, the words and an end, and `topic`: the first with a cue, else `general`."""
    text = F.coalesce("text", F.lit(""))

    def first_topic(lowered: Column) -> Column:
        found = [
            F.when(lowered.contains(cue.lower()), topic)
            for topic in cues
            for cue in cues[topic]
        ]
        return F.coalesce(*found, F.lit("general"))

    n_tokens = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long") + 1
    topic = F.transform(F.array(F.lower(text)), first_topic)[0]
    return documents.withColumns({"n_tokens": n_tokens, "topic": topic})


def sample_mixture(
    documents: DataFrame,
    targets: Targets = BALANCED_TARGETS,
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
) -> DataFrame:
    """Add each document's calibrated `probability`, and whether it was drawn, as `sampled`.

    The drawn documents are expected to hold `token_share` of all `n_tokens`, divided among the
    values of each column in `targets` as its target says. Nothing is drawn twice: a value with too
    few tokens gives all that it has. If the targets cannot all be met, the last one prevails.

    Null is a value like any other, and a null `n_tokens` counts as none. The draw is a hash of
    `doc_id` and `seed`, so it repeats on every run and rows with one id, or none, share it.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "name at least one target, and a token share above 0 and up to 1"
        )
    levels = [f"level_{number}" for number in range(len(targets))]
    sums = documents.groupBy(
        *[F.col(name).alias(level) for name, level in zip(targets, levels)]
    )
    passes = IterationCheckpoints(documents.sparkSession)
    cells, (total, n_bytes) = passes.advance_with(
        sums.agg(
            F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("double").alias("tokens")
        ),
        F.coalesce(F.sum("tokens"), F.lit(0.0)),
        F.coalesce(
            F.sum(F.octet_length(F.concat_ws("", *levels)) + _CELL_BYTES), F.lit(0)
        ),
    )
    raking = _Raking(
        dict(zip(levels, targets.values())), n_bytes <= MAX_SMALL_TABLE_BYTES
    )
    cells = raking.with_goals(
        cells.withColumn("weight", F.lit(token_share)), token_share * total
    )
    cells = raking.fit(cells, passes, tolerance, max_sweeps)

    cell = unique_column_name(documents, "cell")
    cells = cells.select(
        F.struct(*levels, _sampling_probability().alias("probability")).alias(cell)
    )
    same = [
        F.col(name).eqNullSafe(F.col(cell)[level])
        for name, level in zip(targets, levels)
    ]
    joined = documents.join(F.broadcast(cells) if raking.is_small else cells, same)
    probability = F.col(cell)["probability"]
    drawn = deterministic_uniform("doc_id", F.lit(seed)) < probability
    return joined.withColumns({"probability": probability, "sampled": drawn}).drop(cell)


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


@dataclass(frozen=True)
class _Raking:
    """Proportional fitting on a table of cells.

    A table of checked, small size is swept several times within one task. A larger one is swept
    by aggregates and joins, to the same weights.
    """

    targets: Targets
    is_small: bool

    def with_goals(self, cells: DataFrame, budget: float) -> DataFrame:
        """Give each cell, per column, the tokens that its value is to get and is able to give."""
        goals = []
        for level, target in self.targets.items():
            values = (
                self._placed(cells).groupBy(level).agg(F.sum("tokens").alias("tokens"))
            )
            claim = F.when(
                F.col("tokens") > 0, target.weight(F.col(level), F.col("tokens"))
            )
            share = F.try_divide(claim, values.select(F.sum(claim)).scalar())
            goal = F.least(budget * F.coalesce(share, F.lit(0.0)), "tokens")
            goals.append((level, values.select(level, goal.alias(f"goal_{level}"))))
        for level, values in goals:
            cells = join_on_keys(cells, values, [level], nulls_match=True)
        return cells

    def fit(
        self,
        cells: DataFrame,
        passes: IterationCheckpoints,
        tolerance: float,
        max_sweeps: int,
    ) -> DataFrame:
        """Sweep until no probability moves by more than `tolerance`."""
        cells = passes.advance(cells)
        per_job = _ITERATIONS_PER_LOCAL_JOB if self.is_small else 1
        for _ in range(0, max_sweeps, per_job):
            cells = self._placed(cells)
            for _ in range(per_job):
                cells = self._sweep(
                    cells.withColumn("previous", _sampling_probability())
                )
            movement = F.max(F.abs(_sampling_probability() - F.col("previous")))
            cells, moved = passes.advance_with(cells, F.coalesce(movement, F.lit(0.0)))
            if moved <= tolerance:
                return cells
        _log.warning("the mixture is not settled after %d sweeps", max_sweeps)
        return cells

    def _placed(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.is_small else cells

    def _sweep(self, cells: DataFrame) -> DataFrame:
        drawn = F.sum(F.col("tokens") * _sampling_probability())
        for level in self.targets:
            if self.is_small:
                cells = cells.withColumn("drawn", drawn.over(Window.partitionBy(level)))
            else:
                margins = cells.groupBy(level).agg(drawn.alias("drawn"))
                cells = join_on_keys(cells, margins, [level], nulls_match=True)
            factor = F.coalesce(F.try_divide(f"goal_{level}", "drawn"), F.lit(0.0))
            cells = cells.withColumn("weight", F.col("weight") * factor).drop("drawn")
        return cells
