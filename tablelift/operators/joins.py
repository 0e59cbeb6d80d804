"""Skew-tolerant equi-joins.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle. A side that was just grouped by the join key is already partitioned by it and is not
shuffled again, so a hot key on the other side ends up in a single task. `join_on_keys` therefore
adds a hash of the key to the join condition. This does not change the result, but it forces a
shuffle on both sides, which AQE can split, and gives long string keys a cheap sort prefix.

No broadcast hints are used, so Spark broadcasts a side only after checking its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.functions.columns import escaped


def join_on_keys(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Join on columns with the same name, preserving the column order and types of `df`.

    Join keys of different types are compared in their wider common type, as in SQL.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. With `nulls_match`, keys are compared with
    null-safe equality. Pass `hot_keys=False` when the key is unique in `df`: there is no skew to
    handle, and an already grouped `other` avoids a second shuffle. A hot key in `other` can only
    be split in an inner join; for other join types, aggregate `other` by key first.
    """
    aliases = {name: f"_other_{name}" for name in on}
    left_keys, right_keys = [], []
    for name, alias in aliases.items():
        key_pair = F.col(escaped(name)), F.col(escaped(alias))
        if df.schema[name].dataType != other.schema[name].dataType:
            common_type = (
                df.select(key_pair[0])
                .union(other.select(key_pair[0]))
                .schema[0]
                .dataType
            )
            key_pair = [key.cast(common_type) for key in key_pair]
        left_keys.append(key_pair[0])
        right_keys.append(key_pair[1])
    conditions = [
        a.eqNullSafe(b) if nulls_match else a == b
        for a, b in zip(left_keys, right_keys)
    ]
    if hot_keys:
        conditions.insert(0, F.xxhash64(*left_keys) == F.xxhash64(*right_keys))
    other = other.toDF(*[aliases.get(name, name) for name in other.columns])
    joined = df.join(other, conditions, how)
    return (
        joined if how in ("left_semi", "left_anti") else joined.drop(*aliases.values())
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], **options: bool
) -> DataFrame:
    """Return rows whose key is in `keys_df`. `options` are passed to `join_on_keys`."""
    return join_on_keys(df, keys_df.select(*on).distinct(), on, "left_semi", **options)


def anti_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], **options: bool
) -> DataFrame:
    """Return rows whose key is not in `keys_df`. `options` are passed to `join_on_keys`."""
    return join_on_keys(df, keys_df.select(*on).distinct(), on, "left_anti", **options)


def flag_matching(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], flag: str, **options: bool
) -> DataFrame:
    """Add a boolean column named `flag` indicating whether each row's key is in `keys_df`."""
    distinct_keys = keys_df.select(*on).distinct().withColumn(flag, F.lit(True))
    return join_on_keys(df, distinct_keys, on, "left", **options).withColumn(
        flag, F.col(flag).isNotNull()
    )


def cast_like(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Cast the given columns to their types in `reference_df`."""
    target_types = {name: reference_df.schema[name].dataType for name in columns}
    casts = {
        name: F.col(escaped(name)).cast(data_type)
        for name, data_type in target_types.items()
        if df.schema[name].dataType != data_type
    }
    return df.withColumns(casts) if casts else df
