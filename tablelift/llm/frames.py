"""DataFrame helpers shared by the operators. All of them run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.workspace import materialize_with_aggregates

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_IDS = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def deterministic_uniform(*key: Column | str) -> Column:
    """Hash the key to a uniform value in [0, 1), so that task retries give the same result."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def broadcast_if_small(ids_df: DataFrame, count: int) -> DataFrame:
    """Broadcast a table of ids if its row count is small, to avoid shuffling the document text."""
    return F.broadcast(ids_df) if count <= MAX_BROADCAST_IDS else ids_df


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of a wide table `df` whose `id` appears in the narrow table `ids_df`."""
    distinct_ids_df, count = materialize_with_aggregates(
        ids_df.select("id").distinct(), F.count("*")
    )
    return df.join(broadcast_if_small(distinct_ids_df, count), "id", "left_semi")
