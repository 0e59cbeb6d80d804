"""Blank the bodies of unported views incrementally while a long export is still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelift.operators.joins import join_on_keys
from tablelift.operators.mutations import update
from tablelift.ownership import get_unported_view_ids
from tablelift.plans.post import BLANK_BODY
from tablelift.schema import MODULES, REGISTRY, VIEWS
from tablelift.sources.snapshots import load_tables
from tablelift.streaming.feed import FileStreamSource
from tablelift.workspace import materialize


def blank_views(
    spark: SparkSession, source: str, views: FileStreamSource, output: str
) -> StreamingQuery:
    """Start or resume a stream that migrates views using the registry and modules in `source`.

    Each view is appended once with all its columns and a `blanked` flag. Blanked views keep their
    original body in `saved_arch_db`. Spark's file sink tracks committed files, so a restart
    neither loses nor duplicates rows.
    """
    unported_ids_df = get_unported_view_ids(
        load_tables(spark, source, REGISTRY, MODULES)
    )
    flags_df = materialize(unported_ids_df.distinct()).withColumn(
        "blanked", F.lit(True)
    )
    flagged_df = join_on_keys(
        views.read(spark, VIEWS), flags_df, ["id"], "left", hot_keys=False
    )
    is_blanked = F.col("blanked")
    with_backup_df = flagged_df.withColumns(
        {
            "blanked": is_blanked.isNotNull(),
            "saved_arch_db": F.when(is_blanked, F.col("arch_db")),
        }
    )
    writer = update(
        with_backup_df, {"arch_db": BLANK_BODY}, is_blanked
    ).writeStream.format("parquet")
    return views.start(writer.option("path", _table_path(output)), output)


def read_migrated_views(spark: SparkSession, output: str) -> DataFrame:
    """Read the views appended as of the last batch."""
    return spark.read.parquet(_table_path(output))


def _table_path(output: str) -> str:
    return f"{output}/{VIEWS}.parquet"
