"""Count incoming edits per hour to find a low-traffic window for the cutover."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelift.database import Database
from tablelift.files import Folder
from tablelift.plans.defaults import SET, UNSET, rejection_reason
from tablelift.schema import DEFAULT_CHANGES
from tablelift.sources.snapshots import Snapshot, SnapshotStore, load_tables
from tablelift.streaming.feed import BatchCommitter, FileStreamSource

HOURLY_COUNTS = "hourly_counts"

_EDIT_KINDS = (SET, UNSET, "rejected")
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def count_edits(
    spark: SparkSession,
    edits: FileStreamSource,
    output: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a stream that counts distinct edits by event-time hour in `HOURLY_COUNTS`.

    Edits and their duplicates can arrive arbitrarily late, so a watermark would drop data. The
    stream keeps every edit ID in the state store instead, on executor disks rather than the heap.
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partitions.
    """
    stream_df = deduplicate_stream(
        _build_count_indicators(edits.read(spark, DEFAULT_CHANGES))
    ).drop("change_id")
    store = SnapshotStore(spark, output)
    empty_snapshot = Snapshot(0, Folder(spark, edits.path).uri, Database({}), {})
    latest = store.start(empty_snapshot, {HOURLY_COUNTS: stream_df.schema})

    def stage_batch(base: Snapshot, batch_df: DataFrame, label: str) -> Snapshot:
        totals = [F.sum(f"{name}_count").alias(f"{name}_count") for name in _EDIT_KINDS]
        counts_df = (
            base.database[HOURLY_COUNTS]
            .unionByName(batch_df)
            .groupBy("hour_start")
            .agg(*totals)
        )
        return store.stage(
            base, base.database.with_tables({HOURLY_COUNTS: counts_df}), label
        )

    writer = stream_df.writeStream.foreachBatch(
        BatchCommitter(store, latest, stage_batch)
    )
    with _state_store_settings(spark, state_partitions):
        return edits.start(writer.outputMode("update"), output)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the `set`, `unset` and rejected edit counts per `hour_start` as of the last batch."""
    return load_tables(spark, output, HOURLY_COUNTS)[HOURLY_COUNTS]


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. `current_timestamp` is constant within a batch, so a row is new
    if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def _build_count_indicators(edits: DataFrame) -> DataFrame:
    """Return each edit's `change_id` and `hour_start`, with a 0/1 indicator for each edit kind."""
    kind = F.when(rejection_reason().isNull(), F.col("change_kind")).otherwise(
        "rejected"
    )
    # `date_trunc` would convert via the session time zone and shift timestamps in a DST gap.
    midnight = F.col("changed_at").cast("date").cast("timestamp_ntz")
    return edits.select(
        "change_id",
        F.timestamp_add("HOUR", F.hour("changed_at"), midnight).alias("hour_start"),
        *[(kind == name).cast("bigint").alias(f"{name}_count") for name in _EDIT_KINDS],
    )


@contextmanager
def _state_store_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply state store settings, using RocksDB unless the session overrides it.

    A streaming query copies the session config at startup, so it is safe to restore it afterwards.
    """
    settings = {
        key: spark.conf.get(key, value) for key, value in _ROCKSDB_SETTINGS.items()
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
