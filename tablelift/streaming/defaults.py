"""Keep a migrated copy of the defaults up to date until the cutover.

Rewriting the whole table for every batch would cost as much for ten edits as for ten million, so
each batch appends only its latest edit per key to `DEFAULT_EDITS`. Parts of similar size are
compacted by key as they accumulate, and the `MERGED_DEFAULTS` view merges the remaining parts on
read. An `unset` is kept as a tombstone because an older `set` can still arrive at any time. At the
cutover, `publish_defaults` applies the edits to the defaults table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelift.plans.defaults import (
    DEFAULT_KEY,
    REJECTED_EDITS,
    SET,
    apply_edits,
    last_edits,
    screen_edits,
)
from tablelift.schema import DEFAULT_CHANGES, DEFAULTS, SCHEMAS
from tablelift.sources.snapshots import (
    Append,
    Snapshot,
    SnapshotStore,
    load_tables,
    open_input,
)
from tablelift.streaming.feed import BatchCommitter, FileStreamSource

DEFAULT_EDITS = "default_edits"
MERGED_DEFAULTS = "merged_defaults"

_MERGED_DEFAULTS_QUERY = """
SELECT field_id, user_id, last.json_value, last.change_id
FROM (
    SELECT field_id, user_id,
           max_by(struct(change_kind, json_value, change_id), struct(changed_at, change_id)) AS last
    FROM {default_edits}
    GROUP BY field_id, user_id
)
WHERE last.change_kind = 'set'
"""


def merge_defaults(
    spark: SparkSession, source: str, edits: FileStreamSource, output: str
) -> StreamingQuery:
    """Start or resume a stream that merges edits into a copy of the defaults in `source`.

    Invalid edits are written to `REJECTED_EDITS` with a rejection reason.
    """
    stream_df = edits.read(spark, DEFAULT_CHANGES).select(
        *SCHEMAS[DEFAULT_CHANGES].names
    )
    input_snapshot = open_input(spark, source, [DEFAULTS])
    store = SnapshotStore(spark, output)
    latest = store.start(
        input_snapshot, {REJECTED_EDITS: screen_edits(stream_df).rejected.schema}
    )
    if not latest.number:
        database = latest.database.with_tables(
            {DEFAULT_EDITS: _defaults_to_edits(input_snapshot.database[DEFAULTS])}
        )
        database = database.with_views({MERGED_DEFAULTS: _MERGED_DEFAULTS_QUERY})
        latest = store.publish(latest, database, "exported defaults")

    def stage_batch(base: Snapshot, batch_df: DataFrame, label: str) -> Snapshot:
        accepted_df, rejected_df = screen_edits(batch_df)
        appends = {
            DEFAULT_EDITS: Append(last_edits(accepted_df), compact=last_edits),
            REJECTED_EDITS: Append(rejected_df),
        }
        return store.stage(base, base.database, label, appends)

    writer = stream_df.writeStream.foreachBatch(
        BatchCommitter(store, latest, stage_batch)
    )
    return edits.start(writer, output)


def read_current_defaults(spark: SparkSession, output: str) -> DataFrame:
    """Read the defaults as of the last batch, each with its latest edit's `change_id`, if any."""
    return load_tables(spark, output, MERGED_DEFAULTS)[MERGED_DEFAULTS]


def publish_defaults(spark: SparkSession, output: str) -> DataFrame:
    """Commit the merged defaults as the defaults table, with all its columns, and return it.

    Stop the stream first. It can be resumed afterwards and its result published again.
    """
    store = SnapshotStore(spark, output)
    latest = store.read()
    defaults_df = latest.database[DEFAULTS].filter("field_id IS NOT NULL")
    deduped_df = defaults_df.groupBy(*DEFAULT_KEY).agg(
        F.min_by(F.struct("*"), "id").alias("row")
    )
    edits_df = latest.database[DEFAULT_EDITS].filter("change_id IS NOT NULL")
    database = latest.database.with_tables(
        {DEFAULTS: apply_edits(deduped_df.select("row.*"), edits_df)}
    )
    # Carry the notes forward: a restart needs the last committed batch ID that they record.
    published = store.commit(
        store.stage(latest, database, "published defaults"), **latest.notes
    )
    return published.database[DEFAULTS]


def _defaults_to_edits(defaults_df: DataFrame) -> DataFrame:
    """Convert each key's lowest-ID row to a `set` with no timestamp, so any edit overrides it."""
    return (
        defaults_df.filter("field_id IS NOT NULL")
        .groupBy(*DEFAULT_KEY)
        .agg(F.min_by("json_value", "id").alias("json_value"))
        .withColumn("change_kind", F.lit(SET))
        .to(SCHEMAS[DEFAULT_CHANGES])
    )
