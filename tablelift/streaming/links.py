"""Resolve incoming link requests and append each new group link exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelift.operators.joins import semi_join, anti_join
from tablelift.operators.references import (
    LINK_KEY,
    get_record_ids,
    resolve_link_endpoints,
    validate_links,
)
from tablelift.plans.links import UNRESOLVED_REQUESTS, get_link_requests
from tablelift.schema import GROUP_LINKS, GROUP_MODEL, REGISTRY, SCHEMAS, STAGED_RECORDS
from tablelift.sources.snapshots import (
    Append,
    Snapshot,
    SnapshotStore,
    load_tables,
    open_input,
)
from tablelift.streaming.feed import BatchCommitter, FileStreamSource
from tablelift.workspace import materialize, materialized_briefly

ADDED_LINKS = "added_links"


def link_groups(
    spark: SparkSession, source: str, records: FileStreamSource, output: str
) -> StreamingQuery:
    """Start or resume a stream that appends requested links missing from `source` to `ADDED_LINKS`.

    The written links are the stream's only state, so duplicate requests can arrive arbitrarily
    late. Requests with an unknown endpoint are written to `UNRESOLVED_REQUESTS` with a reason.
    """
    stream_df = get_link_requests(records.read(spark, STAGED_RECORDS))
    input_snapshot = open_input(spark, source, [REGISTRY, GROUP_LINKS])
    groups_df = materialize(
        get_record_ids(input_snapshot.database[REGISTRY], GROUP_MODEL)
    )
    unresolved_df = validate_links(
        resolve_link_endpoints(stream_df, groups_df)
    ).rejected
    new_tables = {
        ADDED_LINKS: SCHEMAS[GROUP_LINKS],
        UNRESOLVED_REQUESTS: unresolved_df.schema,
    }
    store = SnapshotStore(spark, output)
    latest = store.start(input_snapshot, new_tables)

    # Prefilter both large tables with a semi join on the batch's keys. As long as the batch is
    # small enough to broadcast, they are only scanned and never shuffled.
    def stage_batch(base: Snapshot, batch_df: DataFrame, label: str) -> Snapshot:
        keys_df = batch_df.select("module", "name").union(
            batch_df.select("ref_module", "ref_name")
        )
        batch_groups_df = semi_join(
            groups_df, keys_df, ["module", "name"], hot_keys=False
        )
        with materialized_briefly(
            resolve_link_endpoints(batch_df, batch_groups_df)
        ) as resolved_df:
            accepted_df, rejected_df = validate_links(resolved_df)
            links_df = accepted_df.select(*LINK_KEY).distinct()
            existing_df = (
                base.database[GROUP_LINKS]
                .select(*LINK_KEY)
                .union(base.database[ADDED_LINKS])
            )
            new_links_df = anti_join(
                links_df,
                semi_join(existing_df, links_df, LINK_KEY),
                LINK_KEY,
                hot_keys=False,
            )
            appends = {
                ADDED_LINKS: Append(new_links_df),
                UNRESOLVED_REQUESTS: Append(rejected_df),
            }
            return store.stage(base, base.database, label, appends)

    writer = stream_df.writeStream.foreachBatch(
        BatchCommitter(store, latest, stage_batch)
    )
    return records.start(writer, output)


def read_added_links(spark: SparkSession, output: str) -> DataFrame:
    """Read the links appended as of the last batch."""
    return load_tables(spark, output, ADDED_LINKS)[ADDED_LINKS]
