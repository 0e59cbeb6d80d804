"""Read a folder of incoming files as a stream and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablelift.errors import CommitError
from tablelift.schema import SCHEMAS
from tablelift.sources.snapshots import Snapshot, SnapshotStore


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source backed by a folder of incoming Parquet files.

    If `poll_every` is set to a trigger interval such as `1 minute`, the stream runs until stopped.
    Otherwise it processes the available files and terminates; the next run picks up any new files.
    `schema` overrides the table's declared schema, for files with extra columns.
    """

    path: str
    files_per_batch: int = 1000
    poll_every: str | None = None
    schema: StructType | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files as a streaming DataFrame of `table` rows."""
        reader = spark.readStream.schema(self.schema or SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start the streaming query with its checkpoint location under `output`."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )


class BatchCommitter:
    """An idempotent `foreachBatch` function that commits one snapshot per batch.

    Spark may replay the last batch after a restart. Each commit records its batch ID, so replaying
    an already committed batch does not change any table.
    """

    def __init__(
        self,
        store: SnapshotStore,
        latest: Snapshot,
        stage_batch: Callable[[Snapshot, DataFrame, str], Snapshot],
    ):
        if "batch" in latest.notes and not store.folder.exists("progress"):
            raise CommitError(
                f"{store.folder.uri} has lost the record of which files were read"
            )
        self._store = store
        self._latest = latest
        self._stage = stage_batch

    def __call__(self, batch: DataFrame, number: int) -> None:
        if number <= self._latest.notes.get("batch", -1):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        staged = self._stage(self._latest, batch, f"batch {number}")
        self._latest = self._store.commit(staged, batch=number)
