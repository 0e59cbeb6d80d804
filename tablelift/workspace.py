"""Materialize intermediate results in the cluster's shared checkpoint folder.

A result that is read more than once, or that feeds the next iteration of a loop, is written as a
Parquet table. Unlike a cache, it survives executor loss and gives Spark accurate size statistics
for choosing the next join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablelift.errors import MigrationError
from tablelift.files import TempFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise MigrationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tablelift-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder for persistent results."""
    return f"{get_shared_folder(spark)}/tablelift/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    return TempFolder(spark, f"{get_shared_folder(spark)}/tablelift")


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to a folder that must not exist yet, and read them back."""
    rows.write.parquet(folder, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate their lineage. The files are deleted on application exit."""
    return write_table(rows, create_scratch_folder(rows.sparkSession).path("rows"))


def materialize_with_aggregates(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute aggregates over them in the same pass.

    A single aggregate is returned as a scalar, and multiple aggregates as a tuple.
    """
    return IterationCheckpoints(rows.sparkSession).advance_with(rows, *aggregates)


def materialize_partitioned(
    rows: DataFrame, column: str, count: int
) -> list[DataFrame]:
    """Materialize `rows` in one pass as `count` partitions that can be read independently.

    `column` holds each row's zero-based partition index and is dropped from the results.
    """
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    folder = create_scratch_folder(spark)
    rows.write.parquet(folder.path("rows"), mode="errorifexists", partitionBy=column)

    def read_partition(partition_dir: str) -> DataFrame:
        paths = [folder.path(partition_dir)] if folder.exists(partition_dir) else []
        return spark.read.schema(schema).parquet(*paths)

    return [read_partition(f"rows/{column}={index}") for index in range(count)]


class IterationCheckpoints:
    """Checkpoints each iteration of a loop, deleting the previous one once the next is written.

    When used as a context manager, it also deletes the last checkpoint on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: TempFolder | None = None

    def __enter__(self) -> IterationCheckpoints:
        return self

    def __exit__(self, *_: object) -> None:
        self._supersede(None)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous checkpoint."""
        folder = create_scratch_folder(self._spark)
        materialized_df = write_table(rows, folder.path("rows"))
        self._supersede(folder)
        return materialized_df

    def advance_with(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, Any]:
        """Like `advance`, but also compute aggregates as in `materialize_with_aggregates`."""
        observation = Observation()
        aliased = [
            aggregate.alias(f"value_{index}")
            for index, aggregate in enumerate(aggregates)
        ]
        materialized_df = self.advance(rows.observe(observation, *aliased))
        metrics = observation.get
        values = tuple(metrics[f"value_{index}"] for index in range(len(aliased)))
        return materialized_df, values if len(values) > 1 else values[0]

    def _supersede(self, folder: TempFolder | None) -> None:
        if self._latest:
            self._latest.remove()
        self._latest = folder


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for a `with` block only, so long-running streams accumulate no files."""
    with IterationCheckpoints(rows.sparkSession) as checkpoints:
        yield checkpoints.advance(rows)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables do not wait for large ones.

    Waits for all submitted actions to finish before returning or raising.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
