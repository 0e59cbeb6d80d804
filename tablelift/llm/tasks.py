"""Helpers for running Arrow functions in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.llm.arrays import bounded_slices, byte_lengths, run_starts
from tablelift.workspace import create_scratch_folder

SLICE_BYTES = 4 << 20

# Keep batches small: the JVM (off-heap) and the Python worker each hold several copies of one.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"
_ship_lock = Lock()


def prepare_workers() -> None:
    """Ship this package to the Python workers and limit the Arrow batch size.

    A batch size already configured on the session is left unchanged.
    """
    spark = SparkSession.active()
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    with _ship_lock:
        _ship_package_once(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_package_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = create_scratch_folder(SparkSession.active())
    zip_name = f"{package_dir.name}-for-workers.zip"
    folder.create_file(zip_name, buffer.getvalue())
    context.addPyFile(folder.path(zip_name))


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes`. An oversized text gets its own slice."""
    for row_slice in bounded_slices(byte_lengths(texts), slice_bytes):
        yield texts[row_slice].cast(pa.string())


def map_arrays(
    func: Callable[[pa.Array], Iterator[pa.Array]],
    column: Column | str,
    result_type: str,
) -> Column:
    """Apply `func` to a column as an Arrow UDF. It yields one or more arrays per input batch."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _with_memory_release(batches):
            yield from func(batch)

    prepare_workers()
    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to size-bounded slices of a text column. It returns one value per text."""

    def apply(texts: pa.Array) -> Iterator[pa.Array]:
        return map(func, text_slices(texts, slice_bytes))

    return map_arrays(apply, sanitize_text(text), result_type)


def map_batches(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    df: DataFrame,
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""
    prepare_workers()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(_with_memory_release(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    df: DataFrame,
    key_col: str,
    order_col: str,
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups. The caller must bound the group size.

    Small groups share a batch, sorted by the integer column `key_col` and then by `order_col`.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in _slice_batches(batches):
            last_group_start = run_starts(batch[key_col].to_numpy())[-1]
            if last_group_start or (
                pending and pending[-1][key_col][-1] != batch[key_col][0]
            ):
                yield from func(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.concat_batches(pending))

    return map_batches(
        apply, df.repartition(key_col).sortWithinPartitions(key_col, order_col), schema
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_rows = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        yield from (
            batch[start : start + slice_rows]
            for start in range(0, len(batch), slice_rows)
        )


def _with_memory_release(batches: Iterator) -> Iterator:
    """Release unused Arrow memory after each batch, so reused workers don't retain peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
