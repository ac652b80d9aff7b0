"""Helpers for running this package's Python code in Spark tasks with bounded memory."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import portillon
from portillon.sources.files import Location
from portillon.sources.scratch import create_scratch_folder

Rows = Iterable[tuple]

_BATCH_BYTES = 4 * 2**20
_CONVERSION_BATCH_SIZE = 256
_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip file so current and future executors can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package_dir = Path(portillon.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = (
        Location(spark, create_scratch_folder(spark))
        / f"portillon-{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.qualified())
    _contexts_with_library.add(context)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow filesystem and path for use in a task."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Rows], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and returns tuples. Rows are transferred in Arrow batches."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in lots(func(_batches_to_tuples(batches)), _BATCH_BYTES):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Rows],
    schema: str,
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Stream each group through ``func``, which receives the group key and each row's non-key columns.

    Rows are sorted by those columns, so task retries are deterministic. ``tasks`` sets the number of partitions; if
    omitted, Spark chooses it based on the data size.
    """
    num_keys = len(keys)
    columns = [*keys, *(name for name in df.columns if name not in keys)]

    def apply_to_groups(partition: Iterator[tuple]) -> Rows:
        for key, group_rows in groupby(partition, lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group_rows))

    partitioned_df = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return map_rows(
        partitioned_df.select(*columns).sortWithinPartitions(*columns),
        apply_to_groups,
        schema,
    )


def lots(rows: Rows, target_bytes: int) -> Iterator[list[tuple]]:
    """Group consecutive rows into batches, yielding each once its estimated size reaches or exceeds ``target_bytes``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            8 + len(value) if isinstance(value, (bytes, str, list)) else 8
            for value in row
        )
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_SIZE):
            chunk = batch.slice(start, _CONVERSION_BATCH_SIZE)
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )
