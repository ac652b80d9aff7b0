"""Read WARC records from ZIP packages by byte range, without extracting them.

One task per package reads the central directory to locate the indexes. The indexes are then read in splits to locate
the records. Finally, records are partitioned by byte offset, so a package of any size is read in parallel and
filtering the index fetches only the matching records.
"""

import gzip
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    from_json,
    lit,
    sequence,
    struct,
    substring_index,
    when,
)

from portillon.llm.archives.records import RECORD_SCHEMA, REVISIT, Record, decode_record
from portillon.llm.archives.zip_directory import STORED, ArchiveError, iter_zip_members
from portillon.llm.tasks import Rows, resolve_filesystem, map_groups
from portillon.operators.joins import lookup
from portillon.sources.scratch import materialize

RANGE_BYTES = 8 * 2**20

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
# Records separated by at most this many bytes are fetched in a single request.
_MAX_COALESCE_GAP_BYTES = 64 * 2**10
_READS_PER_TASK = 16


def read_packages(packages: DataFrame, *, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all indexed records from the fully qualified package URIs in column ``path``; see ``fetch_records``."""
    return fetch_records(
        read_index_entries(packages, range_bytes=range_bytes), range_bytes=range_bytes
    )


def read_index_entries(
    packages: DataFrame, *, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the packages' CDXJ indexes, returning ``url``, ``digest``, ``path``, ``start`` and ``length`` per record.

    Null and duplicate paths are ignored. ``start`` is null if an entry is malformed or points outside its archive.
    Raises if a package does not support range reads: no central directory, no index, or a ZIP-compressed archive.
    """
    schema = "path string, name string, is_index boolean, splittable boolean, start bigint, size bigint"
    members = materialize(
        _map_reads(packages.select("path").dropna(), ["path"], _members, schema)
    )

    max_offset = when(col("splittable"), col("size") - 1).otherwise(0)
    ranges = members.filter("is_index AND size > 0").select(
        "path",
        explode(sequence(lit(0), max_offset, lit(range_bytes))).alias("first"),
        *members.columns[1:],
    )

    def read_ranges(key: tuple, indexes: Iterator[tuple]) -> Rows:
        path, range_start = key
        for name, _, splittable, start, size in indexes:
            with _open_archive(path) as file:
                lines = (
                    _read_lines_in_range(file, start, size, range_start, range_bytes)
                    if splittable
                    else _read_compressed_lines(file, name)
                )
                entry_lines = (
                    line for line in lines if line.strip() and not line.startswith(b"!")
                )
                yield from (
                    (path, line.decode(errors="replace")) for line in entry_lines
                )

    lines = _map_reads(
        ranges, ["path", "first"], read_ranges, "path string, line string"
    )
    entry_schema = (
        "url string, digest string, filename string, offset string, length string"
    )
    entries = lines.select(
        "path",
        from_json(expr("substring(line, instr(line, ' {'))"), entry_schema).alias(
            "entry"
        ),
    )
    archives = members.filter("NOT is_index").select(
        "path", _base_name("name"), "start", "size"
    )
    joined = lookup(
        entries.select("*", _base_name("entry.filename")),
        archives,
        ["path", "filename"],
    )
    offset = col("entry.offset").try_cast("bigint")
    length = col("entry.length").try_cast("bigint")
    in_bounds = (offset >= 0) & (length > 0) & (length <= col("size") - offset)
    start = when(in_bounds, col("start") + offset)
    return joined.select(
        "entry.url",
        "entry.digest",
        "path",
        start.alias("start"),
        length.alias("length"),
    )


def fetch_records(entries: DataFrame, *, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fetch one row per index entry, with ``path``, ``start``, the ``RECORD_SCHEMA`` columns and ``error``.

    If a record cannot be read, its record columns are null and ``error`` holds the reason.
    """
    ranges = entries.select(
        "path", expr(f"start div {range_bytes}").alias("range"), "start", "length"
    )
    return _map_reads(
        ranges,
        ["path", "range"],
        _fetch_record_group,
        f"path string, start bigint, {RECORD_SCHEMA}, error string",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record, and add that record's page id as ``refers_to``.

    These are null if the referenced record is missing. ``records`` is scanned twice, so materialize it first.
    """
    original = first(struct("page_id", *columns)).alias("original")
    originals = records.filter(col("record_type") != REVISIT).groupBy(
        col("record_id").alias("refers_to_id")
    )
    revisits = lookup(
        records.filter(col("record_type") == REVISIT),
        originals.agg(original),
        ["refers_to_id"],
    )
    resolved_columns = {name: col("original")[name] for name in columns} | {
        "refers_to": col("original.page_id")
    }
    non_revisits = records.filter(~col("record_type").eqNullSafe(REVISIT))
    return non_revisits.unionByName(
        revisits.withColumns(resolved_columns).drop("original"),
        allowMissingColumns=True,
    )


def _map_reads(
    locations: DataFrame,
    keys: Sequence[str],
    read_fn: Callable[[tuple, Iterator[tuple]], Rows],
    schema: str,
) -> DataFrame:
    """Call ``read_fn`` once per key, scaling the task count with the number of reads.

    Spark would otherwise size partitions by the tiny location rows and assign gigabytes of I/O to a single task.
    """
    locations = materialize(locations)
    num_reads = locations.select(*keys).distinct().count()
    num_tasks = max(
        num_reads // _READS_PER_TASK + 1,
        min(num_reads, locations.sparkSession.sparkContext.defaultParallelism),
    )
    return map_groups(locations, keys, read_fn, schema, tasks=num_tasks)


def _base_name(col_name: str) -> Column:
    return substring_index(col_name, "/", -1).alias("filename")


@contextmanager
def _open_archive(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{uri}: {error}") from error


def _members(key: tuple, _repeats: Iterator[tuple]) -> Rows:
    with _open_archive(key[0]) as file:
        members = list(iter_zip_members(file))
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        archives = [
            member for member in members if member.name.endswith(_ARCHIVE_SUFFIXES)
        ]
        if archives and not indexes:
            raise ArchiveError("the package has no index")
        if any(member.method != STORED for member in archives):
            raise ArchiveError(
                "an archive is compressed by the package, so its records cannot be read by range"
            )
    for name, method, start, size in indexes + archives:
        yield key[0], name, name.endswith(
            _INDEX_SUFFIXES
        ), method == STORED and not name.endswith(".gz"), start, size


def _read_lines_in_range(
    file: pa.NativeFile, start: int, size: int, range_start: int, range_bytes: int
) -> Iterator[bytes]:
    """Yield the lines of an uncompressed member that start in ``[range_start, range_start + range_bytes)``."""
    offset = max(range_start - 1, 0)
    stream = io.BufferedReader(file.get_stream(start + offset, size - offset), 2**20)
    if range_start:
        offset += len(stream.readline())
    while offset < range_start + range_bytes and (line := stream.readline()):
        yield line
        offset += len(line)


def _read_compressed_lines(file: pa.NativeFile, name: str) -> Iterator[bytes]:
    """Yield the lines of a compressed index, which is not splittable and must be streamed from the start."""
    with zipfile.ZipFile(file) as package, package.open(name) as member:
        yield from gzip.open(member) if name.endswith(".gz") else member


def _fetch_record_group(key: tuple, entries: Iterator[tuple]) -> Rows:
    path = key[0]
    null_fields = [None] * len(Record._fields)
    if key[1] is None:
        yield from (
            (path, None, *null_fields, "the index entry points at no archive")
            for _ in entries
        )
        return
    with _open_archive(path) as file:
        for batch in _coalesce_ranges(entries):
            batch_start = batch[0][0]
            data = file.read_at(
                max(start + length for start, length in batch) - batch_start,
                batch_start,
            )
            for start, length in batch:
                try:
                    yield path, start, *decode_record(
                        data[start - batch_start : start - batch_start + length]
                    ), None
                except ArchiveError as error:
                    yield path, start, *null_fields, str(error)


def _coalesce_ranges(entries: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Batch ascending (start, length) entries, splitting at gaps larger than ``_MAX_COALESCE_GAP_BYTES``."""
    batch = []
    for start, length in entries:
        if batch and start - sum(batch[-1]) > _MAX_COALESCE_GAP_BYTES:
            yield batch
            batch = []
        batch.append((start, length))
    yield batch
