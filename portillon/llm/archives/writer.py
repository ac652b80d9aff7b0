"""Write pages as web archive packages: ZIP files holding a WARC file (no ZIP compression) and its CDXJ index."""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    when,
)

from portillon.llm.archives.records import RESPONSE, REVISIT, Record, encode_record
from portillon.llm.corpus import utf8
from portillon.llm.tasks import Rows, resolve_filesystem, map_rows
from portillon.operators.joins import lookup
from portillon.sources.files import Location
from portillon.sources.scratch import materialize

PACKAGE_SCHEMA = "path string, records bigint"

_ARCHIVE_FILENAME = "data.warc.gz"
# Capped because each package's index is sorted in memory.
_MAX_RECORDS_PER_PACKAGE = 100_000
# Control characters and spaces are not allowed in a header or index key.
_UNSAFE_CHARS_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_packages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 2**30,
    captured: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return a manifest of the packages.

    ``output_dir`` must be a new directory on shared storage. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the highest ``page_id`` becomes the response and the rest become revisits. Each task streams its own
    packages, with file names unique to the attempt. The manifest, also saved as ``packages`` in ``output_dir``, lists
    only packages from completed tasks, so readers should use it instead of listing the directory.

    Null HTML becomes an empty payload. A null URL becomes ``about:blank``, and control characters and spaces in URLs
    are percent-encoded. Duplicate rows are each written with the same record id, and null ids sort lowest.
    """
    spark = pages.sparkSession
    output_uri = Location(spark, output_dir).qualified()
    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[tuple]) -> Rows:
        records = map(Record._make, rows)
        for first_record in records:
            yield _write_package(
                output_uri, chain([first_record], records), package_bytes
            )

    map_rows(
        _build_records(pages, min_revisit_bytes, date), write_partition, PACKAGE_SCHEMA
    ).write.parquet(f"{output_dir}/packages")
    return spark.read.schema(PACKAGE_SCHEMA).parquet(f"{output_dir}/packages")


def _build_records(pages: DataFrame, min_revisit_bytes: int, date: str) -> DataFrame:
    """Build the ``Record`` columns. Groups by digest rather than payload, and joins back only duplicate digests."""
    hashed = pages.select(
        col("page_id").cast("bigint"), "url", utf8("html")
    ).withColumn("digest", sha1("html"))
    duplicate_digests = (
        hashed.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    return lookup(hashed, materialize(duplicate_digests), ["digest"]).select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("original")).alias("refers_to_id"),
        "page_id",
        coalesce("url", lit("about:blank")).alias("url"),
        lit(date).alias("date"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        lit(200).alias("status"),
        when(is_revisit, lit(b"")).otherwise(col("html")).alias("payload"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_package(
    output_dir: str, records: Iterator[Record], package_bytes: int
) -> tuple[str, int]:
    """Write records to one package until it reaches the size or record limit. Return its path and record count."""
    index = []

    def iter_encoded_records() -> Iterator[bytes]:
        offset = 0
        for record in records:
            record = record._replace(
                url=_UNSAFE_CHARS_PATTERN.sub(lambda match: quote(match[0]), record.url)
            )
            encoded = encode_record(record)
            index.append(_format_index_line(record, offset, len(encoded)))
            offset += len(encoded)
            yield encoded
            if offset >= package_bytes or len(index) >= _MAX_RECORDS_PER_PACKAGE:
                return

    name = f"pages-{uuid.uuid4().hex}.wacz"
    fs, path = resolve_filesystem(output_dir)
    fs.create_dir(path)
    with fs.open_output_stream(
        f"{path}/{name}", buffer_size=2**20
    ) as file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _add_zip_member(
                package, f"archive/{_ARCHIVE_FILENAME}", iter_encoded_records()
            )
        ]
        resources.append(_add_zip_member(package, "indexes/index.cdxj", sorted(index)))
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return f"{output_dir}/{name}", len(index)


def _add_zip_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _format_index_line(record: Record, offset: int, length: int) -> bytes:
    host, _, path = (
        record.url.lower().partition("://")[2].partition("#")[0].partition("/")
    )
    surt_key = f"{','.join(reversed(host.split('.')))})/{path}"
    entry = dict(
        url=record.url,
        digest=record.payload_digest,
        filename=_ARCHIVE_FILENAME,
        offset=offset,
        length=length,
    )
    return f"{surt_key} {re.sub(r'[^0-9]', '', record.date)} {json.dumps(entry)}\n".encode()
