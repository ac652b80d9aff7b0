import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from portillon.llm.archives.reader import (
    fetch_records,
    read_index_entries,
    read_packages,
    resolve_revisits,
)
from portillon.llm.archives.records import decode_record
from portillon.llm.archives.writer import write_packages
from portillon.llm.archives.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    iter_zip_members,
)
from portillon.llm.corpus import SCHEMAS
from portillon.sources.scratch import materialize
from tests.llm.helpers import generate_text, table


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data, method in members:
            package.writestr(name, data, method)
    return buffer.getvalue()


def make_third_party_record(record_id, content_block):
    """Build a WARC record as a third-party tool might, with different header casing and no page ID."""
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: http://a.example/{record_id}\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(content_block)}\r\n\r\n"
    )
    return header.encode() + content_block + b"\r\n\r\n"


def make_index_line(filename, offset, length):
    return f'example,a)/ 2020 {{"filename": "{filename}", "offset": "{offset}", "length": "{length}"}}\n'.encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_zip_members_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = [
        ("a", b"first" * 9, STORED),
        ("dossier/é", b"", STORED),
        ("c", b"x" * 99, DEFLATED),
        ("d", b"z", STORED),
    ]
    content = build_zip(
        members, comment=b"PK\x05\x06 looks like the end of the directory"
    )
    actual = list(iter_zip_members(pa.BufferReader(content)))
    assert (b"PK\x06\x06" in content) == zip64
    assert [(member.name, member.method) for member in actual] == [
        (name, method) for name, _, method in members
    ]
    assert [
        content[m.start : m.start + m.size] for m in actual if m.method == STORED
    ] == [b"first" * 9, b"", b"z"]


def test_locates_zip_member_beyond_4gb_offset(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = iter_zip_members(file)
        assert (
            member.start > 5 * 2**30
            and file.read_at(member.size, member.start) == b"away"
        )


@pytest.mark.parametrize(
    "content",
    [b"", b"PK\x05\x06", b"no zip file" * 9, build_zip([("a", b"b", STORED)])[:-3]],
)
def test_rejects_corrupt_packages(content):
    with pytest.raises(ArchiveError):
        list(iter_zip_members(pa.BufferReader(content)))


def test_decodes_chunked_bodies_and_rejects_truncated_records():
    chunks = b"2\r\nab\r\n3;x\r\nc\r\n\r\n0\r\n\r\n"
    record = make_third_party_record(
        1, b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    )
    assert (
        decode_record(record)[-2:]
        == decode_record(gzip.compress(record))[-2:]
        == (404, b"abc\r\n")
    )
    with pytest.raises(ArchiveError):
        decode_record(record[:-20])


def test_pages_round_trip_across_packages_and_byte_ranges(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", generate_text(n % 25, 300)) for n in range(40)
    ]
    pages += [
        pages[3],
        (None, None, pages[0][2]),
        (50, "http://a.example/a b", None),
        (51, "", generate_text(51, 200_000)),
    ]
    packages_df = write_packages(
        table(spark, pages, SCHEMAS["pages"]), str(tmp_path / "a b"), package_bytes=8000
    )
    records = resolve_revisits(
        materialize(read_packages(packages_df, range_bytes=700))
    ).collect()

    assert packages_df.count() > 3
    assert sorted(
        (repr(row.page_id), row.payload.decode()) for row in records
    ) == sorted((repr(page_id), html or "") for page_id, _, html in pages)
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {None: 25} | {n: n + 25 for n in range(15)}
    assert {row.url for row in records if row.page_id in (None, 50)} == {
        "about:blank",
        "http://a.example/a%20b",
    }

    fetched_records = fetch_records(
        read_index_entries(packages_df).filter("url = 'http://a.example/20'")
    ).collect()
    assert [row.payload.decode() for row in fetched_records] == [pages[20][2]]
    for path in Path(tmp_path / "a b").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_reads_third_party_packages_and_reports_invalid_entries(spark, tmp_path):
    uncompressed = make_third_party_record(1, b"HTTP/1.1 200 OK\r\n\r\none")
    compressed = make_third_party_record(2, b"HTTP/1.1 200 OK\r\n\r\ntwo")
    compressed = gzip.compress(compressed)
    # Deliberately invalid index entries: a wrong offset, an out-of-bounds length, and a malformed line.
    invalid_entries = (
        make_index_line("a.warc", 3, 40)
        + make_index_line("b.warc.gz", 0, 10**9)
        + b"gibberish\n"
    )
    members = [
        (
            "indexes/a.cdx",
            b"!meta 0 {}\n"
            + make_index_line("a.warc", 0, len(uncompressed))
            + invalid_entries,
            DEFLATED,
        ),
        (
            "indexes/b.cdx.gz",
            gzip.compress(make_index_line("archive/b.warc.gz", 0, len(compressed))),
            STORED,
        ),
        ("archive/a.warc", uncompressed, STORED),
        ("archive/b.warc.gz", compressed, STORED),
    ]
    (tmp_path / "good.wacz").write_bytes(build_zip(members))
    (tmp_path / "unindexed.wacz").write_bytes(build_zip(members[2:]))

    paths = [((tmp_path / "good.wacz").as_uri(),)] * 2 + [(None,)]
    records = read_packages(spark.createDataFrame(paths, "path string")).collect()
    assert sorted(row.payload for row in records if not row.error) == [b"one", b"two"]
    assert sum(row.error is not None for row in records) == 3
    with pytest.raises(Exception, match="unindexed.wacz: the package has no index"):
        read_packages(
            spark.createDataFrame(
                [((tmp_path / "unindexed.wacz").as_uri(),)], "path string"
            )
        )


def test_reads_single_package_in_parallel_despite_small_index(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, 200))
        for page_id in range(120)
    ]
    packages_df = write_packages(
        table(spark, pages, SCHEMAS["pages"]).coalesce(1), str(tmp_path / "crawl")
    )
    records_df = read_packages(packages_df, range_bytes=1000)
    partition_stats = (
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    partition_sizes = [row["count"] for row in partition_stats]
    assert (
        packages_df.count() == 1
        and sum(partition_sizes) == 120
        and max(partition_sizes) <= 40
    )
