"""Test lossless WARC reads and writes. All pages are synthetic, and some files are deliberately corrupted."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from strata.llm import warc_records
from strata.llm.page_archives import read_page_payloads, page_records
from strata.llm.warc_source import WarcReader, read_archives, write_archives
from strata.session import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: two\r\n lines\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: 72\r\n\r\n"
    b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n\r\n\r\n",
]


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "crawl 50%").mkdir()
    return tmp_path / "crawl 50%"


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_round_trip_with_large_duplicates_as_revisits(spark, folder, compression):
    large = "é" * 500
    small = "x" * 999
    nested = EXTERNAL_WARC_RECORDS[0].decode()
    pages = [
        (1, "a", large),
        *[(3, None, large)] * 2,
        (2, "b\r\nWARC-Type: forged", large),
        (None, "c", large),
    ]
    pages += [
        (4 + n, "d", html)
        for n, html in enumerate(
            [small, small, None, "", nested, generate_text(1, 200_000)]
        )
    ]
    pages_df = create_local_df(spark, pages, PAGES_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("payload", "digest", "original")}
    )
    write_archives(
        page_records(pages_df), str(folder), compression=compression, fileBytes=1_000
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 3
        payload_fields = {
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
        }
        record_fields = {
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": 3 if is_revisit else None,
        }
        expected.append({"page_id": page_id} | payload_fields | record_fields)
    assert_same_rows(read_page_payloads(spark, str(folder)), expected)

    decompress = gzip.decompress if compression == "gzip" else bytes
    contents = [decompress(file.read_bytes()) for file in folder.iterdir()]
    assert len(contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    assert b"".join(contents).count(large.encode()) == 2


def test_reads_archives_written_by_other_tools(spark, folder):
    (folder / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (folder / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    (folder / "solid.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS))
    )
    (folder / "empty.warc").write_bytes(b"")
    records_df = read_archives(spark, str(folder)).select(
        "record_type", "headers.x-note", "http_status", "payload"
    )
    expected = [
        ("warcinfo", "two lines", None, b"hi"),
        ("response", None, 404, b"abc"),
    ] * 3
    assert_same_rows(
        records_df, [dict(zip(records_df.columns, row)) for row in expected]
    )


def test_predicate_pushdown_matches_spark_filter(spark, folder):
    rows = [
        ("response", "http://a/1"),
        ("response", "https://b/2"),
        ("request", "http://a/1"),
        ("metadata", None),
    ]
    records_df = create_local_df(spark, rows, "record_type string, target_uri string")
    write_archives(records_df.coalesce(1), str(folder))
    for condition in (
        "record_type IN ('request', 'metadata') AND target_uri IS NULL",
        "target_uri LIKE 'http:%' AND record_type > 'request'",
        "target_uri != 'http://a/1'",
        "NOT target_uri <=> 'http://a/1'",
        "record_type = 'request' OR length(target_uri) = 11",
    ):
        filtered_df = read_archives(spark, str(folder), condition).select(
            *records_df.columns
        )
        assert_same_rows(filtered_df, collect_rows(records_df.where(condition)))


def test_dataframe_can_be_reused_with_different_filters(spark, folder):
    (folder / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    records_df = read_archives(spark, str(folder), "content_length > 0")
    union_df = records_df.where("record_type = 'response'").union(
        records_df.where("record_type = 'warcinfo'")
    )
    assert sorted(row.record_type for row in union_df.collect()) == [
        "response",
        "warcinfo",
    ]
    assert records_df.count() == 2


def test_skipped_payloads_are_not_decompressed(spark, folder):
    valid_record, corrupt_record = (
        bytearray(
            warc_records.compress(
                warc_records.serialise_record(
                    {"WARC-Type": record_type}, generate_text(1, 5_000).encode()
                )
            )
        )
        for record_type in ("response", "resource")
    )
    corrupt_record[-2_000:] = bytes(2_000)
    (folder / "damaged.warc.gz").write_bytes(corrupt_record + valid_record)
    responses_df = read_archives(spark, str(folder), F.col("record_type") == "response")
    assert [row.payload for row in responses_df.collect()] == [
        generate_text(1, 5_000).encode()
    ]
    assert read_archives(spark, str(folder), payloads=False).count() == 2
    with pytest.raises(Exception, match="cut short|decompressing"):
        read_archives(spark, str(folder)).collect()


@pytest.mark.parametrize(
    "content",
    [
        EXTERNAL_WARC_RECORDS[1][:-20],
        warc_records.compress(EXTERNAL_WARC_RECORDS[1])[:-3],
        b"<html>",
    ],
    ids=["short block", "short member", "no archive"],
)
def test_malformed_archive_raises_without_reading_payloads(folder, content):
    (folder / "broken.warc").write_bytes(content)
    with (folder / "broken.warc").open("rb") as file, pytest.raises(
        warc_records.MalformedArchiveError
    ):
        list(warc_records.scan_records(file))


def test_small_files_share_partitions_and_large_files_get_their_own(folder):
    for name, size in {
        "a.warc": 500,
        "b.warc": 60,
        "c.warc.gz": 30,
        "d.warc": 20,
        ".e.warc": 1,
        "f.txt": 1,
    }.items():
        (folder / name).write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": str(folder), "partitionBytes": "100"}, []
    ).partitions()
    assert [[Path(path).name[0] for path in part.paths] for part in partitions] == [
        ["a"],
        ["b", "c"],
        ["d"],
    ]


def test_hidden_directories_are_skipped_unless_read_explicitly(folder):
    for name in ("day1/a.warc", "_temporary/0/b.warc", ".trash/c.warc"):
        (folder / name).parent.mkdir(parents=True)
        (folder / name).write_bytes(EXTERNAL_WARC_RECORDS[0])
    for path, expected in ((folder, "a.warc"), (folder / "_temporary", "b.warc")):
        (partition,) = WarcReader({"path": str(path)}, []).partitions()
        assert [Path(file).name for file in partition.paths] == [expected]


def test_task_retry_does_not_write_duplicates(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    records_df = spark.range(25_000, numPartitions=1).select(
        F.col("id").cast("string").alias("target_uri")
    )
    write_archives(
        records_df.mapInArrow(fail_first_attempt, records_df.schema),
        str(folder),
        compression="none",
    )
    assert read_archives(spark, str(folder)).count() == 25_000


def test_empty_input_round_trips(spark, folder):
    write_archives(
        page_records(create_local_df(spark, [], PAGES_SCHEMA)), str(folder / "new")
    )
    assert read_page_payloads(spark, str(folder / "new")).collect() == []
