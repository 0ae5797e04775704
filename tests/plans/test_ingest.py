"""Tests for ingesting files into tables. All file contents are synthetic, and some are deliberately malformed."""

import gzip
import os
import uuid

import pytest
from pyspark.sql import SparkSession

from strata.functions.parsing import parse_id
from strata.operators.records import FieldRule
from strata.plans.ingest import (
    LandingZone,
    append_new_files,
    make_sender_describer,
    load_csv_folder,
    validate_new_records,
)
from strata.plans.upkeep import consolidate
from strata.session import create_tuned_session
from strata.sources import csv_files, files
from strata.sources.tables import Table
from tests.people import collect_sorted


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "landing zone"
    (path / "2024").mkdir(parents=True)
    return path


@pytest.fixture
def landing(folder) -> LandingZone:
    return LandingZone(str(folder), make_sender_describer("crm", "person"))


@pytest.fixture
def raw(lake) -> Table:
    return lake.table("raw", "dbo", "person")


@pytest.fixture(params=["local", "known to Hadoop only"])
def place(request, spark, tmp_path) -> tuple[SparkSession, str]:
    """Return a Spark session and the local path or ViewFS URI it uses for the test's temporary directory."""
    if request.param == "local":
        return spark, str(tmp_path)
    mount = uuid.uuid4().hex
    return (
        create_tuned_session(
            spark, {f"fs.viewfs.mounttable.{mount}.link./top": tmp_path.as_uri()}
        ),
        f"viewfs://{mount}/top",
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100], ids=["shuffled", "broadcast"])
def test_aligns_columns_by_name_across_different_headers(
    place, folder, monkeypatch, broadcast_limit
):
    session, base_path = place
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_FILES", broadcast_limit)
    (folder / "plain.csv").write_bytes(
        b'Id,Full Name\n1,"two\nlines, ""quoted"""\n\n2\n3,back\\,surplus'
    )
    (folder / "2024" / "50% ü+.csv").write_bytes(
        "\ufefffull name,City,Id\r\n,Köln,004\r\n".encode()
    )
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b'"Id","City"\n"5",""\n'))
    (folder / "header only.csv").write_bytes(b"Id\n")
    (folder / "blank first line.csv").write_bytes(b"\r\nId,City\r\n6,Ulm")
    (folder / "blank.csv").write_bytes(b"\r\n\n")
    (folder / "empty.csv").write_bytes(b"")
    for _ in range(2):
        table = load_csv_folder(
            session,
            f"{base_path}/{folder.name}",
            f"{base_path}/table",
            ["Id", "Full_Name", "Never_Sent"],
        )
    assert table.read().columns == ["Id", "Full_Name", "Never_Sent", "City"]
    assert collect_sorted(table.read().drop("Never_Sent")) == [
        ("004", None, "Köln"),
        ("1", 'two\nlines, "quoted"', None),
        ("2", None, None),
        ("3", "back\\", None),
        ("5", None, None),
        ("6", None, "Ulm"),
    ]


def test_appends_each_file_once_regardless_of_mtime(folder, landing, raw):
    (folder / "a.csv").write_text("Id\n1\n")
    append_new_files(landing, raw)
    (folder / "b.csv").write_text("Tier,Id\ngold,2\n")
    os.utime(folder / "b.csv", (1, 1))
    for _ in range(2):
        append_new_files(landing, raw)
    assert collect_sorted(raw.read().select("Id", "Tier", "__source_name")) == [
        ("1", None, "crm"),
        ("2", "gold", "crm"),
    ]
    assert raw.current().number == 2

    consolidate(raw)
    append_new_files(landing, raw)
    assert (
        [len(folders) for folders in raw.current().parts.values()],
        raw.read().count(),
    ) == ([1, 1], 2)


def test_does_not_reopen_ingested_files(folder, landing, raw):
    ingested_file = folder / "old.csv.gz"
    ingested_file.write_bytes(gzip.compress(b"Id\n1\n"))
    append_new_files(landing, raw)
    ingested_file.write_bytes(b"no longer readable")
    os.utime(ingested_file, (1, 1))
    (folder / "new.csv").write_text("Id\n2\n")
    append_new_files(landing, raw)
    assert collect_sorted(raw.read().select("Id")) == [("1",), ("2",)]


def test_retries_files_after_interrupt_before_publish(
    folder, landing, raw, monkeypatch
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    (folder / "a.csv").write_text("Id\n1\n2\n")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "publish", raise_interrupt)
        append_new_files(landing, raw)
    assert not raw.exists()
    append_new_files(landing, raw)
    assert raw.read().count() == 2


def test_rejects_file_with_reserved_metadata_column(folder, landing, raw):
    (folder / "a.csv").write_text("Id,__Source_Name\n1,forged\n")
    with pytest.raises(ValueError, match="__source_name"):
        append_new_files(landing, raw)


def test_parses_records_once_and_quarantines_invalid_raw_values(
    lake, folder, landing, raw
):
    typed_table, quarantine = (
        lake.table("raw", "dbo", name) for name in ("typed", "rejected")
    )
    for name, content in (
        ("a.csv", "Id\n 1 \nx\n"),
        ("b.csv", "Id\n2\n"),
        ("c.csv", ""),
    ):
        (folder / name).write_text(content)
        append_new_files(landing, raw)
        validate_new_records(
            raw,
            typed_table,
            quarantine,
            [FieldRule("Id", "id", parse_id, required=True)],
        )
    assert collect_sorted(typed_table.read().select("id")) == [(1,), (2,)]
    rejected_df = quarantine.read().selectExpr(
        "reason", "original.Id", "right(__file_id, 5)"
    )
    assert collect_sorted(rejected_df) == [("id", "x", "a.csv")]


def test_skips_only_header_after_leading_blank_line(place, folder):
    session, base_path = place
    (folder / "a.csv").write_bytes(b"\r\nA,B\r\nA,B\r\nAB\r\n1,2\r\n")
    table = load_csv_folder(session, f"{base_path}/{folder.name}", f"{base_path}/table")
    assert collect_sorted(table.read()) == [("1", "2"), ("A", "B"), ("AB", None)]


def test_new_file_with_old_mtime_does_not_reopen_ingested_files(place, folder):
    session, base_path = place
    landing = LandingZone(
        f"{base_path}/{folder.name}", make_sender_describer("crm", "person")
    )
    raw = Table(session, f"{base_path}/raw")
    (folder / "loaded.csv.gz").write_bytes(gzip.compress(b"Id\n1\n"))
    append_new_files(landing, raw)
    (folder / "loaded.csv.gz").write_bytes(b"no longer readable")
    backdated_file = folder / "2024" / "copy [2] {a,b} 50%+*.csv"
    backdated_file.write_text("Id\n2\n")
    os.utime(backdated_file, (1, 1))
    append_new_files(landing, raw)
    assert collect_sorted(raw.read().select("Id")) == [("1",), ("2",)]


def test_falls_back_to_listing_above_named_file_limit(
    folder, landing, raw, monkeypatch
):
    monkeypatch.setattr(files, "MAX_NAMED_FILES", 0)
    for file_number in (1, 2):
        (folder / f"{file_number}.csv").write_bytes(b"\r\nId\r\n%d" % file_number)
        append_new_files(landing, raw)
    assert collect_sorted(raw.read().select("Id")) == [("1",), ("2",)]
