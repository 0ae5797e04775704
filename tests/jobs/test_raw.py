"""Check the file ingestion jobs against Python's built-in CSV parser."""

import re
from decimal import Decimal

import pytest

from strata.columns import ENTITY_NAME, LOADED_AT, SOURCE_NAME
from strata.jobs.firm import BACKLOG_START, RUN_TIME
from strata.jobs.raw import jobs
from strata.jobs.streams.jobs import stream_csv_ingest
from strata.operators.spec import HistorySpec
from tests import model
from tests.compare import assert_same_rows, read_input_rows, stringify_history_dates


@pytest.fixture
def files(data_dir):
    return read_input_rows(data_dir, "landing_files")


@pytest.fixture
def records(files):
    return [
        {"file_id": file["file_id"]}
        | row
        | {
            LOADED_AT: file["landed_at"],
            SOURCE_NAME: file["source_name"],
            ENTITY_NAME: file["entity_name"],
        }
        for file in files
        for row in model.parse_csv_rows(file["content"], jobs.PARTNER_COLUMNS)
    ]


def typed(record: dict) -> tuple[dict, list[str]]:
    """Return a record's parsed values and the names of the columns that fail validation."""
    raw_values = {
        name.lower(): (record[name] or "").strip(" ") for name in jobs.PARTNER_COLUMNS
    }
    is_valid_amount = re.fullmatch(
        r"-?[0-9]{1,10}(\.[0-9][0-9]?)?", raw_values["balance"]
    )
    values = {
        "customer_id": (
            int(raw_values["customer_id"])
            if re.fullmatch("[0-9]{1,18}", raw_values["customer_id"])
            else None
        ),
        "modified_at": model.parse_timestamp(raw_values["modified_at"]),
        "deleted_at": model.parse_timestamp(raw_values["deleted_at"]),
        "balance": Decimal(raw_values["balance"]) if is_valid_amount else None,
    }
    required = ("customer_id", "modified_at")
    return values, [
        name
        for name, value in values.items()
        if value is None and (raw_values[name] or name in required)
    ]


def test_ingest_loads_every_record_as_strings(spark, data_dir, records):
    expected = [
        {name: record[name] for name in jobs.PARTNER_COLUMNS} for record in records
    ]
    assert_same_rows(jobs.raw_csv_ingest(spark, data_dir), expected)


@pytest.mark.parametrize("job", [jobs.raw_stamped_append, stream_csv_ingest])
def test_append_loads_each_file_exactly_once(spark, data_dir, records, job):
    assert_same_rows(job(spark, data_dir), records)


def test_every_record_is_parsed_or_quarantined(spark, data_dir, records):
    expected = []
    for record in records:
        values, invalid_columns = typed(record)
        del values["deleted_at"]
        expected.append(
            values
            | {
                "file_id": record["file_id"],
                "reason": next(iter(invalid_columns), None),
            }
        )
    assert_same_rows(jobs.raw_typed_quarantine(spark, data_dir), expected)


def test_builds_scd2_history_from_csv_files(spark, data_dir, records):
    spec = HistorySpec(("customer_id",), "modified_at")
    source = []
    for record in records:
        values, _ = typed(record)
        if values["customer_id"] is not None and values["modified_at"] is not None:
            source.append(
                {"customer_id": values["customer_id"]}
                | {name.lower(): record[name] for name in ("Email", "City", "Segment")}
                | {
                    "modified_at": values["modified_at"],
                    LOADED_AT: record[LOADED_AT],
                    SOURCE_NAME: "",
                    ENTITY_NAME: "",
                }
            )
    history = model.apply_initial_load(
        [row for row in source if row[LOADED_AT] < BACKLOG_START], spec, BACKLOG_START
    )
    history, _ = model.apply_incremental_load(
        history,
        [row for row in source if row[LOADED_AT] >= BACKLOG_START],
        spec,
        RUN_TIME,
    )

    result = jobs.csv_to_history(spark, data_dir)
    assert_same_rows(
        result,
        stringify_history_dates(
            [{name: row[name] for name in result.columns} for row in history]
        ),
    )


def test_file_audit_field_counts_match_csv_parser(spark, data_dir, files):
    expected = []
    for file in files:
        header, *records = model.parse_csv_records(file["content"]) or [None]
        original_file_id = min(
            other["file_id"] for other in files if other["content"] == file["content"]
        )
        expected.append(
            {
                "file_id": file["file_id"],
                "header": header and "|".join(header),
                "records": len(records),
                "short_records": sum(len(record) < len(header) for record in records),
                "long_records": sum(len(record) > len(header) for record in records),
                "repeat_of": (
                    original_file_id if original_file_id != file["file_id"] else None
                ),
            }
        )
    assert_same_rows(jobs.raw_file_audit(spark, data_dir), expected)
