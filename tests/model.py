"""Row-by-row Python reference implementation of the load rules, used to cross-check the Spark code."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from strata.columns import (
    IS_ACTIVE,
    EFFECTIVE_TO,
    ENTITY_NAME,
    LOADED_AT,
    SOURCE_NAME,
    EFFECTIVE_FROM,
)
from strata.operators.spec import HistorySpec

OPEN_END_DATE = datetime(9999, 12, 1)


def nulls_first_key(*values) -> tuple:
    """Return a sort key that orders nulls first."""
    return tuple((value is not None, value) for value in values)


def group_rows(rows: Iterable[dict], columns: Sequence[str]) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row.get(name) for name in columns)].append(row)
    return groups


def max_non_null(values: Iterable):
    return max((value for value in values if value is not None), default=None)


def parse_timestamp(value) -> datetime | None:
    if not isinstance(value, str):
        return value
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse CSV content into records, including the header."""
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def parse_csv_rows(content: str, columns: Sequence[str]) -> list[dict]:
    header, *records = parse_csv_records(content) or [[]]
    rows = (
        dict(zip((name.replace(" ", "_") for name in header), record))
        for record in records
    )
    return [{name: row.get(name) or None for name in columns} for row in rows]


def apply_initial_load(
    source: list[dict], spec: HistorySpec, run_time: datetime
) -> list[dict]:
    def recency_key(row: dict) -> tuple:
        return nulls_first_key(
            parse_timestamp(row[spec.incremental_column]), row[LOADED_AT], *row.values()
        )

    latest_rows = (
        [max(rows, key=recency_key) for rows in group_rows(source, spec.keys).values()]
        if spec.keys
        else source
    )
    versions = [
        row
        | {EFFECTIVE_FROM: _start(row, spec), EFFECTIVE_TO: OPEN_END_DATE, IS_ACTIVE: 1}
        for row in latest_rows
    ]
    for version in versions:
        deleted_at = version.get(spec.delete_column)
        if deleted_at and deleted_at <= run_time:
            _close_version(version, deleted_at)
    return versions


def apply_incremental_load(
    history: list[dict],
    source: list[dict],
    spec: HistorySpec,
    run_time: datetime,
    is_watermark_eligible: Callable | None = None,
    batch: list[dict] | None = None,
    extra_deletes: Sequence[dict] = (),
) -> tuple[list[dict], dict]:
    """Return the history and counts after an incremental load. ``batch`` defaults to the rows above the watermark."""
    is_watermark_eligible = is_watermark_eligible or (
        lambda timestamp: timestamp.date() != OPEN_END_DATE.date()
    )
    load_watermark = max_non_null(row[LOADED_AT] for row in history)
    stored_delete_times = filter(None, (row.get(spec.delete_column) for row in history))
    delete_watermark = max_non_null(
        filter(is_watermark_eligible, stored_delete_times)
    ) or datetime(1900, 1, 1)
    tracked_columns = spec.tracked(source[0]) if source else []

    if batch is None:
        batch = [
            row
            for row in source
            if load_watermark is None or row[LOADED_AT] > load_watermark
        ]
    incoming_by_key = group_rows(
        map(_merge_duplicates, group_rows(batch, tracked_columns).values()), spec.keys
    )
    active_by_key = group_rows(
        (dict(row) for row in history if row[IS_ACTIVE] == 1), spec.keys
    )
    deletes = [
        row
        for row in source
        if delete_watermark < (row.get(spec.delete_column) or OPEN_END_DATE) <= run_time
    ]
    deletes_by_key = group_rows([*deletes, *extra_deletes], spec.keys)

    result = [row for row in history if row[IS_ACTIVE] != 1]
    counts = {"new": 0, "updated": 0, "hard_delete": 0, "inactive": len(result)}
    for key in {*active_by_key, *incoming_by_key}:
        versions = sorted(
            active_by_key[key],
            key=lambda row: _version_sort_key(row, row[EFFECTIVE_FROM], spec),
        )
        for row in sorted(
            incoming_by_key[key],
            key=lambda row: _version_sort_key(row, row[LOADED_AT], spec),
        ):
            if not versions or any(
                row[name] != versions[-1].get(name) for name in tracked_columns
            ):
                versions.append(
                    row
                    | {
                        EFFECTIVE_FROM: max_non_null(
                            [
                                _start(row, spec),
                                *[
                                    previous[EFFECTIVE_FROM]
                                    for previous in versions[-1:]
                                ],
                            ]
                        )
                    }
                )
                counts["updated" if active_by_key[key] else "new"] += 1
        for row, successor in zip(versions, versions[1:]):
            gap = spec.gap if "copies" in row else spec.gap + spec.start_offset
            _close_version(
                row, successor[EFFECTIVE_FROM] and successor[EFFECTIVE_FROM] - gap
            )
        versions[-1] |= {EFFECTIVE_TO: OPEN_END_DATE, IS_ACTIVE: 1}

        deleted_at = max_non_null(
            row[spec.delete_column] for row in deletes_by_key[key]
        )
        if deleted_at and (
            delete_candidates := [
                row for row in versions if _has_delete_time(row, deleted_at, spec)
            ]
        ):
            _close_version(delete_candidates[-1], deleted_at)
            delete_candidates[-1][spec.delete_column] = deleted_at
            counts["hard_delete"] += 1
        result += versions

    if not (counts["new"] or counts["updated"] or counts["hard_delete"]):
        result = history
    columns = dict.fromkeys(name for row in result for name in row if name != "copies")
    return [{name: row.get(name) for name in columns} for row in result], counts | {
        "row_count": len(result)
    }


def apply_extracts(
    history: list[dict], source: list[dict], spec: HistorySpec
) -> list[dict]:
    """Return the history after applying each full extract above the watermark, in load order."""
    result = [dict(row) for row in history]
    watermark = max_non_null(row[LOADED_AT] for row in history)
    extracts = group_rows(
        (row for row in source if watermark is None or row[LOADED_AT] > watermark),
        [LOADED_AT],
    )
    for (loaded_at,), extract in sorted(extracts.items()):
        incoming_by_key, active_by_key = group_rows(extract, spec.keys), group_rows(
            (row for row in result if row[IS_ACTIVE] == 1), spec.keys
        )
        for key in {*incoming_by_key, *active_by_key}:
            row = max(
                incoming_by_key[key],
                key=lambda row: nulls_first_key(*row.values()),
                default=None,
            )
            matches = [
                version
                for version in active_by_key[key]
                if row and all(version[name] == row[name] for name in spec.tracked(row))
            ]
            retained_version = max(
                matches,
                key=lambda version: nulls_first_key(
                    version[EFFECTIVE_FROM], *version.values()
                ),
                default=None,
            )
            for version in active_by_key[key]:
                if version is not retained_version:
                    _close_version(version, loaded_at - spec.gap if row else loaded_at)
            if row and not retained_version:
                result.append(
                    row
                    | {
                        EFFECTIVE_FROM: loaded_at,
                        EFFECTIVE_TO: OPEN_END_DATE,
                        IS_ACTIVE: 1,
                    }
                )
    return result


def get_version_as_of(
    versions: list[dict], timestamp: datetime | None, spec: HistorySpec
) -> dict | None:
    """Return the version of a single key that is effective at ``timestamp``, if any."""
    candidates = [
        row
        for row in versions
        if timestamp
        and row[EFFECTIVE_FROM]
        and row[EFFECTIVE_TO]
        and row[EFFECTIVE_FROM] <= timestamp < row[EFFECTIVE_TO] + spec.gap
    ]
    return max(
        candidates,
        key=lambda row: nulls_first_key(
            row[EFFECTIVE_FROM], row[LOADED_AT], *row.values()
        ),
        default=None,
    )


def _start(row: dict, spec: HistorySpec) -> datetime | None:
    changed_at = parse_timestamp(row[spec.incremental_column])
    return changed_at and changed_at + spec.start_offset


def _close_version(version: dict, end: datetime | None) -> None:
    version |= {
        EFFECTIVE_TO: max_non_null([version[EFFECTIVE_FROM], end]),
        IS_ACTIVE: 0,
    }


def _merge_duplicates(copies: list[dict]) -> dict:
    latest = max(
        copies, key=lambda row: (row[LOADED_AT], row[SOURCE_NAME], row[ENTITY_NAME])
    )
    row = {
        name: max_non_null(duplicate[name] for duplicate in copies) for name in latest
    }
    return row | {
        SOURCE_NAME: latest[SOURCE_NAME],
        ENTITY_NAME: latest[ENTITY_NAME],
        "copies": copies,
    }


def _version_sort_key(
    row: dict, sort_time: datetime | None, spec: HistorySpec
) -> tuple:
    changed_at = (
        None
        if spec.incremental_column == LOADED_AT
        else parse_timestamp(row[spec.incremental_column])
    )
    return nulls_first_key(
        sort_time,
        changed_at,
        *[value for name, value in row.items() if name != "copies"],
    )


def _has_delete_time(row: dict, deleted_at: datetime, spec: HistorySpec) -> bool:
    if (
        "copies" not in row
        or row[EFFECTIVE_FROM] is None
        or row[EFFECTIVE_FROM] <= deleted_at
    ):
        return True
    return any(
        duplicate[spec.delete_column] == deleted_at for duplicate in row["copies"]
    )
