"""Check the monitoring reports against hand-computed results for a short synthetic run log."""

from dataclasses import astuple
from datetime import timedelta

import pytest

from strata.monitoring import reports
from strata.plans.run_log import LOG_SCHEMA, LogEntry
from strata.session import create_local_df
from tests.people import day, collect_sorted


def make_log_entry(
    sink: str, day_of_month: int, status: str = "Success", message: str = "", **counts
) -> tuple:
    fields = {
        "status": status,
        "status_message": message,
        "log_date": day(day_of_month),
    } | counts
    return astuple(LogEntry("SCD", None, None, "s", sink, **fields))


@pytest.fixture(scope="module")
def log(spark):
    entries = [
        *[make_log_entry("a", 1, row_count=10, new=4, updated=1)] * 2,
        make_log_entry("a", 2, "Fail", "IOError: disk"),
        make_log_entry("a", 3, "Fail", "Timeout: slow"),
        make_log_entry("a", 4, row_count=16, new=6),
        make_log_entry("a", 5, row_count=18, new=1, updated=0),
        make_log_entry("b", 1, "Skipped"),
        make_log_entry("b", 5, "Fail", "no idea"),
    ]
    return create_local_df(spark, entries, LOG_SCHEMA)


def test_daily_health_deduplicates_log_entries(log):
    assert collect_sorted(reports.report_daily_health(log))[0] == (
        day(1).date(),
        "s",
        "SCD",
        2,
        1,
        1,
        0,
        2,
        4,
        1,
    )


def test_sink_is_stale_without_recent_successful_load(log):
    assert collect_sorted(reports.report_freshness(log, timedelta(days=2))) == [
        ("s", "a", "Success", day(5), day(5), 18, False),
        ("s", "b", "Fail", day(5), day(1), None, True),
    ]


def test_failure_streak_reports_first_error_and_recovery_time(log):
    assert collect_sorted(reports.find_failure_streaks(log)) == [
        ("s", "a", 1, 2, day(2), day(3), day(4), "IOError"),
        ("s", "b", 1, 1, day(5), day(5), None, "other"),
    ]


def test_row_count_mismatch_reports_unexplained_rows(log):
    assert collect_sorted(reports.find_row_count_mismatches(log)) == [
        ("s", "a", day(5), 18, 17, 1)
    ]


def test_growth_forecast_extrapolates_linearly(log):
    assert collect_sorted(reports.forecast_growth(log, day(11))) == [
        ("s", "a", 3, pytest.approx(2), pytest.approx(30))
    ]
