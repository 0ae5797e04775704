"""Schemas and row-building helpers for a small synthetic person table used in tests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata import HistorySpec, LoadConfig, Staging
from strata.columns import IS_ACTIVE, EFFECTIVE_TO, EFFECTIVE_FROM
from strata.plans.run_log import LogEntry
from strata.session import create_local_df
from tests.model import OPEN_END_DATE, nulls_first_key

SPEC = HistorySpec(("id",), "changed", "deleted_at")
CONFIG = LoadConfig("person", "person_history", "id", "changed", "deleted_at")
SOURCE_SCHEMA = (
    "id bigint, name string, changed timestamp_ntz, deleted_at timestamp_ntz, "
    "__data_loaded_at timestamp_ntz, __source_name string, __entity_name string"
)
HISTORY_SCHEMA = f"{SOURCE_SCHEMA}, {EFFECTIVE_FROM} timestamp_ntz, {EFFECTIVE_TO} timestamp_ntz, {IS_ACTIVE} int"


def day(day_of_month: int, **offset: float) -> datetime:
    """Return midnight on the given day in January 2024, shifted by ``offset``."""
    return datetime(2024, 1, day_of_month) + timedelta(**offset)


def before(day_of_month: int) -> datetime:
    """Return the end timestamp of a version whose successor starts on the given day."""
    return day(day_of_month, minutes=-1)


def make_source_row(key, name, changed_at, loaded=None, deleted=OPEN_END_DATE) -> tuple:
    """Build a source row. The load timestamp defaults to ``changed_at``."""
    return key, name, changed_at, deleted, loaded or changed_at, "crm", "person"


def stored(
    key, name, start, end=OPEN_END_DATE, deleted=OPEN_END_DATE, loaded=None
) -> tuple:
    """Build a history row, marked active if ``end`` is ``OPEN_END_DATE``."""
    return (
        *make_source_row(key, name, start, loaded or start or day(1), deleted),
        start,
        end,
        int(end == OPEN_END_DATE),
    )


def make_source_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, SOURCE_SCHEMA)


def make_history_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, HISTORY_SCHEMA)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: nulls_first_key(*row))


def versions(history_df: DataFrame) -> list[tuple]:
    """Collect the history as sorted (id, name, effective from, effective to, active flag) tuples."""
    return collect_sorted(
        history_df.select("id", "name", EFFECTIVE_FROM, EFFECTIVE_TO, IS_ACTIVE)
    )


def load(
    staging: Staging, *rows: tuple, at: datetime = day(31), config: LoadConfig = CONFIG
) -> LogEntry:
    """Append the rows to the source table and run its load."""
    staging.source(config).write(make_source_df(staging.lake.spark, *rows), "append")
    return staging.run([config], at)[0]
