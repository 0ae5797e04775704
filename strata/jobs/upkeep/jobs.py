"""Backfill, repair and retention jobs for the firm's history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.columns import EFFECTIVE_TO, ENTITY_NAME, SOURCE_NAME
from strata.functions.times import truncate_to_month
from strata.jobs.firm import (
    CUSTOMER_SPEC,
    CUSTOMER_LOAD,
    DELETE_COLUMN,
    RUN_TIME,
    SCHEMA,
    STAGING_LAKEHOUSE,
    STOCK_SPEC,
    read_input,
    read_inputs,
    format_history_dates,
    copy_input_table,
    create_job_lake,
    create_staging_from_inputs,
)
from strata.jobs.runs.drills import run_and_stop
from strata.operators.current import label_actions
from strata.operators.deletes import find_keys_deleted_before
from strata.operators.keyed import stack
from strata.operators.marks import read_watermarks
from strata.operators.rebuild import (
    IS_LATE,
    compact_history,
    build_versions_from_events,
)
from strata.operators.spec import HistorySpec
from strata.plans import upkeep
from strata.plans.current import apply_batch, init_current_table
from strata.plans.layout import history_part
from strata.plans.staging import raise_on_failure
from strata.session import run_in_parallel
from strata.sources.lake import Lake
from strata.sources.tables import Table

ROLLBACK_CUTOFF = datetime(2024, 4, 1)
ARCHIVE_BEFORE = datetime(2024, 1, 1)
PURGE_DELETED_BEFORE = datetime(2024, 4, 1)
CUSTOMER_DATA_TABLES = (
    "stg_customer",
    "raw_customer",
    "stg_subscription",
    "raw_subscription",
)


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer history from every change in the raw table, ordered by change time."""
    lake = create_job_lake(spark)
    source = read_input(spark, data_dir, "raw_customer")
    history = _table(lake, "stg_customer")
    upkeep.backfill_table(
        source, history, _table(lake, "rejected_customer"), CUSTOMER_SPEC, RUN_TIME
    )
    return format_history_dates(history.read(), [EFFECTIVE_TO])


def history_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one version for each run of a user's consecutive events with the same type."""
    events = read_input(spark, data_dir, "events")
    spec = HistorySpec(("user_id",), "ts")
    events = events.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return format_history_dates(
        build_versions_from_events(
            events, spec, tracked=["event_type"], ties=["event_id"]
        )
    )


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the customer history to include late-arriving changes skipped by the load watermark."""
    history = copy_input_table(create_job_lake(spark), data_dir, "stg_customer")
    upkeep.restate_table(
        history, read_input(spark, data_dir, "raw_customer"), CUSTOMER_SPEC
    )
    restated = history.read().drop(DELETE_COLUMN, SOURCE_NAME, ENTITY_NAME)
    return format_history_dates(restated.withColumnRenamed(IS_LATE, "is_late"))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the customer history so that each customer has one consistent sequence of versions."""
    lake = create_job_lake(spark)
    history = copy_input_table(lake, data_dir, "stg_customer")
    upkeep.repair_table(
        history, _table(lake, "rejected_customer"), CUSTOMER_SPEC, RUN_TIME
    )
    return format_history_dates(history.read())


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted customer history that tracks only city and segment."""
    sink = _table(create_job_lake(spark), "stg_customer_market")
    compacted = compact_history(
        read_input(spark, data_dir, "stg_customer"), CUSTOMER_SPEC, ["city", "segment"]
    )
    sink.write(compacted, "overwrite", history_part())
    return format_history_dates(sink.read())


def scd2_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the stock loads since April so that the period can be reloaded."""
    history = copy_input_table(create_job_lake(spark), data_dir, "stg_stock")
    upkeep.roll_back_table(history, STOCK_SPEC, ROLLBACK_CUTOFF)
    return format_history_dates(history.read())


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stock history into active rows, recent closed rows and a monthly archive of earlier years."""
    history = copy_input_table(create_job_lake(spark), data_dir, "stg_stock")
    upkeep.archive(history, ARCHIVE_BEFORE)
    all_tiers = stack(
        *[
            df.withColumn("store", F.lit(tier))
            for tier, df in upkeep.read_storage_tiers(history).items()
        ]
    )
    return format_history_dates(
        all_tiers.withColumn(
            "archive_month",
            F.when(F.col("store") == "archive", truncate_to_month(F.col(EFFECTIVE_TO))),
        )
    )


def purge_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge customers deleted before April from all tables that hold their data, and return the purge counts."""
    lake = create_job_lake(spark)
    tables = dict(
        run_in_parallel(
            spark,
            lambda name: (name, copy_input_table(lake, data_dir, name)),
            CUSTOMER_DATA_TABLES,
        )
    )
    history = tables["stg_customer"].read()
    source = tables["raw_customer"].read()
    purged_keys = _table(lake, "purged_customer")
    purged_keys.write(
        find_keys_deleted_before(history, source, CUSTOMER_SPEC, PURGE_DELETED_BEFORE),
        "append",
    )
    return upkeep.purge(tables, purged_keys.read())


def sink_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a load, then purge and vacuum the history table to remove the data permanently.

    Return the rows of all remaining files.
    """
    source, history = read_inputs(spark, data_dir, "raw_customer", "stg_customer")
    staging = create_staging_from_inputs(
        spark, data_dir, [CUSTOMER_LOAD], with_sinks=False
    )
    sink = staging.sink(CUSTOMER_LOAD)
    sink.write(history, "error", history_part())
    run_and_stop(staging, [CUSTOMER_LOAD], RUN_TIME, "customer-load", writes=0)
    raise_on_failure(staging.run([CUSTOMER_LOAD], RUN_TIME, "customer-load"))
    upkeep.purge(
        {"stg_customer": sink},
        find_keys_deleted_before(history, source, CUSTOMER_SPEC, PURGE_DELETED_BEFORE),
    )
    sink.vacuum()
    return format_history_dates(sink.read_all_files())


def current_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending batch into a one-row-per-customer table, and label each row with the action taken."""
    source, history = read_inputs(spark, data_dir, "raw_customer", "stg_customer")
    current = _table(create_job_lake(spark), "current_customer")
    init_current_table(current, history, CUSTOMER_SPEC)
    before = current.read()
    apply_batch(
        current,
        source,
        CUSTOMER_SPEC,
        read_watermarks(history, CUSTOMER_SPEC),
        RUN_TIME,
    )
    return label_actions(
        before,
        current.read(),
        CUSTOMER_SPEC.keys,
        CUSTOMER_SPEC.tracked(source.columns),
    )


def _table(lake: Lake, name: str) -> Table:
    return lake.table(STAGING_LAKEHOUSE, SCHEMA, name)
