"""Jobs that replay the firm's tables as streams. Each stream is stopped and restarted between input batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.columns import ENTITY_NAME, INGEST_COLUMNS, SOURCE_NAME, without
from strata.jobs.firm import (
    BACKLOG_START,
    CUSTOMER_SPEC,
    DELETE_COLUMN,
    RUN_TIME,
    SCHEMA,
    STAGING_LAKEHOUSE,
    STOCK_SPEC,
    read_input,
    format_history_dates,
    create_job_lake,
)
from strata.jobs.raw.jobs import (
    get_partner_landing,
    get_partner_table,
    split_by_landing_time,
    select_with_ingest_columns,
)
from strata.plans.ingest import append_new_files, write_landing_files
from strata.session import ROCKSDB_STATE_SETTINGS, create_tuned_session
from strata.sources.tables import Table
from strata.streaming.batches import Progress
from strata.streaming.feeds import (
    start_change_metrics_stream,
    start_upsert_stream,
    start_dedup_stream,
    watch_landing,
)
from strata.streaming.history import start_history_stream
from strata.streaming.replay import replay

DELIVERY_CUTOFFS = (BACKLOG_START, datetime(2024, 6, 1))
LATE_AFTER = timedelta(hours=24)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing folder and append each new file to the raw table exactly once."""
    lake = create_job_lake(spark)
    manifest = read_input(spark, data_dir, "landing_files")
    landing = get_partner_landing(lake, manifest)
    raw = get_partner_table(lake)
    for files in split_by_landing_time(manifest, *DELIVERY_CUTOFFS):
        write_landing_files(files, landing.folder)
        watch_landing(landing, raw, Progress.beside(raw)).awaitTermination()
    # The stream does not create its table if it finds no files.
    if not raw.exists():
        append_new_files(landing, raw)
    return select_with_ingest_columns(raw)


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the stock history from a stream, recording every change and hard delete."""
    stock = read_input(spark, data_dir, "raw_stock")
    history = _create_target_table(spark, "stg_stock")
    progress = Progress.beside(history)
    replay(
        stock,
        DELIVERY_CUTOFFS,
        lambda stream: start_history_stream(
            stream, history, STOCK_SPEC, progress, RUN_TIME
        ),
    )
    return format_history_dates(history.read().drop(DELETE_COLUMN))


def stream_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into a one-row-per-customer table, handling late, duplicate and out-of-order records."""
    customers = read_input(spark, data_dir, "raw_customer")
    current = _create_target_table(spark, "current_customer")
    progress = Progress.beside(current)
    replay(
        customers,
        DELIVERY_CUTOFFS,
        lambda stream: start_upsert_stream(
            stream, current, CUSTOMER_SPEC, progress, RUN_TIME
        ),
    )
    return current.read().select(*CUSTOMER_SPEC.tracked(customers.columns))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate subscription changes, regardless of how often or how late they are redelivered."""
    stream_session = create_tuned_session(spark, ROCKSDB_STATE_SETTINGS)
    changes = read_input(stream_session, data_dir, "raw_subscription").drop(
        SOURCE_NAME, ENTITY_NAME
    )
    sink = _create_target_table(spark, "subscription_changes")
    dedup_columns = without(changes.columns, INGEST_COLUMNS)
    replay(
        changes,
        DELIVERY_CUTOFFS,
        lambda stream: start_dedup_stream(
            stream, sink, dedup_columns, Progress.beside(sink)
        ),
    )
    return sink.read()


def stream_change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of customer changes per source system and day, updated as late rows arrive."""
    customers = read_input(spark, data_dir, "raw_customer")
    metrics = _create_target_table(spark, "customer_change_metrics")
    changes = customers.select(
        *CUSTOMER_SPEC.keys, CUSTOMER_SPEC.incremental_column, *INGEST_COLUMNS
    )
    progress = Progress.beside(metrics)
    replay(
        changes,
        DELIVERY_CUTOFFS,
        lambda stream: start_change_metrics_stream(
            stream, metrics, CUSTOMER_SPEC, progress, LATE_AFTER
        ),
    )
    return metrics.read()


def _create_target_table(spark: SparkSession, name: str) -> Table:
    return create_job_lake(spark).table(STAGING_LAKEHOUSE, SCHEMA, name)
