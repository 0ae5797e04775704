"""Single-table load jobs. Each load goes through a staging run, which selects the load type and logs it."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.firm import (
    ASSET_LOAD,
    CUSTOMER_SPEC,
    CUSTOMER_LOAD,
    DELIVERY_LOAD,
    FIRST_RUN_TIME,
    PAYMENT_LOAD,
    PRODUCT_LOAD,
    RUN_TIME,
    STOCK_SPEC,
    STOCK_LOAD,
    SUBSCRIPTION_SPEC,
    SUBSCRIPTION_LOAD,
    get_feed_and_history,
    read_loaded_history,
    create_staging_for_load,
    format_history_dates,
    create_staging_from_inputs,
)
from strata.operators.deletes import get_due_deletes
from strata.operators.scd2 import classify_batch, deduplicate_batch
from strata.plans.dispatch import FULL_EXTRACTS, HARD_DELETE, SOFT_DELETE, Flavour
from strata.plans.layout import move_load_time_last
from strata.plans.run_log import COUNT_COLUMNS
from strata.plans.staging import raise_on_failure
from strata.session import run_in_parallel, create_local_df
from strata.sources.config import LoadConfig

CATCH_UP_MONDAYS = [datetime(2024, 5, 6) + timedelta(weeks=week) for week in range(9)]

_SUBSCRIPTION_TERMS = (
    "subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on"
)
_WATERMARKS_SCHEMA = "sink_table string, load_mark timestamp_ntz, pending_rows bigint, delete_mark timestamp_ntz, pending_deletes bigint"


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the customer history with each customer's latest row, closing it if already deleted."""
    return _load(spark, data_dir, CUSTOMER_LOAD, with_sink=False)


def scd2_initial_load_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the stock history, which has a three-column key and is ordered by load time only."""
    return _load(spark, data_dir, STOCK_LOAD, with_sink=False)


def scd2_initial_load_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of payments, keeping every row because there is no primary key."""
    return _load(spark, data_dir, PAYMENT_LOAD, with_sink=False)


def scd2_initial_load_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the subscription history, retaining soft-delete flags and adding one second to start times."""
    return _load(spark, data_dir, SUBSCRIPTION_LOAD, SOFT_DELETE, with_sink=False)


def scd2_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending customer rows and hard deletes into the customer history."""
    return _load(spark, data_dir, CUSTOMER_LOAD)


def scd2_small_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one ingest run into the customer history, writing only the affected customers."""
    staging = create_staging_for_load(
        spark, data_dir, DELIVERY_LOAD, replace(HARD_DELETE, mend_all_keys=False)
    )
    raise_on_failure(staging.run([DELIVERY_LOAD], FIRST_RUN_TIME))
    return format_history_dates(staging.sink(DELIVERY_LOAD).read())


def scd2_full_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the asset history from full extracts, closing assets that are no longer in the source."""
    staging = create_staging_for_load(spark, data_dir, ASSET_LOAD, FULL_EXTRACTS)
    raise_on_failure(staging.run([ASSET_LOAD], RUN_TIME))
    return format_history_dates(staging.sink(ASSET_LOAD).read())


def scd2_incremental_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending stock rows and hard deletes into the stock history."""
    return move_load_time_last(_load(spark, data_dir, STOCK_LOAD))


def scd2_incremental_no_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge selected columns of the all-string product table, tolerating unparseable change timestamps."""
    config = replace(
        PRODUCT_LOAD, selected_columns="sku, title, category, list_price, modified_at"
    )
    return _load(spark, data_dir, config)


def scd2_incremental_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending subscriptions, retaining soft-delete flags but excluding them from change detection."""
    config = replace(
        SUBSCRIPTION_LOAD,
        selected_columns=f"{_SUBSCRIPTION_TERMS}, promo_code, modified_at",
    )
    return _load(spark, data_dir, config, SOFT_DELETE)


def scd2_drift_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all product columns. One is missing from the history, so schema drift triggers a full reload."""
    return _load(spark, data_dir, PRODUCT_LOAD)


def scd2_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the subscriptions with ``sales_channel`` added and ``promo_code`` dropped, keeping their history."""
    config = replace(
        SUBSCRIPTION_LOAD,
        selected_columns=f"{_SUBSCRIPTION_TERMS}, sales_channel, modified_at",
    )
    return _load(spark, data_dir, config, SOFT_DELETE)


def scd2_catch_up_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stock backlog in nine weekly loads, so that reverting to an earlier value creates a new version.

    As in the firm's earlier loads, watermarks are derived from the history rows only.
    """
    staging = create_staging_from_inputs(
        spark, data_dir, [STOCK_LOAD], replace(HARD_DELETE, reread_dropped_rows=True)
    )
    raise_on_failure(
        staging.catch_up([STOCK_LOAD], CATCH_UP_MONDAYS, series_id="stock-backlog")
    )
    return format_history_dates(move_load_time_last(staging.sink(STOCK_LOAD).read()))


def apply_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the stock versions whose keys were deleted, without merging any new rows."""
    staging = create_staging_from_inputs(spark, data_dir, [STOCK_LOAD])
    raise_on_failure(staging.apply_deletes([STOCK_LOAD], RUN_TIME))
    return format_history_dates(staging.sink(STOCK_LOAD).read())


def scd2_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and status that the next customer load will log, without running it."""
    counts = (
        create_staging_for_load(spark, data_dir, CUSTOMER_LOAD)
        .next_merge(CUSTOMER_LOAD, RUN_TIME)
        .preview_counts()
    )
    return counts.withColumns({name: F.col(name).cast("int") for name in COUNT_COLUMNS})


def scd2_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the versions that the next customer load will insert, supersede or delete."""
    merge = create_staging_for_load(spark, data_dir, CUSTOMER_LOAD).next_merge(
        CUSTOMER_LOAD, RUN_TIME
    )
    return format_history_dates(merge.preview_rows())


def incremental_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated batch of subscription rows above the load watermark."""
    feed, _ = get_feed_and_history(spark, data_dir, SUBSCRIPTION_LOAD, SOFT_DELETE)
    return deduplicate_batch(
        feed.pending, SUBSCRIPTION_SPEC, F.count("*").alias("copies")
    )


def change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pending stock rows and classify them as new, updated or unchanged."""
    feed, history = get_feed_and_history(spark, data_dir, STOCK_LOAD)
    return classify_batch(feed.pending, history, STOCK_SPEC)


def delete_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer deletes due since the last delete in the history, for downstream systems."""
    return get_due_deletes(
        *get_feed_and_history(spark, data_dir, CUSTOMER_LOAD), CUSTOMER_SPEC, RUN_TIME
    )


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history table's load and delete watermarks, with counts of pending rows and deletes."""

    def get_watermark_row(config: LoadConfig) -> tuple:
        feed = create_staging_for_load(spark, data_dir, config).feed(config)
        spec = HARD_DELETE.spec(config)
        deletes = feed.deletes(spec, RUN_TIME)
        delete_stats = (
            (feed.marks.deleted_at, deletes.count())
            if spec.delete_column
            else (None, None)
        )
        return (
            config.sink_table_name,
            feed.marks.loaded_at,
            feed.pending.count(),
            *delete_stats,
        )

    configs = (CUSTOMER_LOAD, STOCK_LOAD, SUBSCRIPTION_LOAD, PRODUCT_LOAD)
    return create_local_df(
        spark, run_in_parallel(spark, get_watermark_row, configs), _WATERMARKS_SCHEMA
    )


def _load(
    spark: SparkSession,
    data_dir: str,
    config: LoadConfig,
    flavour: Flavour = HARD_DELETE,
    with_sink: bool = True,
) -> DataFrame:
    """Run one load in a scratch lake and return the full stored history table."""
    staging = create_staging_from_inputs(spark, data_dir, [config], flavour, with_sink)
    raise_on_failure(staging.run([config], RUN_TIME))
    return format_history_dates(read_loaded_history(staging, config))
