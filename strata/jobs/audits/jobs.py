"""Data quality audits and profiling for the firm's raw and history tables."""

from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.columns import parse_key_columns
from strata.jobs.firm import (
    CUSTOMER_SPEC,
    CUSTOMER_LOAD,
    DELETE_COLUMN,
    QUARTER_END,
    RAW_TABLES,
    RUN_TIME,
    SCHEMA,
    STAGING_LAKEHOUSE,
    STOCK_SPEC,
    STOCK_LOAD,
    SUBSCRIPTION_SPEC,
    get_feed_and_history,
    read_input,
    read_inputs,
    create_job_lake,
)
from strata.operators.changes import summarise_column_changes
from strata.operators.keyed import stack
from strata.operators.spec import HistorySpec
from strata.quality import history, keys, lateness, profiles
from strata.quality.suggestion import SUGGESTION_SCHEMA, suggest_settings
from strata.session import run_in_parallel, create_local_df
from strata.sources.config import collect_load_configs

# Delay between the end of a quarter and the reporting of its figures.
PERIOD_CLOSE_DELAY = timedelta(days=1)
HOT_KEY_SHARE = 0.01
KEY_COLUMNS = {
    "raw_customer": ["customer_id"],
    "raw_payment": ["customer_id"],
    "raw_subscription": ["customer_id"],
    "raw_stock": ["site_code", "sku"],
}

_KEY_CHECK_SCHEMA = (
    "source_table_name string, primary_key string, incremental_column string, row_count bigint, key_count bigint, "
    "null_key_rows bigint, null_time_rows bigint, largest_key_rows bigint, tied_keys bigint"
)


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored versions violate SCD2 integrity rules, with a count per violation type."""
    return history.find_version_violations(
        read_input(spark, data_dir, "stg_customer"), CUSTOMER_SPEC, RUN_TIME
    )


def source_sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's active version against the data the source had delivered."""
    return history.reconcile(
        *get_feed_and_history(spark, data_dir, CUSTOMER_LOAD), CUSTOMER_SPEC
    )


def missed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows below the load watermark that were never loaded, and save them for reprocessing."""
    feed, history_df = get_feed_and_history(spark, data_dir, CUSTOMER_LOAD)
    missed_table = create_job_lake(spark).table(
        STAGING_LAKEHOUSE, SCHEMA, "missed_customer"
    )
    missed_table.write(
        history.find_missed_rows(feed, history_df, CUSTOMER_SPEC), "overwrite"
    )
    return missed_table.read()


def missed_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active customers whose delete falls below the delete watermark, so no load will apply it."""
    return history.find_missed_deletes(
        *get_feed_and_history(spark, data_dir, CUSTOMER_LOAD), CUSTOMER_SPEC
    )


def missed_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions not marked as deleted after a source update that changed only the soft-delete columns."""
    source_df, history_df = read_inputs(
        spark, data_dir, "raw_subscription", "stg_subscription"
    )
    return history.find_missed_soft_deletes(source_df, history_df, SUBSCRIPTION_SPEC)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose latest change the next load would overwrite with an older, late-arriving one."""
    return lateness.find_out_of_order_arrivals(
        *get_feed_and_history(spark, data_dir, CUSTOMER_LOAD), CUSTOMER_SPEC
    )


def late_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose quarter-end segment or balance was revised by rows arriving after the period close."""
    customers_df = read_input(spark, data_dir, "raw_customer")
    return lateness.find_revised_keys(
        customers_df,
        CUSTOMER_SPEC,
        ["segment", "balance"],
        QUARTER_END,
        QUARTER_END + PERIOD_CLOSE_DELAY,
    )


def column_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each customer column triggers a new version, to identify those that are costly to track."""
    return summarise_column_changes(
        read_input(spark, data_dir, "stg_customer"), CUSTOMER_SPEC
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers referenced by payments or subscriptions but missing from the history table, with the reason."""
    table_names = ("raw_payment", "raw_subscription")
    referencing_dfs = dict(zip(table_names, read_inputs(spark, data_dir, *table_names)))
    return history.find_orphan_keys(
        referencing_dfs,
        *get_feed_and_history(spark, data_dir, CUSTOMER_LOAD),
        CUSTOMER_SPEC,
    )


def key_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each configured primary key and incremental column identify and order the source rows."""
    config_df, *raw_dfs = read_inputs(spark, data_dir, "load_config", *RAW_TABLES)
    sources = dict(zip(RAW_TABLES, raw_dfs))
    result_dfs = [create_local_df(spark, [], _KEY_CHECK_SCHEMA)]
    for key_config in {
        (config.source_table_name, config.primary_key, config.incremental_column)
        for config in collect_load_configs(config_df)
    }:
        table_name, primary_key, incremental_column = key_config
        spec = HistorySpec(
            parse_key_columns(primary_key), incremental_column, DELETE_COLUMN
        )
        if (
            spec.keys
            and table_name in sources
            and {*spec.keys, incremental_column} <= set(sources[table_name].columns)
        ):
            config_columns = [
                F.lit(value).alias(name)
                for name, value in zip(result_dfs[0].columns, key_config)
            ]
            result_dfs.append(
                keys.compute_key_statistics(sources[table_name], spec).select(
                    *config_columns, "*"
                )
            )
    return stack(*result_dfs)


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct stock keys that collide when hashed without a delimiter."""
    return keys.find_key_collisions(
        *read_inputs(spark, data_dir, "raw_stock", "stg_stock"), STOCK_LOAD.primary_key
    )


def checksum_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes that the row checksum fails to detect."""
    return keys.find_checksum_collisions(
        *read_inputs(spark, data_dir, "raw_stock", "stg_stock"), STOCK_SPEC
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw customer table's business columns to help choose which ones to track."""
    customers_df = read_input(spark, data_dir, "raw_customer")
    return profiles.profile_columns(
        customers_df, CUSTOMER_SPEC.tracked(customers_df.columns)
    )


def load_config_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a primary key, incremental column and delete column for each raw table based on its data."""

    def suggest_config(table_name: str) -> tuple:
        return table_name, *astuple(
            suggest_settings(read_input(spark, data_dir, table_name))
        )

    return create_local_df(
        spark,
        run_in_parallel(spark, suggest_config, RAW_TABLES),
        f"source_table_name string, {SUGGESTION_SCHEMA}",
    )


def approx_daily_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source system's distinct customer count per day, per month and overall."""
    return profiles.estimate_keys_per_period(
        read_input(spark, data_dir, "raw_customer"), CUSTOMER_SPEC
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ingestion lag of customer changes per source system and month."""
    return profiles.estimate_ingest_lag(
        read_input(spark, data_dir, "raw_customer"), CUSTOMER_SPEC
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least one percent of a raw table's rows."""
    hot_key_dfs = [
        profiles.find_frequent_values(df, KEY_COLUMNS[name], HOT_KEY_SHARE).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in zip(KEY_COLUMNS, read_inputs(spark, data_dir, *KEY_COLUMNS))
    ]
    return stack(*hot_key_dfs)
