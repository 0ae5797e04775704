"""Snapshots, temporal joins and reports built on the firm's history tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.columns import LOADED_AT, EFFECTIVE_FROM, get_business_columns
from strata.functions.times import timestamp_literal, truncate_to_month
from strata.jobs.firm import (
    CUSTOMER_SPEC,
    CUSTOMER_LOAD,
    QUARTER_END,
    QUARTER_START,
    REPORTING_LAKEHOUSE,
    RUN_TIME,
    SCHEMA,
    STOCK_SPEC,
    SUBSCRIPTION_SPEC,
    read_input,
    read_inputs,
    create_staging_for_load,
    create_job_lake,
)
from strata.operators import snapshots
from strata.operators.changes import build_change_feed, get_column_changes
from strata.operators.current import get_current_rows
from strata.operators.hierarchy import find_root_ancestors
from strata.operators.keyed import null_safe_join
from strata.operators.temporal_joins import (
    join_current_version,
    join_version_as_of,
    join_overlapping_periods,
)
from strata.plans.staging import raise_on_failure
from strata.plans.warehouse import update_dimension, update_facts

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2024, 4, 30)
SNAPSHOT_TIME = datetime(2024, 3, 15, 12)
FIRST_WAREHOUSE_RUN = datetime(2024, 6, 1)
AUDITED_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "city",
    "segment",
    "parent_id",
    "balance",
    "notes",
)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each subscription's current, non-deleted row as a snapshot table for downstream use."""
    return _publish_report(
        get_current_rows(
            read_input(spark, data_dir, "stg_subscription"), SUBSCRIPTION_SPEC
        ),
        "subscription",
    )


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer snapshot as of noon on 15 March 2024."""
    history = read_input(spark, data_dir, "stg_customer")
    return snapshots.as_of(history, CUSTOMER_SPEC, SNAPSHOT_TIME).select(
        *CUSTOMER_SPEC.tracked(history.columns), EFFECTIVE_FROM
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock positions added, removed or changed in the first quarter of 2024."""
    return snapshots.diff_snapshots(
        read_input(spark, data_dir, "stg_stock"), STOCK_SPEC, QUARTER_START, QUARTER_END
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with the customer's city and segment as of the payment time."""
    payments, customers = read_inputs(spark, data_dir, "raw_payment", "stg_customer")
    facts = payments.select("receipt_no", "customer_id", "amount", "paid_at")
    attributes = {"version_start": EFFECTIVE_FROM, "city": "city", "segment": "segment"}
    return join_version_as_of(facts, customers, CUSTOMER_SPEC, "paid_at", attributes)


def history_period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join subscription plan and seats to customer city and segment on overlapping validity periods."""
    subscriptions, customers = read_inputs(
        spark, data_dir, "stg_subscription", "stg_customer"
    )
    periods = join_overlapping_periods(
        subscriptions,
        customers,
        CUSTOMER_SPEC,
        ["subscription_id", "plan_code", "seats"],
        ["city", "segment"],
    )
    return periods.select("subscription_id", *periods.drop("subscription_id").columns)


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of customer changes, with old and new values."""
    return get_column_changes(
        read_input(spark, data_dir, "stg_customer"), CUSTOMER_SPEC, AUDITED_COLUMNS
    )


def change_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer history as inserts, updates and deletes that another system can replay."""
    feed = build_change_feed(
        read_input(spark, data_dir, "stg_customer"),
        CUSTOMER_SPEC,
        ["email", "segment", "balance"],
        RUN_TIME,
    )
    return _publish_report(feed, "customer_feed")


def daily_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment at the start of each day."""
    history = read_input(spark, data_dir, "stg_customer")
    counts = snapshots.count_keys_per_day(
        history, CUSTOMER_SPEC, ["segment"], FIRST_DAY, LAST_DAY
    )
    return counts.withColumnRenamed("keys", "customers")


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's average total stock per month, weighting each version by its duration."""
    history = read_input(spark, data_dir, "stg_stock")
    averages = snapshots.compute_monthly_average(
        history, STOCK_SPEC, "on_hand", ["site_code"], FIRST_DAY, LAST_DAY
    )
    return averages.withColumnRenamed("average", "average_on_hand")


def report_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly payment totals by the customer's segment at payment time and current segment."""
    raw_payments, customers = read_inputs(
        spark, data_dir, "raw_payment", "stg_customer"
    )
    payments = (
        raw_payments.select(*get_business_columns(raw_payments.columns))
        .dropna(subset="paid_at")
        .distinct()
    )
    payments = payments.select("customer_id", "amount", "paid_at")
    # Pre-aggregate to reduce the second join's input to one row per customer, month and segment.
    customer_totals = (
        join_version_as_of(
            payments,
            customers,
            CUSTOMER_SPEC,
            "paid_at",
            {"segment_then": "segment"},
            sized_by=raw_payments,
        )
        .groupBy(
            "customer_id",
            truncate_to_month(F.col("paid_at")).alias("month"),
            "segment_then",
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)")
    report = (
        join_current_version(
            customer_totals,
            customers,
            CUSTOMER_SPEC,
            {"segment_now": "segment"},
            sized_by=raw_payments,
        )
        .groupBy("month", "segment_then", "segment_now")
        .agg(F.sum("payments").alias("payments"), total.alias("amount_total"))
    )
    return _publish_report(report, "payments_by_segment")


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer dimension and payment fact table before and after a staging load, and return the facts.

    ``action`` shows whether the second run inserted a payment, left it unchanged, or repointed it to a
    late-arriving dimension version.
    """
    staging = create_staging_for_load(spark, data_dir, CUSTOMER_LOAD)
    payments = read_input(spark, data_dir, "raw_payment")
    dimension = staging.lake.table(REPORTING_LAKEHOUSE, SCHEMA, "dim_customer")
    facts = staging.lake.table(REPORTING_LAKEHOUSE, SCHEMA, "fact_payment")
    fact_columns = get_business_columns(payments.columns)

    def load_warehouse(new_payments: DataFrame) -> DataFrame:
        history = staging.sink(CUSTOMER_LOAD).read()
        update_dimension(dimension, history, CUSTOMER_SPEC, "customer_key")
        update_facts(
            facts,
            new_payments.select(*fact_columns),
            dimension,
            history,
            CUSTOMER_SPEC,
            "paid_at",
            "customer_key",
        )
        return facts.read()

    in_first_run = F.col(LOADED_AT) < timestamp_literal(FIRST_WAREHOUSE_RUN)
    initial_facts = load_warehouse(payments.where(in_first_run)).withColumnRenamed(
        "customer_key", "first_key"
    )
    raise_on_failure(staging.run([CUSTOMER_LOAD], RUN_TIME))
    final_facts = null_safe_join(
        load_warehouse(payments.where(~in_first_run)),
        initial_facts,
        fact_columns,
        "left",
    )

    first_key = F.col("first_key")
    action = F.when(first_key.isNull(), "inserted").when(
        first_key == F.col("customer_key"), "unchanged"
    )
    dimension_df = dimension.read().select(
        "customer_key", F.col(EFFECTIVE_FROM).alias("version_start"), "city", "segment"
    )
    return final_facts.join(dimension_df, "customer_key").select(
        *fact_columns,
        "first_key",
        "customer_key",
        action.otherwise("repointed").alias("action"),
        *dimension_df.columns[1:]
    )


def hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current customer's ultimate parent company, for roll-ups."""
    return find_root_ancestors(
        read_input(spark, data_dir, "stg_customer"), "customer_id", "parent_id"
    )


def _publish_report(df: DataFrame, name: str) -> DataFrame:
    """Overwrite a table in the reporting layer and read it back."""
    table = create_job_lake(df.sparkSession).table(REPORTING_LAKEHOUSE, SCHEMA, name)
    table.write(df, "overwrite")
    return table.read()
