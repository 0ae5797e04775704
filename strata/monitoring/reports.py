"""Operational reports from the run log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import columns_through_last
from strata.functions.rows import packed
from strata.functions.times import timestamp_literal, seconds_between
from strata.monitoring.entries import (
    SINK_KEY_COLUMNS,
    count_or_zero,
    has_status,
    order_log_entries,
)
from strata.operators.ordering import (
    next_time_after_run,
    lead_value,
    lag_value,
    running_sum,
)
from strata.plans.run_log import FAIL, INCREMENTAL_LOAD, SKIPPED, SUCCESS


def report_daily_health(log: DataFrame) -> DataFrame:
    """Count runs, outcomes, sinks and loaded rows by day, sink schema and process type."""
    succeeded = has_status(SUCCESS)
    return (
        log.distinct()
        .groupBy(
            F.col("log_date").cast("date").alias("day"), "sink_schema", "process_type"
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(succeeded).alias("successes"),
            F.count_if(has_status(SKIPPED)).alias("skips"),
            F.count_if(has_status(FAIL)).alias("failures"),
            F.count_distinct("sink_table").alias("sinks"),
            F.sum(F.when(succeeded, count_or_zero("new")).otherwise(0)).alias(
                "new_rows"
            ),
            F.sum(F.when(succeeded, count_or_zero("updated")).otherwise(0)).alias(
                "updated_rows"
            ),
        )
    )


def report_freshness(log: DataFrame, max_age: timedelta) -> DataFrame:
    """Report each sink's latest status.

    A sink ``is_stale`` if it has no successful or skipped load within ``max_age`` of the latest log entry.
    """
    max_log_date = log.agg(F.max("log_date").cast("timestamp_ntz")).first()[0]
    is_fresh = (
        F.col("last_good_at") >= timestamp_literal(max_log_date - max_age)
        if max_log_date
        else F.lit(False)
    )
    entry = packed(
        columns_through_last(["log_date", *log.columns], ["status", "row_count"])
    )
    return (
        log.groupBy(*SINK_KEY_COLUMNS)
        .agg(
            F.max(entry)["status"].alias("last_status"),
            F.max("log_date").alias("last_run_at"),
            F.max(F.when(has_status(SUCCESS, SKIPPED), F.col("log_date"))).alias(
                "last_good_at"
            ),
            F.max(F.when(has_status(SUCCESS), entry))["row_count"].alias("row_count"),
        )
        .withColumn("is_stale", ~F.coalesce(is_fresh, F.lit(False)))
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Find each sink's streaks of consecutive failures, with the first failure's error type and the recovery time."""
    failed = has_status(FAIL)
    is_streak_start = ~F.coalesce("_failed_before", F.lit(False))
    error_type = F.nullif(
        F.regexp_extract("status_message", "^([A-Za-z0-9]+):", 1), F.lit("")
    )
    return (
        order_log_entries(log)
        .annotate(
            _failed_before=lag_value(failed), _next_date=lead_value(F.col("log_date"))
        )
        .where(failed)
        .annotate(streak_no=running_sum(is_streak_start.cast("int")))
        .rows()
        .groupBy(*SINK_KEY_COLUMNS, "streak_no")
        .agg(
            F.count("*").alias("failures"),
            F.min("log_date").alias("first_failed_at"),
            F.max("log_date").alias("last_failed_at"),
            next_time_after_run("_next_date").alias("recovered_at"),
            F.coalesce(
                F.max(F.when(is_streak_start, error_type)), F.lit("other")
            ).alias("error_type"),
        )
    )


def find_row_count_mismatches(log: DataFrame) -> DataFrame:
    """Find incremental loads whose sink row count differs from the previous count plus new and updated rows."""
    expected = F.col("_rows_before") + count_or_zero("new") + count_or_zero("updated")
    return (
        order_log_entries(_get_entries_with_row_count(log))
        .annotate(_rows_before=lag_value(F.col("row_count")))
        .rows()
        .where(
            (F.col("process_type") == INCREMENTAL_LOAD)
            & (F.col("row_count") != expected)
        )
        .select(
            *SINK_KEY_COLUMNS, "log_date", "row_count", expected.alias("expected_rows")
        )
        .withColumn("surplus", F.col("row_count") - F.col("expected_rows"))
    )


def forecast_growth(log: DataFrame, forecast_time: datetime) -> DataFrame:
    """Estimate each sink's daily growth and its row count at ``forecast_time`` by least-squares linear regression."""
    # Measure days relative to the forecast time so that the intercept is the forecast.
    days = (
        seconds_between(timestamp_literal(forecast_time), F.col("log_date")).cast(
            "double"
        )
        / timedelta(days=1).total_seconds()
    )
    row_count = F.col("row_count")
    is_constant = F.min(row_count) == F.max(row_count)
    return (
        _get_entries_with_row_count(log)
        .distinct()
        .groupBy(*SINK_KEY_COLUMNS)
        .agg(
            F.count("*").alias("points"),
            F.when(is_constant, 0.0)
            .otherwise(F.regr_slope(row_count, days))
            .alias("rows_per_day"),
            F.when(is_constant, F.min(row_count))
            .otherwise(F.regr_intercept(row_count, days))
            .alias("forecast_rows"),
            (F.min("log_date") < F.max("log_date")).alias("_spans_time"),
        )
        .where("_spans_time")
        .drop("_spans_time")
    )


def _get_entries_with_row_count(log: DataFrame) -> DataFrame:
    return log.where(has_status(SUCCESS) & F.col("row_count").isNotNull())
