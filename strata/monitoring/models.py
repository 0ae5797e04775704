"""Simple statistical models of the run log. Each is fitted by aggregation and represented as a DataFrame."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.monitoring.entries import (
    SINK_KEY_COLUMNS,
    count_or_zero,
    has_status,
    order_log_entries,
)
from strata.operators.ordering import lag_value, running_count, running_sum
from strata.operators.skew import measure_skew
from strata.plans.run_log import FAIL, INCREMENTAL_LOAD, SUCCESS
from strata.session import create_local_df

# A load is an anomaly if its volume is above or below the expected volume by more than this factor.
ANOMALY_FACTOR = 5
MIN_TRAINING_LOADS = 5

# With fewer loads than this, the median could itself be an outlier.
_MIN_LOADS_PER_DAY_TYPE = 3
# Sample size at which a feature combination's observed failure rate has the same weight as its prior.
_PRIOR_WEIGHT = 30
# A sink is considered broken if it has at least this many runs and all of them failed.
_BROKEN_SINK_MIN_FAILURES = 3
_FAILURE_FEATURES = ["failed_before", "is_broken"]


def get_load_volumes(log: DataFrame) -> DataFrame:
    """Return the ``volume`` (new plus updated rows) of each successful incremental load."""
    volume = sum(
        F.greatest(count_or_zero(name), F.lit(0)) for name in ("new", "updated")
    )
    loads = log.where(
        has_status(SUCCESS) & (F.col("process_type") == INCREMENTAL_LOAD)
    ).distinct()
    return loads.select(*SINK_KEY_COLUMNS, "log_date", volume.alias("volume"))


def fit_volume_model(volumes: DataFrame) -> DataFrame:
    """Compute each sink's median weekday and weekend volume; medians are robust to the outliers being detected."""

    def median_volume(day_filter: Column) -> Column:
        day_type_median = F.percentile_approx(F.when(day_filter, F.col("volume")), 0.5)
        has_enough_loads = F.count_if(day_filter) >= _MIN_LOADS_PER_DAY_TYPE
        return (
            F.when(has_enough_loads, day_type_median)
            .otherwise(F.percentile_approx("volume", 0.5))
            .cast("double")
        )

    return (
        volumes.groupBy(*SINK_KEY_COLUMNS)
        .agg(
            F.count("*").alias("training_loads"),
            median_volume(~_is_weekend()).alias("working_day_volume"),
            median_volume(_is_weekend()).alias("weekend_volume"),
        )
        .where(F.col("training_loads") >= MIN_TRAINING_LOADS)
    )


def score_volumes(volumes: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``expected`` volume and ``is_anomaly`` flag to each load, dropping sinks missing from ``model``."""
    expected = F.when(_is_weekend(), F.col("weekend_volume")).otherwise(
        F.col("working_day_volume")
    )
    is_anomaly = F.abs(F.log((F.col("volume") + 1) / (expected + 1))) > math.log(
        ANOMALY_FACTOR
    )
    joined = measure_skew(volumes, SINK_KEY_COLUMNS).lookup(volumes, model, "inner")
    return joined.select(
        *volumes.columns, expected.alias("expected"), is_anomaly.alias("is_anomaly")
    )


def get_load_outcomes(log: DataFrame) -> DataFrame:
    """Return each load's ``failed`` label and the features derived from its sink's earlier entries."""
    failed = has_status(FAIL)
    entries = order_log_entries(log).annotate(
        _failed_before=lag_value(failed),
        _loads=running_count(),
        _failures=running_sum(failed.cast("int")),
    )
    earlier_loads = F.col("_loads") - 1
    earlier_failures = F.col("_failures") - failed.cast("int")
    return entries.rows().select(
        *SINK_KEY_COLUMNS,
        "log_date",
        failed.alias("failed"),
        F.coalesce("_failed_before", F.lit(False)).alias("failed_before"),
        (
            (earlier_failures == earlier_loads)
            & (earlier_loads >= _BROKEN_SINK_MIN_FAILURES)
        ).alias("is_broken"),
    )


def fit_failure_model(outcomes: DataFrame) -> DataFrame:
    """Estimate the failure ``risk`` for each of the four feature combinations.

    Each combination's failure rate is smoothed towards the rate of all loads with the same previous outcome.
    The smaller the sample, the stronger the smoothing.
    """
    feature_combinations = create_local_df(
        outcomes.sparkSession,
        [
            (failed_before, is_broken, None)
            for failed_before in (False, True)
            for is_broken in (False, True)
        ],
        "failed_before boolean, is_broken boolean, failed boolean",
    )
    counts = (
        outcomes.select(*_FAILURE_FEATURES, "failed")
        .union(feature_combinations)
        .groupBy(*_FAILURE_FEATURES)
        .agg(F.count_if("failed").alias("failures"), F.count("failed").alias("loads"))
    )
    window = Window.partitionBy("failed_before")
    prior = F.coalesce(
        F.try_divide(F.sum("failures").over(window), F.sum("loads").over(window)),
        F.lit(0.0),
    )
    return counts.withColumn(
        "risk",
        (F.col("failures") + prior * _PRIOR_WEIGHT) / (F.col("loads") + _PRIOR_WEIGHT),
    )


def score_failure_risk(outcomes: DataFrame, model: DataFrame) -> DataFrame:
    """Return each load with its predicted ``risk``. The model is broadcast because it always has four rows."""
    return outcomes.join(F.broadcast(model), _FAILURE_FEATURES).select(
        *SINK_KEY_COLUMNS, "log_date", "failed", "risk"
    )


def _is_weekend() -> Column:
    return F.weekday(F.col("log_date").cast("date")) >= 5
