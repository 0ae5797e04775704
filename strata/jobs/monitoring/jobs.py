"""Reports and predictions from the firm's run log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import timestamp_literal
from strata.jobs.firm import RUN_TIME, STAGING_LAKEHOUSE, read_input, create_job_lake
from strata.monitoring import models, reports
from strata.plans.staging import MONITOR_SCHEMA

STALE_AFTER = timedelta(hours=48)
TRAINING_END = datetime(2024, 4, 15)


def run_log_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the run log by day, schema and load type."""
    return reports.report_daily_health(read_input(spark, data_dir, "staging_log"))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sink's latest status, flagging sinks with no successful load in two days."""
    return reports.report_freshness(
        read_input(spark, data_dir, "staging_log"), STALE_AFTER
    )


def run_log_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sink's failure streaks, including their cause and when they ended."""
    return reports.find_failure_streaks(read_input(spark, data_dir, "staging_log"))


def run_log_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads whose logged row counts do not reconcile, indicating lost or duplicated rows."""
    return reports.find_row_count_mismatches(read_input(spark, data_dir, "staging_log"))


def sink_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sink's daily growth and its size at the start of July, for capacity planning."""
    return reports.forecast_growth(read_input(spark, data_dir, "staging_log"), RUN_TIME)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volume baseline per sink on loads before mid-April, and flag anomalies in later loads."""
    training_df, scoring_df = _split(
        models.get_load_volumes(read_input(spark, data_dir, "staging_log"))
    )
    return models.score_volumes(
        scoring_df, _stored(models.fit_volume_model(training_df), "volume_model")
    )


def load_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of failure sequences on loads before mid-April, and score each later load's failure risk."""
    training_df, scoring_df = _split(
        models.get_load_outcomes(read_input(spark, data_dir, "staging_log"))
    )
    return models.score_failure_risk(
        scoring_df, _stored(models.fit_failure_model(training_df), "failure_model")
    )


def _split(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("log_date") < timestamp_literal(TRAINING_END)
    return entries.where(is_training), entries.where(~is_training)


def _stored(model: DataFrame, name: str) -> DataFrame:
    """Write a model to the monitoring schema and read it back."""
    table = create_job_lake(model.sparkSession).table(
        STAGING_LAKEHOUSE, MONITOR_SCHEMA, name
    )
    table.write(model, "overwrite")
    return table.read()
