"""Check approximate and predictive jobs against error bounds derived from exact counts and held-out data."""

import math
from collections import Counter
from datetime import date
from statistics import mean, median

from strata.columns import LOADED_AT, SOURCE_NAME
from strata.jobs.audits import jobs as audits
from strata.jobs.monitoring import jobs as monitoring
from strata.monitoring.entries import SINK_KEY_COLUMNS
from tests import model
from tests.compare import assert_same_rows, read_input_rows, collect_rows, query_rows


def load_month(row: dict) -> date:
    return row[LOADED_AT].date().replace(day=1)


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    period_rows = [
        row | {"grain": grain, "period_start": start}
        for row in read_input_rows(data_dir, "raw_customer")
        for grain, start in [
            ("day", row[LOADED_AT].date()),
            ("month", load_month(row)),
            ("all", None),
        ]
    ]
    groups = model.group_rows(period_rows, [SOURCE_NAME, "grain", "period_start"])
    result = audits.approx_daily_keys(spark, data_dir).collect()
    assert len(result) == len(groups)
    for estimate in result:
        rows = groups[estimate[:3]]
        key_count = len({row["customer_id"] for row in rows} - {None})
        assert estimate.row_count == len(rows)
        assert abs(estimate.key_estimate - key_count) <= max(2, 0.05 * key_count)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    timestamped_rows = [
        row for row in read_input_rows(data_dir, "raw_customer") if row["modified_at"]
    ]
    groups = model.group_rows(
        [row | {"month": load_month(row)} for row in timestamped_rows],
        [SOURCE_NAME, "month"],
    )
    result = audits.approx_ingest_lag(spark, data_dir).collect()
    assert len(result) == len(groups)
    for estimate in result:
        lags = sorted(
            (row[LOADED_AT] - row["modified_at"]).total_seconds()
            for row in groups[estimate[:2]]
        )
        assert estimate.row_count == len(lags)
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * len(lags)))
            max_rank = min(len(lags), math.ceil((percentile + 0.5) / 100 * len(lags)))
            assert (
                lags[min_rank - 1]
                <= estimate[f"lag_p{percentile}"]
                <= lags[max_rank - 1]
            )


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    hot_keys = model.group_rows(
        collect_rows(audits.approx_hot_keys(spark, data_dir)),
        ["table_name", "column_name"],
    )
    for table, columns in audits.KEY_COLUMNS.items():
        rows = read_input_rows(data_dir, table)
        for column in columns:
            exact_counts = Counter(
                str(row[column]) for row in rows if row[column] is not None
            )
            estimates = {
                row["key_value"]: row["rows_estimate"]
                for row in hot_keys[table, column]
            }
            assert {
                value
                for value, count in exact_counts.items()
                if count >= 0.01 * len(rows)
            } <= estimates.keys()
            for value, estimate in estimates.items():
                assert exact_counts[value] >= 0.005 * len(rows)
                assert abs(estimate - exact_counts[value]) <= 0.001 * len(rows)


def test_suggested_load_config_matches_manual_config(spark, sample_dir):
    result = {
        row[0]: tuple(row[1:5])
        for row in audits.load_config_suggestion(spark, sample_dir).collect()
    }
    # In a small sample, site and bin alone happen to uniquely identify each stock position.
    assert result["raw_stock"][0] in ("site_code|bin_code|sku", "site_code|bin_code")
    assert result == {
        "raw_customer": ("customer_id", "modified_at", "deleted_at", False),
        "raw_stock": (result["raw_stock"][0], LOADED_AT, "deleted_at", False),
        "raw_subscription": ("subscription_id", "modified_at", None, True),
        "raw_product": ("sku", "modified_at", None, False),
        "raw_payment": (None, "paid_at", None, False),
    }


def test_volume_model_beats_per_sink_median_on_holdout(spark, sample_dir):
    loads = query_rows(
        sample_dir,
        """
        SELECT sink_schema, sink_table, log_date, greatest(new, 0)::BIGINT + greatest(updated, 0) AS volume
        FROM (SELECT DISTINCT * FROM staging_log WHERE process_type = 'SCD' AND status = 'Success')
        """,
    )
    training_groups = model.group_rows(
        [load for load in loads if load["log_date"] < monitoring.TRAINING_END],
        SINK_KEY_COLUMNS,
    )
    medians = {
        sink: median(load["volume"] for load in rows)
        for sink, rows in training_groups.items()
        if len(rows) >= 5
    }

    def get_sink_key(load: dict) -> tuple:
        return load["sink_schema"], load["sink_table"]

    def abs_log_error(load: dict, expected: float) -> float:
        return abs(math.log((1 + load["volume"]) / (1 + expected)))

    result = monitoring.load_volume_anomalies(spark, sample_dir)
    holdout = [
        load
        for load in loads
        if load["log_date"] >= monitoring.TRAINING_END and get_sink_key(load) in medians
    ]
    assert_same_rows(result.drop("expected", "is_anomaly"), holdout)
    scored = collect_rows(result)
    assert all(
        load["is_anomaly"] == (abs_log_error(load, load["expected"]) > math.log(5))
        for load in scored
    )
    baseline_error = mean(
        abs_log_error(load, medians[get_sink_key(load)]) for load in scored
    )
    assert (
        mean(abs_log_error(load, load["expected"]) for load in scored) < baseline_error
    )


def test_failure_model_is_within_tolerance_of_previous_outcome_baseline(
    spark, sample_dir
):
    loads = query_rows(
        sample_dir,
        """
        SELECT sink_schema, sink_table, log_date, status = 'Fail' AS failed,
            lag(status = 'Fail', 1, false) OVER (
                PARTITION BY sink_schema, sink_table ORDER BY log_date, process_type, row_count NULLS FIRST, status
            ) AS failed_before
        FROM (SELECT DISTINCT * FROM staging_log)
        """,
    )
    training_groups = model.group_rows(
        [load for load in loads if load["log_date"] < monitoring.TRAINING_END],
        ["failed_before"],
    )
    failure_rates = {
        failed_before: mean(load["failed"] for load in rows)
        for (failed_before,), rows in training_groups.items()
    }
    holdout = [load for load in loads if load["log_date"] >= monitoring.TRAINING_END]
    baseline_brier_score = mean(
        (failure_rates.get(load.pop("failed_before"), 0) - load["failed"]) ** 2
        for load in holdout
    )

    result = monitoring.load_failure_risk(spark, sample_dir)
    assert_same_rows(result.drop("risk"), holdout)
    scored = collect_rows(result)
    assert all(0 <= load["risk"] <= 1 for load in scored)
    assert (
        mean((load["risk"] - load["failed"]) ** 2 for load in scored)
        <= 1.1 * baseline_brier_score + 0.005
    )
