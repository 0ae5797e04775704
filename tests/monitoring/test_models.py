"""Check that the monitoring models detect patterns injected into a synthetic run log, on held-out days."""

import random
from dataclasses import astuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import timestamp_literal
from strata.monitoring import models
from strata.plans.run_log import LOG_SCHEMA, LogEntry
from strata.session import create_local_df
from tests.people import day, collect_sorted

TRAINING_DAYS = 42


def make_log_entry(
    sink: str | None, day_offset: int, status: str = "Success", **counts
) -> tuple:
    return astuple(
        LogEntry(
            "SCD",
            None,
            None,
            None,
            sink,
            status=status,
            log_date=day(1, days=day_offset),
            **counts,
        )
    )


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("log_date") < timestamp_literal(day(1, days=TRAINING_DAYS))
    return df.where(is_training), df.where(~is_training)


def test_flags_volume_spikes_and_drops_but_not_weekly_seasonality(
    spark, either_slicing
):
    anomalies = {("a", 3): 90_000, ("a", 44): 9_000, (None, 45): -7}
    entries = [
        make_log_entry(
            sink,
            day_offset,
            updated=anomalies.get(
                (sink, day_offset), 1_000 if day_offset % 7 < 5 else 10
            ),
        )
        for sink in ("a", None)
        for day_offset in range(56)
    ]
    cold_start_entries = [
        make_log_entry("b", day_offset, new=10 ** (day_offset - 38))
        for day_offset in range(38, 46)
    ]
    train_df, test_df = split(
        models.get_load_volumes(
            create_local_df(spark, entries * 2 + cold_start_entries, LOG_SCHEMA)
        )
    )
    scored_df = models.score_volumes(test_df, models.fit_volume_model(train_df))
    assert scored_df.count() == 2 * 14
    flagged_df = scored_df.where("is_anomaly").select(
        "sink_table", "volume", "expected"
    )
    assert collect_sorted(flagged_df) == [(None, 0, 1_000), ("a", 9_000, 1_000)]


def test_failure_model_recovers_true_failure_probabilities(spark):
    rng = random.Random(7)
    failure_probs = {False: 0.05, True: 0.6}
    entries = []
    for sink in [None, *map(str, range(300))]:
        failed = False
        for day_offset in range(56):
            failed = sink == "0" or (
                day_offset > 0 and rng.random() < failure_probs[failed]
            )
            entries += [
                make_log_entry(sink, day_offset, "Fail" if failed else "Skipped")
            ] * rng.choice([1, 1, 2])
    train_df, test_df = split(
        models.get_load_outcomes(create_local_df(spark, entries, LOG_SCHEMA))
    )
    scored_df = models.score_failure_risk(test_df, models.fit_failure_model(train_df))
    assert scored_df.count() == 301 * 14
    risks, failure_rates = zip(
        *collect_sorted(
            scored_df.groupBy("risk").agg(F.avg(F.col("failed").cast("int")))
        )
    )
    assert (
        risks[:2] == pytest.approx(list(failure_probs.values()), abs=0.03)
        and risks[2] > 0.8
    )
    assert failure_rates == pytest.approx([*failure_probs.values(), 1], abs=0.06)
