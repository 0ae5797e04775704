import threading

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig

from strata.session import (
    SCRATCH_SETTING,
    run_in_parallel,
    materialize,
    scratch_folder,
    create_tuned_session,
)


@pytest.fixture
def name_scratch_area(monkeypatch):
    """Return a function that mocks the cluster's scratch directory setting, which a running session cannot change."""
    original_get = RuntimeConfig.get

    def set_scratch_dir(path: str | None) -> None:
        monkeypatch.setattr(
            RuntimeConfig,
            "get",
            lambda conf, key, *args: (
                path if key == SCRATCH_SETTING else original_get(conf, key, *args)
            ),
        )

    return set_scratch_dir


def test_materialize_truncates_lineage_using_shared_scratch_dir(
    spark, tmp_path, name_scratch_area
):
    name_scratch_area(str(tmp_path))
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_folder_has_no_local_fallback_on_cluster(
    spark, monkeypatch, name_scratch_area
):
    name_scratch_area(None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SCRATCH_SETTING):
        scratch_folder(spark, "anything")


def test_create_tuned_session_leaves_original_session_unchanged(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    tuned_session = create_tuned_session(spark, {"spark.sql.shuffle.partitions": "77"})
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (tuned_session, spark)
    ] == ["77", original_partitions]
    assert tuned_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_run_in_parallel_runs_concurrently_and_preserves_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def square(number: int) -> int:
        barrier.wait()
        return number**2

    assert run_in_parallel(spark, square, range(6), workers=3) == [0, 1, 4, 9, 16, 25]
