"""Test scratch storage for intermediate tables and rebatching by key."""

import pyarrow as pa
import pytest

from strata.llm.frames import ScratchStorage
from strata.llm.tasks import rebatch_by_key
from strata.session import SCRATCH_SETTING
from strata.sources.folders import Folder


def test_scratch_storage_keeps_only_final_result_and_preserves_spark_conf(spark):
    scratch = ScratchStorage(spark, "test")
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    numbers_df = scratch.store(spark.range(5), "numbers")
    job_folder = numbers_df.inputFiles()[0].rsplit("/", 3)[0]
    total_df = scratch.finish(numbers_df.selectExpr("sum(id) AS total"), "total")
    assert [
        len(Folder(spark, job_folder).subfolders(name)) for name in ("numbers", "total")
    ] == [0, 1]
    scratch_root = Folder(
        spark,
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir(),
    )
    assert Folder(spark, job_folder).path.startswith(scratch_root.path)
    assert (total_df.first().total, spark.conf.get(conf_key)) == (10, original_value)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 20])
def test_rebatch_by_key_never_splits_groups(batch_rows):
    keys = [1, 1, 1, 1, 2, 3, 3, 4, 4, 4]
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    tables = [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(tables, []) == keys and len(tables) > 1
    assert sum(len(set(table)) for table in tables) == len(set(keys))
