"""Tests for writing one file per row. All file contents are synthetic."""

from contextlib import ExitStack

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.session import create_local_df, temporary_setting, create_tuned_session
from strata.sources.files import write_files

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_write_files_limits_arrow_batch_size_for_large_files(spark, tmp_path):
    @F.pandas_udf("string")
    def get_batch_size(contents: pd.Series) -> pd.Series:
        return pd.Series([str(contents.str.len().sum())] * len(contents))

    files_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS name", "rpad(id, 100000, 'x') AS text"
    )
    write_files(files_df, str(tmp_path), F.col("name"), get_batch_size("text"))
    batch_sizes = [int(path.read_text()) for path in tmp_path.iterdir()]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 2_000_000


@pytest.mark.parametrize("settings", [{}, {BATCH_BYTES_CONF: "5000000"}])
def test_write_files_preserves_contents_and_session_settings(spark, tmp_path, settings):
    session = create_tuned_session(spark, settings)
    contents = {"empty": "", "marked": "\ufeffÅ,b\r\n", "wide": "\x00\U0001f600"}
    files_df = create_local_df(session, contents.items(), "name string, text string")
    write_files(files_df, str(tmp_path), F.col("name"), F.col("text"))
    assert {
        path.name: path.read_bytes().decode() for path in tmp_path.iterdir()
    } == contents
    assert session.conf.get(BATCH_BYTES_CONF, None) == settings.get(BATCH_BYTES_CONF)


def test_temporary_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(temporary_setting(spark, BATCH_BYTES_CONF, "1000"))
        second.enter_context(temporary_setting(spark, BATCH_BYTES_CONF, "1000"))
        first.close()
        assert spark.conf.get(BATCH_BYTES_CONF) == "1000"
    assert spark.conf.get(BATCH_BYTES_CONF, None) is None
