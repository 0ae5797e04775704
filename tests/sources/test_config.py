"""Tests for reading user-authored configuration files. All file contents are synthetic."""

import pytest

from strata import LoadConfig, read_config
from strata.sources.config import ConfigError


def test_reads_spreadsheet_csv_regardless_of_column_order(spark, tmp_path):
    lines = [
        "\ufeffsink_table_name,owner,selected_columns,source_table_name",
        'h,me," a, b ",raw',
        ",,,",
    ]
    (tmp_path / "loads.csv").write_bytes("\r\n".join(lines).encode())
    expected = [LoadConfig("raw", "h", selected_columns=" a, b "), LoadConfig()]
    assert read_config(spark, str(tmp_path / "loads.csv")) == expected


def test_rejects_config_without_table_name_columns(spark, tmp_path):
    (tmp_path / "loads.csv").write_text("source_table_name;sink_table_name\nraw;h\n")
    with pytest.raises(ConfigError, match="source_table_name"):
        read_config(spark, str(tmp_path / "loads.csv"))
