"""The load configuration: a manually maintained CSV file with one row per history table."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from strata.columns import parse_key_columns, without

# Sanity limit: each row triggers at least one Spark job, so a longer file cannot be a real configuration.
MAX_LOADS = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ConfigError(ValueError):
    """Raised when the load configuration is invalid."""


@dataclass(frozen=True)
class LoadConfig:
    """One row of the configuration. Any field may be blank; invalid settings are reported at run time.

    Attributes:
        primary_key: column names joined by ``|``; blank forces a full load on every run.
        incremental_column: the column that holds a record's change timestamp.
        hard_delete_column: the column that holds the hard delete timestamp, if there is one.
        selected_columns: the comma-separated columns to keep; blank keeps all.
        source_lh, source_schema, sink_lh, sink_schema: the table locations; blank means the default.
    """

    source_table_name: str | None = None
    sink_table_name: str | None = None
    primary_key: str | None = None
    incremental_column: str | None = None
    hard_delete_column: str | None = None
    selected_columns: str | None = None
    source_lh: str | None = None
    source_schema: str | None = None
    sink_lh: str | None = None
    sink_schema: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The primary key column names."""
        return parse_key_columns(self.primary_key)


def read_config(spark: SparkSession, path: str) -> list[LoadConfig]:
    """Read the configuration from a CSV file with a header; missing optional columns default to ``None``."""
    return collect_load_configs(spark.read.csv(path, multiLine=True, **_CSV_OPTIONS))


def write_config(config_df: DataFrame, path: str) -> None:
    """Write a configuration DataFrame as a single CSV file that round-trips through ``read_config``."""
    config_df.coalesce(1).write.csv(path, **_CSV_OPTIONS)


def collect_load_configs(config_df: DataFrame) -> list[LoadConfig]:
    """Validate a configuration DataFrame and collect its rows as ``LoadConfig`` objects."""
    if missing_columns := without(
        ["source_table_name", "sink_table_name"], config_df.columns
    ):
        raise ConfigError(
            f"The configuration lacks the columns {missing_columns}; it has {config_df.columns}."
        )
    known_columns = [
        field.name for field in fields(LoadConfig) if field.name in config_df.columns
    ]
    rows = config_df.select(*known_columns).take(MAX_LOADS + 1)
    if len(rows) > MAX_LOADS:
        raise ConfigError(f"A load configuration can have at most {MAX_LOADS} rows.")
    return [LoadConfig(**row.asDict()) for row in rows]
