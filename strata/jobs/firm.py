"""The firm's table definitions, settings and helpers, shared by all jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.columns import EFFECTIVE_TO, merge_column_order
from strata.functions.times import format_timestamp
from strata.operators.keyed import stack
from strata.operators.marks import Feed
from strata.operators.scd2 import build_initial_versions
from strata.plans.dispatch import HARD_DELETE, SOFT_DELETE, Flavour
from strata.plans.staging import Staging
from strata.session import run_in_parallel, scratch_folder
from strata.sources.config import LoadConfig
from strata.sources.lake import Lake
from strata.sources.tables import Table

RAW_LAKEHOUSE = "lake_raw"
STAGING_LAKEHOUSE = "lake_staging"
REPORTING_LAKEHOUSE = "lake_reporting"
SCHEMA = "trade"

RAW_TABLES = (
    "raw_customer",
    "raw_stock",
    "raw_subscription",
    "raw_product",
    "raw_payment",
)
HISTORY_TABLES = ("stg_customer", "stg_stock", "stg_subscription", "stg_product")
DELETE_COLUMN = "deleted_at"

# The history tables were last loaded in April, so the May and June rows are unprocessed at RUN_TIME.
BACKLOG_START = datetime(2024, 5, 1)
RUN_TIME = datetime(2024, 7, 1)
# The last quarter fully covered by the history tables.
QUARTER_START = datetime(2024, 1, 1)
QUARTER_END = datetime(2024, 4, 1)
# Time of the first run after the first backlog batch is ingested.
FIRST_RUN_TIME = datetime(2024, 5, 1, 1)

CUSTOMER_LOAD = LoadConfig(
    "raw_customer", "stg_customer", "customer_id", "modified_at", DELETE_COLUMN
)
STOCK_LOAD = LoadConfig(
    "raw_stock",
    "stg_stock",
    "site_code|bin_code|sku",
    "__data_loaded_at",
    DELETE_COLUMN,
)
SUBSCRIPTION_LOAD = LoadConfig(
    "raw_subscription", "stg_subscription", "subscription_id", "modified_at"
)
PRODUCT_LOAD = LoadConfig("raw_product", "stg_product", "sku", "modified_at")
PAYMENT_LOAD = LoadConfig("raw_payment", "stg_payment", None, "paid_at")
DELIVERY_LOAD = LoadConfig(
    "customer_delivery", "stg_customer", "customer_id", "modified_at", DELETE_COLUMN
)
ASSET_LOAD = LoadConfig(
    "asset_extracts", "asset_history", "asset_id", "__data_loaded_at"
)

CUSTOMER_SPEC = HARD_DELETE.spec(CUSTOMER_LOAD)
STOCK_SPEC = HARD_DELETE.spec(STOCK_LOAD)
SUBSCRIPTION_SPEC = SOFT_DELETE.spec(SUBSCRIPTION_LOAD)


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables, fetching their schemas in parallel."""
    return run_in_parallel(
        spark, lambda name: read_input(spark, data_dir, name), table_names
    )


def create_job_lake(
    spark: SparkSession, published_lakehouse: str | None = None
) -> Lake:
    """Create an empty scratch lake for a single job."""
    return Lake(spark, scratch_folder(spark, "lake"), published_lakehouse)


def copy_input_table(lake: Lake, data_dir: str, table_name: str) -> Table:
    """Copy an input table into ``lake`` so that a job can safely modify it."""
    table = lake.table(
        RAW_LAKEHOUSE if table_name in RAW_TABLES else STAGING_LAKEHOUSE,
        SCHEMA,
        table_name,
    )
    table.adopt(input_path(data_dir, table_name))
    return table


def create_empty_staging(
    spark: SparkSession, flavour: Flavour = HARD_DELETE, by_name: bool = False
) -> Staging:
    """Create a staging layer in an empty lake. The firm identifies its tables by unqualified name."""
    lake = create_job_lake(spark, STAGING_LAKEHOUSE if by_name else None)
    return Staging(
        lake, RAW_LAKEHOUSE, STAGING_LAKEHOUSE, SCHEMA, flavour, unique_sink_names=True
    )


def create_staging_for_load(
    spark: SparkSession,
    data_dir: str,
    config: LoadConfig,
    flavour: Flavour = HARD_DELETE,
) -> Staging:
    """Create a staging layer with copies of a load's source and sink tables."""
    staging = create_empty_staging(spark, flavour)
    tables = {
        config.source_table_name: staging.source(config),
        config.sink_table_name: staging.sink(config),
    }
    run_in_parallel(
        spark, lambda name: tables[name].adopt(input_path(data_dir, name)), tables
    )
    return staging


def get_feed_and_history(
    spark: SparkSession,
    data_dir: str,
    config: LoadConfig,
    flavour: Flavour = HARD_DELETE,
) -> tuple[Feed, DataFrame]:
    """Return the source feed for a load's next run and the current contents of its history table."""
    staging = create_staging_for_load(spark, data_dir, config, flavour)
    return staging.feed(config), staging.sink(config).read()


def create_staging_from_inputs(
    spark: SparkSession,
    data_dir: str,
    configs: Sequence[LoadConfig],
    flavour: Flavour = HARD_DELETE,
    with_sinks: bool = True,
    by_name: bool = False,
) -> Staging:
    """Create a staging layer with the input tables copied to the locations specified in ``configs``."""
    staging = create_empty_staging(spark, flavour, by_name)
    required_tables = [
        (staging.source(c), c.source_table_name)
        for c in configs
        if c.source_table_name in RAW_TABLES
    ]
    if with_sinks:
        required_tables += [
            (staging.sink(c), c.sink_table_name)
            for c in configs
            if c.sink_table_name in HISTORY_TABLES
        ]
    copy_tasks = {
        table.path: (table, input_path(data_dir, name))
        for table, name in required_tables
    }
    run_in_parallel(spark, lambda task: Table.adopt(*task), copy_tasks.values())
    return staging


def read_loaded_history(staging: Staging, config: LoadConfig) -> DataFrame:
    """Read a sink after a run, including every selected column even if the run loaded no rows."""
    sink_df = staging.sink(config).find_rows()
    flavour = staging.flavour
    selected_columns = flavour.selection(
        config, staging.source(config).current().schema.names
    )
    if sink_df is not None and set(selected_columns) <= set(sink_df.columns):
        return sink_df
    empty_df = build_initial_versions(
        staging.source(config).read().select(*selected_columns).limit(0),
        flavour.spec(config),
        RUN_TIME,
    )
    return (
        empty_df
        if sink_df is None
        else stack(sink_df, empty_df).select(
            *merge_column_order(sink_df.columns, empty_df.columns)
        )
    )


def format_history_dates(
    history_df: DataFrame, columns: Sequence[str] = (DELETE_COLUMN, EFFECTIVE_TO)
) -> DataFrame:
    """Format timestamp columns that may contain year 9999 as strings, for pandas compatibility."""
    return history_df.withColumns(
        {
            name: format_timestamp(F.col(name))
            for name in columns
            if name in history_df.columns
        }
    )
