"""Jobs that access stored tables by name and compute the hashes that other systems expect."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.columns import IS_ACTIVE, EFFECTIVE_TO, LOADED_AT
from strata.functions import hashing
from strata.functions.times import OPEN_END, timestamp_literal
from strata.jobs.firm import (
    BACKLOG_START,
    CUSTOMER_LOAD,
    PAYMENT_LOAD,
    PRODUCT_LOAD,
    RAW_LAKEHOUSE,
    RUN_TIME,
    SCHEMA,
    STOCK_SPEC,
    STOCK_LOAD,
    read_input,
    create_job_lake,
    create_staging_from_inputs,
)
from strata.operators.keyed import stack
from strata.plans.staging import raise_on_failure
from strata.session import run_in_parallel
from strata.sources.lake import preview
from strata.sources.tables import WRITE_MODES, TableExistsError


def raw_sql_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw products as a SQL view and return the ten most recently loaded rows."""
    return preview(
        read_input(spark, data_dir, "raw_product"), "raw_product", newest_by=LOADED_AT
    )


def table_read_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw customers to a lake and read back three columns given as a comma-separated list."""
    lake = create_job_lake(spark)
    table_id = (RAW_LAKEHOUSE, SCHEMA, "raw_customer")
    if not lake.exists(*table_id):
        lake.write(read_input(spark, data_dir, "raw_customer"), *table_id, mode="error")
    return lake.read(*table_id, columns=" segment,customer_id , balance")


def table_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments loaded since May in each write mode, to a new table and to one holding earlier payments."""
    lake = create_job_lake(spark)
    payments = read_input(spark, data_dir, "raw_payment")
    is_before_backlog = F.col(LOADED_AT) < timestamp_literal(BACKLOG_START)

    def write_and_read_back(case: tuple[str, bool]) -> DataFrame:
        mode, existed = case
        table_id = (
            RAW_LAKEHOUSE,
            SCHEMA,
            f"payment_{mode}_{'existing' if existed else 'new'}",
        )
        if existed:
            lake.write(payments.where(is_before_backlog), *table_id, mode="error")
        write_rejected = False
        try:
            lake.write(payments.where(~is_before_backlog), *table_id, mode=mode)
        except TableExistsError:
            write_rejected = True
        return lake.read(*table_id).agg(
            F.lit(mode).alias("write_mode"),
            F.lit(existed).alias("existed"),
            F.lit(write_rejected).alias("refused"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_total"),
        )

    return stack(
        *run_in_parallel(
            spark, write_and_read_back, itertools.product(WRITE_MODES, (False, True))
        )
    )


def sink_sql_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise three sinks before and after their loads, querying them by catalog name in SQL."""
    configs = [CUSTOMER_LOAD, PRODUCT_LOAD, PAYMENT_LOAD]
    staging = create_staging_from_inputs(spark, data_dir, configs, by_name=True)
    staging.sink(PAYMENT_LOAD).refresh_name()
    before = [
        _describe_by_name(spark, "before", config.sink_table_name) for config in configs
    ]
    raise_on_failure(staging.run(configs, RUN_TIME))
    return stack(
        *before,
        *[
            _describe_by_name(spark, "after", config.sink_table_name)
            for config in configs
        ],
    )


def row_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stock table's tracked columns with their change-detection checksum."""
    stock = read_input(spark, data_dir, "raw_stock")
    tracked_columns = STOCK_SPEC.tracked(stock.columns)
    return stock.select(
        *tracked_columns, hashing.row_checksum(tracked_columns).alias("row_check_sum")
    )


def composite_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each composite stock key as a single column, in both the existing and collision-free formats."""
    primary_key = STOCK_LOAD.primary_key
    keys = read_input(spark, data_dir, "raw_stock").select(*STOCK_SPEC.keys).distinct()
    return keys.withColumns(
        {
            "primary_key": hashing.concat_key_hash(primary_key),
            "safe_key": hashing.safe_key(primary_key),
        }
    )


def _describe_by_name(spark: SparkSession, stage: str, table: str) -> DataFrame:
    name = f"{SCHEMA}.{table}"
    labels = f"'{stage}' AS stage, '{table}' AS sink_table"
    if not spark.catalog.tableExists(name):
        return spark.sql(f"SELECT {labels}, false AS found")
    statement = f"""
        SELECT {labels}, true AS found, :columns AS column_names, count(*) AS row_count,
            count_if({IS_ACTIVE} = 1) AS active_rows, max({LOADED_AT}) AS last_loaded_at,
            max({EFFECTIVE_TO}) FILTER (WHERE {EFFECTIVE_TO} < TIMESTAMP_NTZ '{OPEN_END}') AS last_closed_at
        FROM {name}
    """
    return spark.sql(
        statement,
        {"columns": ",".join(sorted(spark.sql(f"SELECT * FROM {name}").columns))},
    )
