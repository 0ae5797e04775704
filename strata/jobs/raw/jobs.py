"""Ingestion of reseller customer files, from the landing zone to a history table."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.columns import (
    INGEST_COLUMNS,
    LOADED_AT,
    VALIDITY_COLUMNS,
    parse_column_list,
)
from strata.functions.parsing import parse_amount, parse_id, parse_timestamp
from strata.functions.times import timestamp_literal
from strata.jobs.firm import (
    BACKLOG_START,
    RAW_LAKEHOUSE,
    RUN_TIME,
    SCHEMA,
    create_empty_staging,
    read_loaded_history,
    read_input,
    format_history_dates,
    create_job_lake,
)
from strata.operators.keyed import stack
from strata.operators.records import REASON, FieldRule
from strata.plans.ingest import (
    FILE_ID,
    LandingZone,
    append_new_files,
    write_landing_files,
    make_manifest_describer,
    ingest_and_stage,
    load_csv_folder,
    validate_new_records,
)
from strata.plans.staging import raise_on_failure
from strata.quality.files import audit_files
from strata.sources.config import LoadConfig
from strata.sources.lake import Lake
from strata.sources.tables import Table

PARTNER_COLUMNS = (
    "Customer_Id",
    "Full_Name",
    "Email",
    "Phone",
    "City",
    "Segment",
    "Balance",
    "Notes",
    "Modified_At",
    "Deleted_At",
    "Loyalty_Tier_Code",
)

IDENTITY_RULES = (
    FieldRule("Customer_Id", "customer_id", parse_id, required=True),
    FieldRule("Modified_At", "modified_at", parse_timestamp, required=True),
)
PARTNER_RULES = (
    *IDENTITY_RULES,
    FieldRule("Deleted_At", "deleted_at", parse_timestamp),
    FieldRule("Balance", "balance", parse_amount),
)
PARTNER_LOAD = LoadConfig(
    source_table_name="typed_partner_customer",
    sink_table_name="stg_partner_customer",
    primary_key="customer_id",
    incremental_column="modified_at",
    selected_columns="customer_id, Email, City, Segment, modified_at",
)


def raw_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with all landing files, using string columns with sanitised names."""
    lake = create_job_lake(spark)
    manifest = read_input(spark, data_dir, "landing_files")
    landing = get_partner_landing(lake, manifest)
    write_landing_files(manifest, landing.folder)
    raw = load_csv_folder(
        spark, landing.folder, get_partner_table(lake).path, PARTNER_COLUMNS
    )
    return raw.read().select(*PARTNER_COLUMNS)


def raw_stamped_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each file to the raw table exactly once: pre-May files, the remaining files, then a no-op rerun."""
    lake = create_job_lake(spark)
    manifest = read_input(spark, data_dir, "landing_files")
    landing = get_partner_landing(lake, manifest)
    raw = get_partner_table(lake)
    for files in split_by_landing_time(manifest, BACKLOG_START):
        write_landing_files(files, landing.folder)
        append_new_files(landing, raw)
    append_new_files(landing, raw)
    return select_with_ingest_columns(raw)


def raw_typed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records and quarantine invalid ones; return both sets, with a reason for each rejection."""
    lake = create_job_lake(spark)
    manifest = read_input(spark, data_dir, "landing_files")
    landing = get_partner_landing(lake, manifest)
    raw, typed, quarantine = (
        get_partner_table(lake, layer) for layer in ("raw", "typed", "rejected")
    )
    write_landing_files(manifest, landing.folder)
    append_new_files(landing, raw)
    validate_new_records(raw, typed, quarantine, PARTNER_RULES)
    records = stack(typed.read(), quarantine.read())
    return records.select(
        F.col(FILE_ID).alias("file_id"), "customer_id", "modified_at", "balance", REASON
    )


def csv_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files into a history table: a full load of pre-May files, then a merge of the rest."""
    staging = create_empty_staging(spark)
    manifest = read_input(spark, data_dir, "landing_files")
    landing = get_partner_landing(staging.lake, manifest)
    raw = get_partner_table(staging.lake)
    quarantine = get_partner_table(staging.lake, "rejected")
    for files, run_time in zip(
        split_by_landing_time(manifest, BACKLOG_START), (BACKLOG_START, RUN_TIME)
    ):
        write_landing_files(files, landing.folder)
        raise_on_failure(
            [
                ingest_and_stage(
                    landing,
                    raw,
                    quarantine,
                    IDENTITY_RULES,
                    staging,
                    PARTNER_LOAD,
                    run_time,
                )
            ]
        )
    tracked_columns = [
        F.col(name).alias(name.lower())
        for name in parse_column_list(PARTNER_LOAD.selected_columns)
    ]
    return format_history_dates(
        read_loaded_history(staging, PARTNER_LOAD).select(
            *tracked_columns, LOADED_AT, *VALIDITY_COLUMNS
        )
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's header, records with too few or too many fields, and whether it is a duplicate."""
    return audit_files(
        read_input(spark, data_dir, "landing_files"), "file_id", "content"
    )


def get_partner_landing(lake: Lake, manifest: DataFrame) -> LandingZone:
    """Return the landing zone in ``lake`` for the files in ``manifest``."""
    return LandingZone(
        f"{lake.root}/{RAW_LAKEHOUSE}/Files/landing",
        make_manifest_describer(manifest),
        PARTNER_COLUMNS,
    )


def get_partner_table(lake: Lake, layer: str = "raw") -> Table:
    """Return the ``raw``, ``typed`` or ``rejected`` reseller customer table."""
    return lake.table(RAW_LAKEHOUSE, SCHEMA, f"{layer}_partner_customer")


def select_with_ingest_columns(raw: Table) -> DataFrame:
    """Select ``file_id``, the known partner columns and the ingest columns from the raw table."""
    return raw.read().select(
        F.col(FILE_ID).alias("file_id"), *PARTNER_COLUMNS, *INGEST_COLUMNS
    )


def split_by_landing_time(manifest: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split files by landing time: before the first cutoff, between consecutive cutoffs, and from the last onwards."""
    is_before = [
        F.lit(False),
        *[F.col("landed_at") < timestamp_literal(cutoff) for cutoff in cutoffs],
        F.lit(True),
    ]
    return [
        manifest.where(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]
