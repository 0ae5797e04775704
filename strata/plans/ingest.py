"""Ingest CSV files from a landing zone into raw, typed and history tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.columns import (
    ENTITY_NAME,
    INGEST_COLUMNS,
    LOADED_AT,
    SOURCE_NAME,
    quote_identifiers,
    without,
)
from strata.operators.records import (
    FieldRule,
    get_valid_records,
    rejected,
    add_ingest_columns,
    validate_records,
)
from strata.plans.run_log import LogEntry, utc_now
from strata.plans.staging import Staging
from strata.session import run_in_parallel, materialize
from strata.sources.config import LoadConfig
from strata.sources.csv_files import read_csv_files
from strata.sources.csv_headers import with_headers
from strata.sources.files import (
    FILE_METADATA_COLUMNS,
    FILE_NAME,
    FILE_PATH,
    list_files,
    write_files,
)
from strata.sources.tables import Table, all_parts, retry_on_conflict

# Named as a metadata column, so that a record redelivered in another file is not treated as a change.
FILE_ID = "__file_id"

# The partition of a raw table that tracks the files already ingested.
_LOADED_FILES = "_files"


@dataclass(frozen=True)
class LandingZone:
    """A folder in which CSV files arrive.

    Attributes:
        describe: adds ``FILE_ID`` and the ingest columns to a file listing; it may filter files out.
        expected_columns: columns to include in the raw table even if no file contains them yet.
    """

    folder: str
    describe: Callable[[DataFrame], DataFrame]
    expected_columns: Sequence[str] = ()


def make_sender_describer(
    source_name: str, entity_name: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``describe`` function for one sender, using the path as file ID and the current time as load time."""
    return lambda files: add_ingest_columns(
        files.withColumn(FILE_ID, F.col(FILE_PATH)), source_name, entity_name, utc_now()
    )


def make_manifest_describer(manifest: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a ``describe`` function that joins files named ``<file_id>.csv`` to a manifest.

    The manifest supplies each file's ``landed_at``, ``source_name`` and ``entity_name``.
    """
    entries = manifest.select(
        _manifest_file_name().alias(FILE_NAME),
        F.col("file_id").alias(FILE_ID),
        F.col("landed_at").alias(LOADED_AT),
        F.col("source_name").alias(SOURCE_NAME),
        F.col("entity_name").alias(ENTITY_NAME),
    )
    return lambda files: files.join(entries, FILE_NAME)


def write_landing_files(manifest: DataFrame, folder: str) -> None:
    """Write each manifest entry's ``content`` to ``folder``, under the name ``make_manifest_describer`` expects."""
    write_files(manifest, folder, _manifest_file_name(), F.col("content"))


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    table_path: str,
    expected_columns: Sequence[str] = (),
) -> Table:
    """Overwrite the table at ``table_path`` with the records of all CSV files in ``folder``, read as strings."""
    table = Table(spark, table_path)
    files = materialize(with_headers(folder, list_files(spark, folder)), "headers")
    table.write(
        read_csv_files(folder, files, expected_columns, whole_folder=True), "overwrite"
    )
    return table


def append_new_files(
    landing: LandingZone, raw: Table, listing: DataFrame | None = None
) -> None:
    """Append the files not yet ingested into ``raw``, adding ``FILE_ID`` and the ingest columns.

    The records and their file log are committed atomically, so an interrupted run leaves no file
    partially loaded and a rerun loads none twice. ``listing`` restricts the files considered.
    """
    listing = list_files(raw.spark, landing.folder) if listing is None else listing

    def try_append() -> None:
        base = raw.latest()
        # Add file metadata after resolving ``base``, so that a wall-clock load time is later than any it contains.
        new_files = landing.describe(listing).select(
            *FILE_METADATA_COLUMNS, FILE_ID, *INGEST_COLUMNS
        )
        if _LOADED_FILES in all_parts(base):
            new_files = new_files.join(
                raw.read_state(base, _LOADED_FILES).select(FILE_ID),
                FILE_ID,
                "left_anti",
            )
        staged_file_log = raw.stage(
            with_headers(landing.folder, new_files), _LOADED_FILES
        )
        new_files = raw.read_staged(staged_file_log)
        if base and new_files.isEmpty():
            raw.discard(staged_file_log)
            return
        known_columns = (
            without(base.schema.names, [FILE_ID, *INGEST_COLUMNS])
            if base
            else landing.expected_columns
        )
        records = read_csv_files(landing.folder, new_files, known_columns)
        records = records.selectExpr(
            FILE_ID, *quote_identifiers(without(records.columns, [FILE_ID]))
        )
        raw.publish(
            base, raw.stage(records), state=staged_file_log, keep=all_parts(base)
        )

    retry_on_conflict(try_append)


def validate_new_records(
    raw: Table, typed: Table, quarantine: Table, rules: Sequence[FieldRule]
) -> None:
    """Validate records appended to ``raw`` since the last call, and route each to ``typed`` or ``quarantine``."""
    version = raw.current()
    checkpoint_key = f"read:{version.table_id}"

    def append_pending(
        target: Table, select_records: Callable[[DataFrame], DataFrame]
    ) -> None:
        base = target.latest()
        last_read = base.properties.get(checkpoint_key) if base else None
        if last_read is None or last_read < version.number:
            records = select_records(
                validate_records(
                    raw.read_added(
                        raw.version(last_read) if last_read else None, version
                    ),
                    rules,
                )
            )
            target.publish(
                base,
                target.stage(records),
                keep=all_parts(base),
                properties={checkpoint_key: version.number},
            )

    targets = [(typed, get_valid_records), (quarantine, rejected)]
    run_in_parallel(
        raw.spark,
        lambda target: retry_on_conflict(lambda: append_pending(*target)),
        targets,
    )


def ingest_and_stage(
    landing: LandingZone,
    raw: Table,
    quarantine: Table,
    rules: Sequence[FieldRule],
    staging: Staging,
    config: LoadConfig,
    run_time: datetime,
) -> LogEntry:
    """Ingest new files into ``raw``, append the typed records to the configured source, and load its history.

    Every step checkpoints its progress, so calling this again resumes an interrupted run.
    """
    append_new_files(landing, raw)
    validate_new_records(raw, staging.source(config), quarantine, rules)
    return staging.run([config], run_time)[0]


def _manifest_file_name() -> Column:
    return F.concat(F.col("file_id").cast("string"), F.lit(".csv"))
