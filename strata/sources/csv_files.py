"""Read folders of CSV files with differing headers.

Spark's CSV reader applies one header to all files and matches fields by position. This module also reads
by position, then joins a per-file lookup table that maps positions to columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.columns import quote_identifier, quote_identifiers, without
from strata.sources.csv_headers import HEADER
from strata.sources.files import (
    FILE_METADATA_COLUMNS,
    FILE_PATH,
    FileScan,
    file_metadata_columns,
)

# Limits on files and on files * columns for broadcasting the lookup table; above either, the records are shuffled.
MAX_BROADCAST_FILES = 500_000
MAX_BROADCAST_POSITIONS = 10_000_000
# More distinct column names than this suggests that some files have no header row.
MAX_COLUMNS = 10_000

# Quoted fields may contain line breaks and doubled quotes; records with too few or too many fields are kept.
# Split on LF and strip any trailing CR later: Spark's auto-detection corrupts files with mixed line endings.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "lineSep": "\n",
}
# Spark assigns at most 32 files to a task, so input files below this size would also produce small output files.
_SMALL_FILE_BYTES = 2**20


def read_csv_files(
    folder: str,
    files_df: DataFrame,
    expected_columns: Sequence[str] = (),
    whole_folder: bool = False,
) -> DataFrame:
    """Read the files in ``folder`` that ``files_df`` lists, as string columns matched by header name.

    ``files_df`` comes from ``with_headers`` and is used several times, so it should be materialized. Any extra
    columns in it are added to each file's records. Set ``whole_folder`` if it lists every file in the folder.

    Spaces in column names become underscores. ``expected_columns`` come first and are included even if no file
    has them. Empty and missing fields are null, and extra fields are dropped.
    """
    extra_columns = without(files_df.columns, [*FILE_METADATA_COLUMNS, HEADER])
    columns, num_fields, has_unskipped_headers = _resolve_columns(
        files_df, expected_columns
    )
    if conflicting_columns := {name.lower() for name in columns} & {
        name.lower() for name in extra_columns
    }:
        raise ValueError(
            f"Files in {folder} have columns that the load adds itself: {sorted(conflicting_columns)}."
        )

    scan = FileScan.of(folder, files_df, whole_folder)
    records_df = _read_by_position(scan, num_fields).withColumn(
        "_is_mended", F.lit(False)
    )
    if has_unskipped_headers:
        with_header_rows_df = _read_by_position(
            FileScan.of(folder, files_df.where(f"{HEADER}.is_unskipped")), num_fields
        )
        records_df = records_df.union(
            _drop_header_records(with_header_rows_df).withColumn(
                "_is_mended", F.lit(True)
            )
        )
    lookup_df = files_df.withColumn(
        "_wanted", F.lit([name.lower() for name in columns])
    ).selectExpr(
        FILE_PATH,
        *quote_identifiers(extra_columns),
        f"transform(_wanted, name -> int(array_position({HEADER}.folded, name)) - 1) AS _positions",
        f"{HEADER}.is_unskipped AS _is_mended",
    )
    if (
        scan.count <= MAX_BROADCAST_FILES
        and scan.count * len(columns) <= MAX_BROADCAST_POSITIONS
    ):
        lookup_df = F.broadcast(lookup_df)

    column_exprs = [
        f"nullif(get(_fields, _positions[{i}]), '') AS {quote_identifier(name)}"
        for i, name in enumerate(columns)
    ]
    aligned_df = records_df.join(lookup_df, [FILE_PATH, "_is_mended"]).selectExpr(
        *column_exprs, *quote_identifiers(extra_columns)
    )
    return (
        aligned_df.hint("rebalance")
        if scan.average_size < _SMALL_FILE_BYTES
        else aligned_df
    )


def _read_by_position(scan: FileScan, num_fields: int) -> DataFrame:
    """Read each record after the header as file metadata plus a ``_fields`` array of its first ``num_fields`` values."""
    fields = [f"_c{position}" for position in range(num_fields)]
    trimmed_fields_sql = ", ".join(f"rtrim('\\r', {field})" for field in fields)
    return (
        scan.session.read.schema(", ".join(f"{field} string" for field in fields))
        .csv(scan.paths, recursiveFileLookup=True, **_CSV_OPTIONS)
        .where("NOT _c0 <=> '\\r'")
        .select(
            *file_metadata_columns(), F.expr(f"array({trimmed_fields_sql}) AS _fields")
        )
        .where(scan.is_wanted)
    )


def _drop_header_records(records: DataFrame) -> DataFrame:
    """Drop the first record of each file.

    Each file is read by a single task, so ``monotonically_increasing_id`` follows the order within the file.
    """
    indexed_df = records.withColumn("_place", F.monotonically_increasing_id())
    row_number = F.row_number().over(Window.partitionBy(FILE_PATH).orderBy("_place"))
    return (
        indexed_df.withColumn("_place", row_number).where("_place > 1").drop("_place")
    )


def _resolve_columns(
    files_df: DataFrame, expected_columns: Sequence[str]
) -> tuple[list[str], int, bool]:
    """Return the expected plus discovered column names, the max header width, and whether any header is unskipped."""
    discovered_columns = (
        files_df.select(
            HEADER, F.posexplode(f"{HEADER}.names").alias("position", "name")
        )
        .groupBy(F.expr(f"{HEADER}.folded[position]"))
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.min("name").alias("name"),
            F.max(f"{HEADER}.is_unskipped").alias("is_unskipped"),
        )
        .orderBy("first", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(discovered_columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_COLUMNS} different column names; do they all have a header?"
        )
    excluded_names = {"", *(name.lower() for name in expected_columns)}
    columns = [
        *expected_columns,
        *[
            column.name
            for column in discovered_columns
            if column.name.lower() not in excluded_names
        ],
    ]
    num_fields = max((column.last + 1 for column in discovered_columns), default=1)
    return (
        columns,
        num_fields,
        any(column.is_unskipped for column in discovered_columns),
    )
