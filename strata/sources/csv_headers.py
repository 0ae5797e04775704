"""Extract the CSV header of each file in a listing.

``HEADER`` is a struct with three fields:

* ``names``: the file's column names, with spaces replaced by underscores.
* ``folded``: the same names in lowercase.
* ``is_unskipped``: whether an empty CRLF line precedes the header. Spark treats that line as the header and
  returns the real header as the file's first record.
"""

import csv
import io
import itertools
from urllib.parse import quote as percent_encode

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import parse_first_csv_record
from strata.sources.files import (
    ARROW_SCHEME_REWRITE,
    FILE_PATH,
    FileScan,
    is_arrow_accessible,
    file_metadata_columns,
)

HEADER = "_header"


def with_headers(folder: str, files_df: DataFrame) -> DataFrame:
    """Add a ``HEADER`` column to ``files_df``, a listing of files in ``folder``.

    Arrow reads only the first record of each file. If Arrow cannot access the folder, Spark scans the
    files in full to find their first lines; this fallback does not support line breaks within a header.
    """
    spark = files_df.sparkSession
    if not is_arrow_accessible(spark, folder):
        return files_df.join(_scan_headers(folder, files_df), FILE_PATH, "left")
    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, FILE_PATH
    )
    return repartitioned_df.withColumn(
        HEADER, _peek_header(F.regexp_replace(FILE_PATH, *ARROW_SCHEME_REWRITE))
    )


def _peek_header(uri: Column) -> Column:
    @F.pandas_udf("names array<string>, folded array<string>, is_unskipped boolean")
    def read_headers(uris: pd.Series) -> pd.DataFrame:
        file_system, headers = None, []
        for file_uri in uris:
            uri_file_system, path = FileSystem.from_uri(
                percent_encode(file_uri, safe="%/:@")
            )
            file_system = file_system or uri_file_system
            with file_system.open_input_stream(path) as stream:
                lines = io.TextIOWrapper(
                    stream, encoding="utf-8-sig", errors="replace", newline=""
                )
                has_leading_crlf, line = False, lines.readline()
                while line in ("\n", "\r\n"):
                    has_leading_crlf, line = (
                        has_leading_crlf or line == "\r\n",
                        lines.readline(),
                    )
                fields = next(csv.reader(itertools.chain([line], lines)), [])
            names = [field.replace(" ", "_") for field in fields]
            headers.append((names, [name.lower() for name in names], has_leading_crlf))
        return pd.DataFrame(headers, columns=["names", "folded", "is_unskipped"])

    return read_headers(uri)


def _scan_headers(folder: str, files_df: DataFrame) -> DataFrame:
    line = F.col("value")
    fields = F.col("_fields")
    scan = FileScan.of(folder, files_df)
    lines_df = (
        scan.session.read.text(scan.paths, lineSep="\n", recursiveFileLookup=True)
        .select(*file_metadata_columns(), line, "_metadata.file_block_start")
        .where(scan.is_wanted & (line != ""))
        .withColumn(
            "_place", F.struct("file_block_start", F.monotonically_increasing_id())
        )
    )
    first_lines_df = lines_df.groupBy(FILE_PATH).agg(
        parse_first_csv_record(
            F.min_by(line, F.when(line != "\r", F.col("_place")))
        ).alias("_fields"),
        F.min_by(line == "\r", "_place").alias("_is_unskipped"),
    )
    names = F.transform(fields, lambda field: F.translate(field, " ", "_"))
    header = F.struct(
        names.alias("names"),
        F.transform(names, F.lower).alias("folded"),
        F.col("_is_unskipped").alias("is_unskipped"),
    )
    return first_lines_df.select(FILE_PATH, header.alias(HEADER))
