"""File-level I/O: list files as DataFrame rows and write one file per row."""

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import temporary_setting, create_tuned_session
from strata.sources.folders import Folder

FILE_PATH = "_file_path"
FILE_NAME = "_file_name"
FILE_SIZE = "_file_size"
FILE_MODIFICATION_TIME = "_file_time"
FILE_METADATA_COLUMNS = (FILE_PATH, FILE_NAME, FILE_SIZE, FILE_MODIFICATION_TIME)

# Regex and replacement that map Hadoop's s3a and s3n schemes to s3, the only one Arrow supports.
ARROW_SCHEME_REWRITE = ("^s3[an]:", "s3:")
MAX_NAMED_FILES = 200_000
# Soft limit on the size of a batch sent to a Python worker: the file that reaches it is still included.
WRITE_BATCH_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class FileScan:
    """A plan for reading the ``count`` files in a listing while scanning as few other files as possible.

    Up to ``MAX_NAMED_FILES`` paths are passed to Spark explicitly, so no other file is listed or opened. Above that
    limit, the folder is listed again and ``is_wanted`` filters out files older than the oldest requested file.
    """

    session: SparkSession
    paths: list[str]
    is_wanted: Column
    count: int
    average_size: float

    @classmethod
    def of(
        cls, folder: str, files_df: DataFrame, whole_folder: bool = False
    ) -> "FileScan":
        """Plan a scan of the files in ``files_df``. Set ``whole_folder`` if it lists every file in ``folder``."""
        spark = files_df.sparkSession
        stats = files_df.selectExpr(
            "count(*)",
            f"avg({FILE_SIZE})",
            f"unix_micros(min({FILE_MODIFICATION_TIME}))",
        ).first()
        count, average_size, min_mtime = (value or 0 for value in stats)
        if whole_folder or count > MAX_NAMED_FILES:
            return cls(
                spark,
                [folder],
                F.expr(f"{FILE_MODIFICATION_TIME} >= timestamp_micros({min_mtime})"),
                count,
                average_size,
            )
        paths = [
            _WILDCARD.sub(r"\\\g<0>", unquote(path))
            for (path,) in files_df.select(FILE_PATH).collect()
        ]
        return cls(
            create_listing_session(spark), paths, F.lit(True), count, average_size
        )


def create_listing_session(spark: SparkSession) -> SparkSession:
    """Create a session that caps listing parallelism, to avoid launching a task per file just to get its size."""
    return create_tuned_session(
        spark, {_LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    )


def file_metadata_columns() -> list[Column]:
    """Return the ``FILE_METADATA_COLUMNS`` expressions, which describe each row's source file."""
    metadata_fields = ("file_path", "file_name", "file_size", "file_modification_time")
    return [
        F.col("_metadata")[field].alias(name)
        for field, name in zip(metadata_fields, FILE_METADATA_COLUMNS)
    ]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-empty files in ``folder`` as ``FILE_METADATA_COLUMNS``, without opening them."""
    return spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    ).select(*file_metadata_columns())


def is_arrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow supports the folder's file system and can access it without the Hadoop configuration."""
    try:
        file_system, location = FileSystem.from_uri(
            re.sub(*ARROW_SCHEME_REWRITE, Folder(spark, folder).uri)
        )
        return file_system.get_file_info(location).type != FileType.NotFound
    except (ArrowException, OSError):
        return False


def write_files(
    payloads: DataFrame, folder: str, name: Column, content: Column
) -> None:
    """Write one file per row to an Arrow-accessible folder. Each write is atomic; task retries overwrite the file.

    Workers hold one small batch at a time and write each payload directly from its Arrow buffer without decoding it.
    """
    target = Folder(payloads.sparkSession, folder)
    target.create()
    uri = re.sub(*ARROW_SCHEME_REWRITE, target.uri)

    @F.arrow_udf("boolean")
    def write_batch(file_names: pa.Array, contents: pa.Array) -> pa.Array:
        file_system, base_path = FileSystem.from_uri(uri)
        for file_name, payload in zip(file_names.to_pylist(), contents):
            temp_path = f"{base_path}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(payload.as_buffer())
            file_system.move(temp_path, f"{base_path}/{file_name}")
        return file_names.is_valid()

    with temporary_setting(
        payloads.sparkSession, _BATCH_BYTES_CONF, str(WRITE_BATCH_BYTES)
    ):
        payloads.select(write_batch(name, content)).write.format("noop").mode(
            "append"
        ).save()
