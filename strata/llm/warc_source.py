"""Spark data source ``warc`` for web archives on any file system supported by PyArrow.

Each record becomes a row. Predicates on WARC header columns are pushed down and evaluated before the block is read,
so payloads of filtered-out records are never decoded. Options:

* reading: ``payloads`` (``false`` reads headers only) and ``partitionBytes`` (size limit for packing files into a task);
* writing: ``compression`` (``gzip`` or ``none``) and ``fileBytes`` (size at which a task rolls over to a new file).

Files are not splittable, because a payload can contain bytes that look like the start of a record.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from strata.llm import warc_records
from strata.llm.tasks import add_package_to_worker_path

# Maps each column to the WARC header whose raw value it holds.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {"content_length": pa.int64(), "headers": _HEADER_MAP_TYPE, "file": pa.string()}
    | {
        "http_status": pa.int32(),
        "http_headers": _HEADER_MAP_TYPE,
        "payload": pa.binary(),
    }
)
_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
}
_HTTP_CONTENT_TYPE = "application/http"
_BATCH_BYTES = 4 << 20
_FILE_BYTES = 128 << 20


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    add_package_to_worker_path(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_archives(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read the records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Missing headers are null. ``payload`` holds the body for HTTP responses and the whole block otherwise. A directory
    with no archives returns no records, and a truncated file fails the read.

    Only ``where`` is pushed down; downstream filters are not. Spark 4.1 caches a single set of pushed filters per
    ``load`` of a Python data source, so filtering the same DataFrame in two different ways would lose rows.
    """
    register(spark)
    options = {
        "payloads": payloads,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records_df = (
        spark.read.format(WarcSource.name()).options(**options).load(path).where(where)
    )
    # Pushdown barrier: the optimiser does not push filters past one that it considers nondeterministic.
    return records_df.where(F.spark_partition_id() >= 0)


def write_archives(
    records_df: DataFrame, output_dir: str, **options: str | int
) -> None:
    """Append rows to a directory as new WARC files, using any ``read_archives`` columns present and ignoring others.

    If missing or null, the type defaults to ``resource``, the id to a random UUID, the date to now and the payload to
    empty. Files become visible only after all tasks succeed, and only from the task attempts that Spark accepted.
    """
    register(records_df.sparkSession)
    supported_columns = [name for name in _SCHEMA.names if name in records_df.columns]
    records_df.select(*supported_columns).write.format(WarcSource.name()).options(
        **options
    ).mode("append").save(output_dir)


class WarcSource(datasource.DataSource):
    """The entry point that Spark instantiates for ``format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead."
            )
        return WarcWriter(self.options)


@dataclass
class _FilePartition(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Packs whole files into partitions and reads the records that match the pushed filters."""

    def __init__(self, options: dict, columns: list[str]):
        self._location = _to_absolute_location(options["path"])
        self._columns = columns
        self._partition_bytes = int(options.get("partitionBytes", _FILE_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._reads_blocks = options.get("payloads", "true").lower() == "true"
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[_FilePartition]:
        files = sorted(
            _list_archives(self._location), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        partitions = [_FilePartition([])]
        current_bytes = 0
        for file in files:
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(_FilePartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.paths)):
            rows.append(row)
            estimated_bytes += len(row.get("payload", b"")) + 100 * len(row["headers"])
            if estimated_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA).select(self._columns)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA).select(self._columns)

    def _read_file(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            _resolve_filesystem(self._location)[0].open_input_file(path), 1 << 16
        ) as file:
            for headers, read_block in warc_records.scan_records(file):
                row = {
                    column: headers.get(name.lower())
                    for column, name in HEADER_COLUMNS.items()
                }
                row |= {
                    "content_length": int(headers["content-length"]),
                    "headers": headers,
                    "file": path,
                }
                if all(_evaluate_filter(condition, row) for condition in self._filters):
                    yield (
                        row | _decode_block(row["content_type"], read_block)
                        if self._reads_blocks
                        else row
                    )


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt and renames those of the accepted attempts on commit."""

    def __init__(self, options: dict):
        self._location = _to_absolute_location(options["path"])
        self._file_bytes = int(options.get("fileBytes", _FILE_BYTES))
        if options.get("compression", "gzip") not in ("gzip", "none"):
            raise ValueError("The compression must be gzip or none.")
        self._compresses = options.get("compression", "gzip") == "gzip"
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FilePartition:
        file_system, output_dir = _resolve_filesystem(self._location)
        file_system.create_dir(output_dir)
        chunks = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        commit_message = _FilePartition([])
        for first_record in records:
            commit_message.paths.append(
                f"{output_dir}/.part-{uuid.uuid4().hex}.warc{'.gz' if self._compresses else ''}"
            )
            with file_system.open_output_stream(
                commit_message.paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return commit_message

    def commit(self, messages: list[_FilePartition]) -> None:
        file_system, output_dir = _resolve_filesystem(self._location)
        file_system.create_dir(output_dir)
        for path in (path for message in messages for path in message.paths):
            file_system.move(
                path, f"{output_dir}/{path.removeprefix(f'{output_dir}/.')}"
            )

    def abort(self, messages: list[_FilePartition | None]) -> None:
        file_system, _ = _resolve_filesystem(self._location)
        for path in (path for message in messages if message for path in message.paths):
            file_system.delete_file(path)

    def _record(self, row: dict) -> bytes:
        headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": self._now,
        }
        block = row.get("payload") or b""
        if row.get("http_status") is not None:
            headers["Content-Type"] = f"{_HTTP_CONTENT_TYPE}; msgtype=response"
            block = warc_records.build_http_response(
                row["http_status"], dict(row.get("http_headers") or ()), block
            )
        headers |= {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        reserved_names = {
            "content-length",
            "warc-block-digest",
            *map(str.lower, headers),
        }
        extra_headers = (
            (name, value)
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        )
        record = warc_records.serialise_record(headers | dict(extra_headers), block)
        return warc_records.compress(record) if self._compresses else record


def _to_absolute_location(location: str) -> str:
    return location if urlparse(location).scheme else os.path.abspath(location)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path. Local paths are not URL-decoded, because Hadoop does not percent-encode them."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.rstrip("/"))


def _list_archives(location: str) -> list[fs.FileInfo]:
    file_system, path = _resolve_filesystem(location)
    if (entry := file_system.get_file_info(path)).is_file:
        return [entry]
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    archives = (
        entry
        for entry in entries
        if entry.is_file and entry.base_name.endswith((".warc", ".warc.gz"))
    )
    return [
        entry for entry in archives if not _is_hidden(entry.path.removeprefix(path))
    ]


def _is_hidden(relative_path: str) -> bool:
    """Detect hidden paths as Spark's built-in readers do, so copies in another writer's ``_temporary`` are skipped."""
    return any(name.startswith((".", "_")) for name in relative_path.split("/"))


def _decode_block(content_type: str | None, read_block: Callable[[], bytes]) -> dict:
    block = read_block()
    if (content_type or "").lower().startswith(_HTTP_CONTENT_TYPE) and block.startswith(
        b"HTTP/"
    ):
        return dict(
            zip(
                ("http_status", "http_headers", "payload"),
                warc_records.parse_http_response(block),
            )
        )
    return {"payload": block}


def _can_push_down(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _can_push_down(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _PUSHDOWN_COLUMNS
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a pushed filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        return (
            None
            if (child_result := _evaluate_filter(condition.child, row)) is None
            else not child_result
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
