"""Versioned Parquet tables with atomic commits and snapshot isolation.

Overwriting a plain Parquet folder loses data if the new rows are derived from the old ones, or if
the job fails partway. Instead, every change is written to a new folder, and a numbered commit
record lists the folders that make up the table::

    <table>/data/<id>/__part=active/*.parquet
    <table>/data/<id>/__part=closed/*.parquet
    <table>/versions/7/record.json

Folders are grouped into named *parts*, so that a job can replace one part and keep the others
without reading them. Parts whose name starts with ``_`` hold internal job state: they are committed
together with the data but hidden from readers. A change to a few keys can be stored as a
merge-on-read ``Patch`` (see ``patches``).

External tables, written by other tools at a table path, are read-only.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from strata.columns import without
from strata.operators.keyed import null_safe_join, stack
from strata.session import create_local_df
from strata.sources.folders import Folder

WRITE_MODES = ("overwrite", "append", "error", "ignore")
DEFAULT_PART = "rows"
# Partition column for multi-part writes; it is never included in the table schema.
PART_COLUMN = "__part"

# Note key that marks a compaction: the version has the same rows as the previous one, in different files.
COMPACTION_NOTE = "rearranged"

_MAX_ATTEMPTS = 10
# Maps the marker file or folder of an external table to the Spark format that reads it.
_EXTERNAL_FORMAT_MARKERS = {"_delta_log": "delta", "_SUCCESS": "parquet"}
# The Parquet reader can widen a type to any later type in the same chain.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))
_MAX_DECIMAL_PRECISION = 38

Result = TypeVar("Result")


class TableError(RuntimeError):
    """Raised when a table cannot be read or written."""


class TableExistsError(TableError):
    """Raised when writing to an existing table in ``error`` mode."""


class WriteConflictError(TableError):
    """Raised when a concurrent writer has committed since the base version was read."""


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    folder: str
    schema: StructType
    parts: dict[str, str]


@dataclass(frozen=True)
class Patch:
    """A merge-on-read patch that hides rows in the ``masked`` folders whose ``keys`` are listed in ``key_folder``.

    ``key_count`` is an upper bound on the list's size; ``keys_written`` sums it over this and all previous patches.
    """

    keys: list[str]
    key_folder: str
    masked: list[str]
    key_count: int = 0
    keys_written: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table.

    Later versions inherit ``properties`` until the table is overwritten; ``note`` applies to this version only.
    ``layouts`` holds the column types of folders written with fewer or narrower columns than the current schema.
    """

    table_id: str
    number: int
    schema: StructType
    parts: dict[str, list[str]]
    properties: dict
    note: dict
    patch: Patch | None = None
    layouts: dict[str, dict[str, str]] = field(default_factory=dict)

    @property
    def row_parts(self) -> list[str]:
        """The parts that are visible to readers."""
        return [part for part in self.parts if not part.startswith("_")]

    @property
    def state_parts(self) -> list[str]:
        """The parts that hold internal job state."""
        return [part for part in self.parts if part.startswith("_")]

    def folders(self, parts: Iterable[str]) -> list[str]:
        """Return the folders of the given parts."""
        return [folder for part in parts for folder in self.parts.get(part, [])]

    def is_masked(self, folder: str) -> bool:
        """Return whether this version has a patch that applies to the folder."""
        return self.patch is not None and folder in self.patch.masked


class Table:
    """A handle to the table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def exists(self) -> bool:
        """Return whether the table has a committed version; files from interrupted writes are ignored."""
        return self._has_version(1)

    def latest(self) -> TableVersion | None:
        """Return the latest version, or None. Uses exponential search to avoid listing a long version history."""
        last_found, step = 0, 1
        while self._has_version(last_found + step):
            last_found, step = last_found + step, step * 2
        while step := step // 2:
            if self._has_version(last_found + step):
                last_found += step
        return self.version(last_found) if last_found else None

    def current(self) -> TableVersion:
        """Return the latest version, or raise ``TableError`` if the table does not exist."""
        version = self.latest()
        if version is None:
            raise TableError(f"There is no table at {self.path}.")
        return version

    def version(self, number: int) -> TableVersion:
        """Load a version by number. Version numbers start at 1."""
        record = self.folder.read_record(f"versions/{number}")
        patch = record.get("patch") and Patch(**record["patch"])
        return TableVersion(
            **record | {"schema": StructType.fromJson(record["schema"]), "patch": patch}
        )

    def read(
        self, version: TableVersion | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given parts. Later writes do not affect the result."""
        version = version or self.current()
        return self._read(
            version,
            version.folders(version.row_parts if parts is None else parts),
            version.schema,
        )

    def read_labelled(self, version: TableVersion, parts: Iterable[str]) -> DataFrame:
        """Read parts that share the table schema, adding each row's part name as ``PART_COLUMN``."""
        part_dfs = {
            part: self.read(version, [part]) for part in parts if part in version.parts
        }
        part_dfs = part_dfs or {DEFAULT_PART: self.read(version, [])}
        return stack(
            *[df.withColumn(PART_COLUMN, F.lit(part)) for part, df in part_dfs.items()]
        )

    def read_state(self, version: TableVersion, part: str) -> DataFrame:
        """Read a state part, whose schema may differ from the table's."""
        folders = version.parts[part]
        return self._read(
            version, folders, self.spark.read.parquet(self.locate(folders[-1])).schema
        )

    def patched_keys(self, version: TableVersion) -> DataFrame:
        """Read the keys listed in the version's patch."""
        return self._scan(
            [version.patch.key_folder],
            StructType([version.schema[key] for key in version.patch.keys]),
        )

    def stored_rows(self, version: TableVersion, parts: Iterable[str]) -> int:
        """Count the physical rows in the given parts, including masked rows, without reading any columns."""
        return self._scan(version.folders(parts), version.schema).count()

    def read_all_files(self) -> DataFrame:
        """Read every data file the table owns, including unreferenced ones, to verify that erased rows are gone."""
        if not self.folder.has("data"):
            return self.read(parts=[])
        return self.spark.read.schema(self.current().schema).parquet(
            f"{self.path}/data", recursiveFileLookup=True
        )

    def find_rows(self) -> DataFrame | None:
        """Read this table, falling back to an external table at its path. Return None if neither exists."""
        if version := self.latest():
            return self.read(version)
        external_format = self.foreign_format()
        return (
            self.spark.read.load(self.path, format=external_format)
            if external_format
            else None
        )

    def foreign_format(self) -> str | None:
        """Detect the format of the external table at this path, if there is one."""
        return next(
            (
                name
                for marker, name in _EXTERNAL_FORMAT_MARKERS.items()
                if self.folder.has(marker)
            ),
            None,
        )

    def read_added(
        self, since: TableVersion | None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read the rows written after version ``since``. For an append-only table, these are exactly the new rows."""
        version = version or self.current()
        if since is None:
            return self.read(version)
        added_folders = []
        for previous, current in pairwise(
            map(self.version, range(since.number, version.number + 1))
        ):
            if not current.note.get(COMPACTION_NOTE):
                added_folders += without(
                    current.folders(current.row_parts), previous.folders(previous.parts)
                )
        return self._scan(added_folders, version.schema)

    def split_appended(
        self, since: TableVersion, version: TableVersion
    ) -> tuple[DataFrame, DataFrame] | None:
        """Split ``version`` into rows already in ``since`` and new rows. Return None unless it is a pure append."""
        old_folders = since.folders(since.row_parts)
        folders = version.folders(version.row_parts)
        if since.patch != version.patch or not set(old_folders) < set(folders):
            return None
        return self._read(version, old_folders, version.schema), self._scan(
            without(folders, old_folders), version.schema
        )

    def write(
        self, df: DataFrame, mode: str, part: Column | str = DEFAULT_PART
    ) -> None:
        """Write ``df`` in one of the ``WRITE_MODES``. Appends match columns by name and may add new columns."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}."
            )
        staged = None

        def try_commit() -> None:
            nonlocal staged
            base = self.latest()
            if base and mode == "error":
                raise TableExistsError(
                    f"Refused to write {self.path}: the table exists."
                )
            if base and mode == "ignore":
                return
            if base and mode == "append":
                # Fail on incompatible column types before writing any data.
                merge_schemas(base.schema, df.schema)
            staged = staged or self.stage(df, part)
            if mode == "append":
                self.publish(base, staged, keep=all_parts(base))
            else:
                self.publish(base and replace(base, properties={}), staged)

        retry_on_conflict(try_commit)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        part: Column | str = DEFAULT_PART,
    ) -> None:
        """Rewrite the table by applying ``transform`` to its rows, retrying on write conflicts."""

        def try_commit() -> None:
            base = self.current()
            self.publish(
                base,
                self.stage(transform(self.read(base)), part),
                keep=base.state_parts,
            )

        retry_on_conflict(try_commit)

    def adopt(self, parquet_path: str) -> None:
        """Create the table as a shallow clone of existing Parquet files, which are never modified."""
        location = Folder(self.spark, parquet_path).path
        self.publish(
            None,
            StagedWrite(
                location,
                self.spark.read.parquet(location).schema,
                {DEFAULT_PART: location},
            ),
        )

    def stage(self, df: DataFrame, part: Column | str = DEFAULT_PART) -> StagedWrite:
        """Write ``df`` to a new folder without committing. ``part`` is a part name or an expression to partition by."""
        if external_format := self.foreign_format():
            raise TableError(
                f"Refused to write {self.path}: it holds another tool's {external_format} table."
            )
        folder = self.folder.new_entry("data")
        if isinstance(part, str):
            df.write.parquet(self.locate(folder))
            return StagedWrite(folder, df.schema, {part: folder})
        df.withColumn(PART_COLUMN, part).write.partitionBy(PART_COLUMN).parquet(
            self.locate(folder)
        )
        partition_folders = self.folder.subfolders(folder)
        schema = StructType(
            [column for column in df.schema if column.name != PART_COLUMN]
        )
        return StagedWrite(
            folder,
            schema,
            {name.partition("=")[2]: f"{folder}/{name}" for name in partition_folders},
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write."""
        return self._scan(list(staged.parts.values()), staged.schema)

    def discard(self, staged: StagedWrite) -> None:
        """Abort a staged write by deleting its folder."""
        self.folder.discard(staged.folder)

    def publish(
        self,
        base: TableVersion | None,
        staged: StagedWrite,
        *,
        state: StagedWrite | None = None,
        keep: Iterable[str] = (),
        patch: Patch | None = None,
        properties: dict | None = None,
        note: dict | None = None,
    ) -> TableVersion:
        """Commit ``staged``, ``state`` and the ``keep`` parts of ``base`` as the next version.

        Folders masked by a new ``patch`` are also retained. Raises ``WriteConflictError`` and leaves the table
        unchanged if ``base`` is no longer the latest version.
        """
        base, keep = base or TableVersion(
            uuid.uuid4().hex, 0, StructType(), {}, {}, {}
        ), set(keep)
        retained = {*base.folders(keep), *(patch.masked if patch else ())}
        parts = {
            part: paths
            for part, folders in base.parts.items()
            if (paths := [f for f in folders if f in retained])
        }
        schema = merge_schemas(
            base.schema if parts.keys() & base.row_parts else StructType(),
            staged.schema,
        )
        layouts = dict.fromkeys(retained, column_types(base.schema)) | base.layouts
        layouts |= dict.fromkeys(staged.parts.values(), column_types(staged.schema))
        for part, folder in (staged.parts | (state.parts if state else {})).items():
            parts.setdefault(part, []).append(folder)
        patch = patch or base.patch
        masked_folders = (
            [folder for folder in patch.masked if folder in retained] if patch else []
        )
        properties = base.properties | (properties or {})
        version = TableVersion(
            base.table_id, base.number + 1, schema, parts, properties, note or {}
        )
        mismatched_folders = [
            folder
            for folder in version.folders(version.row_parts)
            if layouts[folder] != column_types(schema)
        ]
        version = replace(
            version,
            patch=replace(patch, masked=masked_folders) if masked_folders else None,
            layouts={folder: layouts[folder] for folder in mismatched_folders},
        )
        record = vars(version) | {
            "schema": schema.jsonValue(),
            "patch": version.patch and vars(version.patch),
        }
        if not self.folder.create_record(f"versions/{version.number}", record):
            raise WriteConflictError(f"{self.path} was changed by another writer.")
        return version

    def unused_folders(self) -> list[str]:
        """List data folders that the current version does not reference: superseded data and uncommitted writes."""
        return [self.locate(folder) for folder in self._unused()]

    def vacuum(self) -> list[str]:
        """Delete the ``unused_folders`` written by this process and return their paths.

        This makes earlier versions unreadable, so call it only when the table has no active readers or writers.
        Source files registered by ``adopt`` and folders written by other processes are never deleted.
        """
        owned_folders = [
            folder for folder in self._unused() if self.folder.was_made_here(folder)
        ]
        for folder in owned_folders:
            self.folder.remove_own(folder)
        return [self.locate(folder) for folder in owned_folders]

    def size_of(self, folder: str) -> int:
        """Return the size of a data folder in bytes."""
        return Folder(self.spark, self.locate(folder)).size()

    def locate(self, folder: str) -> str:
        """Resolve a data folder to its full path."""
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _unused(self) -> list[str]:
        version = self.current()
        referenced = {
            *version.folders(version.parts),
            version.patch and version.patch.key_folder,
        }
        unreferenced = []
        for data_folder in without(
            (f"data/{name}" for name in self.folder.subfolders("data")), referenced
        ):
            subfolders = [
                f"{data_folder}/{name}" for name in self.folder.subfolders(data_folder)
            ]
            unreferenced += (
                without(subfolders, referenced)
                if referenced & set(subfolders)
                else [data_folder]
            )
        return unreferenced

    def _has_version(self, number: int) -> bool:
        return self.folder.has_record(f"versions/{number}")

    def _read(
        self, version: TableVersion, folders: list[str], schema: StructType
    ) -> DataFrame:
        masked_folders = list(filter(version.is_masked, folders))
        df = self._scan(without(folders, masked_folders), schema)
        if not masked_folders:
            return df
        patched_keys_df = F.broadcast(self.patched_keys(version))
        return df.union(
            null_safe_join(
                self._scan(masked_folders, schema),
                patched_keys_df,
                version.patch.keys,
                "left_anti",
            )
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.locate, folders))


def all_parts(version: TableVersion | None) -> list[str]:
    """Return all part names for an append to retain, or an empty list if the table does not exist."""
    return list(version.parts) if version else []


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run a read-modify-write operation, retrying on write conflicts for up to ``_MAX_ATTEMPTS`` attempts."""
    for _ in range(_MAX_ATTEMPTS - 1):
        try:
            return operation()
        except WriteConflictError:
            continue
    return operation()


def column_types(schema: StructType) -> dict[str, str]:
    """Map lowercase column names to type strings, the only schema details that affect file reads."""
    return {column.name.lower(): column.dataType.simpleString() for column in schema}


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return a schema that can read files of both schemas, or raise ``TableError`` if they are incompatible.

    The existing column order is preserved unless the incoming schema contains every existing column.
    """
    old_fields = {column.name.lower(): column for column in existing}
    new_fields = {column.name.lower(): column for column in incoming}
    fields = []
    for name in (
        new_fields
        if new_fields.keys() >= old_fields.keys()
        else old_fields | new_fields
    ):
        old_field = old_fields.get(name) or new_fields[name]
        new_field = new_fields.get(name) or old_fields[name]
        fields.append(
            StructField(
                old_field.name,
                _wider_type(old_field.name, old_field.dataType, new_field.dataType),
            )
        )
    return StructType(fields)


def _wider_type(column_name: str, existing: DataType, incoming: DataType) -> DataType:
    old_type = existing.simpleString()
    new_type = incoming.simpleString()
    if old_type == new_type:
        return existing
    if isinstance(existing, DecimalType) and isinstance(incoming, DecimalType):
        scale = max(existing.scale, incoming.scale)
        precision = scale + max(
            existing.precision - existing.scale, incoming.precision - incoming.scale
        )
        if precision <= _MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    for chain in _TYPE_WIDENING_CHAINS:
        if old_type in chain and new_type in chain:
            return (
                incoming if chain.index(new_type) > chain.index(old_type) else existing
            )
    raise TableError(
        f"Column {column_name} is stored as {old_type} and cannot take values of type {new_type}."
    )
