"""A minimal wrapper around the Hadoop FileSystem API."""

import json
import uuid

from pyspark.sql import SparkSession

_RECORD_FILE = "record.json"
# Full paths allocated by ``new_entry`` in this process. Nothing outside these paths is ever deleted.
_made_here: set[str] = set()


class Folder:
    """A folder whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(location).toString()
        self._own_entries: set[str] = set()

    @property
    def uri(self) -> str:
        """The folder's path with special characters percent-encoded."""
        return self._hadoop_path(self.path).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of an entry's immediate subfolders."""
        statuses = self._fs.listStatus(self._entry(name)) if self.has(name) else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename an entry."""
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def size(self) -> int:
        """Return the folder's total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def new_entry(self, parent: str) -> str:
        """Allocate a unique entry name under ``parent``."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._own_entries.add(name)
        _made_here.add(f"{self.path}/{name}")
        return name

    def discard(self, name: str) -> None:
        """Delete an entry allocated by this instance's ``new_entry``."""
        if name not in self._own_entries:
            raise ValueError(f"{name} in {self.path} was not made by this run.")
        self.remove_own(name)

    def was_made_here(self, name: str) -> bool:
        """Return whether the entry or its immediate parent was allocated by ``new_entry`` in this process."""
        parent, _, basename = name.rpartition("/")
        return basename != ".." and not _made_here.isdisjoint(
            [f"{self.path}/{name}", f"{self.path}/{parent}"]
        )

    def remove_own(self, name: str) -> None:
        """Delete an entry owned by this process (see ``was_made_here``); raise ``ValueError`` for any other."""
        if not self.was_made_here(name):
            raise ValueError(f"{name} in {self.path} was not made by this run.")
        self._fs.delete(self._entry(name), True)

    def has_record(self, name: str) -> bool:
        """Return whether a complete record is stored under ``name``."""
        return self.has(f"{name}/{_RECORD_FILE}")

    def read_record(self, name: str) -> dict:
        """Read the JSON record stored under ``name``."""
        return self._read(name)["record"]

    def create_record(self, name: str, record: dict) -> bool:
        """Atomically create a small JSON record. Return False if another writer created it first.

        Each record gets its own folder because a folder rename never overwrites a non-empty
        destination, whereas a file rename does on some file systems.
        """
        if self.has_record(name):
            return False
        writer_id = uuid.uuid4().hex
        temp_folder = f"{name}.{writer_id}.draft"
        stream = self._fs.create(self._entry(f"{temp_folder}/{_RECORD_FILE}"), False)
        try:
            stream.write(json.dumps({"writer": writer_id, "record": record}).encode())
        finally:
            stream.close()
        self._fs.rename(self._entry(temp_folder), self._entry(name))
        return self._read(name)["writer"] == writer_id

    def _read(self, name: str) -> dict:
        stream = self._fs.open(self._entry(f"{name}/{_RECORD_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
