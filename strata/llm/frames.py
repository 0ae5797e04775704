"""DataFrame utilities: intermediate tables that survive executor loss, and collision-free helper columns."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_folder
from strata.sources.folders import Folder

_ROW_GROUP_BYTES = 8 << 20
_NULL_ID_SENTINEL = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def id_nulls_last(column: str = "doc_id") -> Column:
    """Return the document id as a sort and join key, replacing nulls with a sentinel that sorts last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_NULL_ID_SENTINEL))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


class ScratchStorage:
    """Manages a job's intermediate Parquet tables in a new directory under ``spark.checkpoint.dir``.

    Aggregates that are joined back to their source rows are also materialised, because adaptive query execution
    splits skewed join partitions only when both sides come directly from a shuffle.
    """

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._folder = Folder(spark, scratch_folder(spark, job_name))
        self._entries: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to Parquet, clean up its shuffle files, and return a DataFrame that reads the result."""
        entry = self._folder.new_entry(name)
        path = f"{self._folder.path}/{entry}"
        with self._freeing_shuffles():
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                path, compression="zstd"
            )
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._entries[stored_df] = entry
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._folder.discard(self._entries.pop(table))

    def finish(self, df: DataFrame, name: str) -> DataFrame:
        """Store the job's final result and delete all intermediate tables."""
        intermediate_tables = list(self._entries)
        result_df = self.store(df, name)
        self.discard(*intermediate_tables)
        return result_df

    @contextmanager
    def _freeing_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
