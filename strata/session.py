"""Spark session defaults, the shared scratch directory, and parallel execution of independent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCRATCH_SETTING = "spark.checkpoint.dir"
PARALLEL_TABLES = 5

# Keeps the state of long-running streams off the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = {
    # Capturing the call site of every column expression takes longer than loading a small table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevents a large table from blocking smaller tables that are loaded concurrently.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load roughly fills the default codegen cache, so the next load would have to recompile its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Lets a task write active and closed rows to their partitions without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The default, INT96, has no statistics, so watermark filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **ROCKSDB_STATE_SETTINGS,
}

# Maps each active temporary setting to its reference count and the original value to restore.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_settings_lock = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("strata").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_tuned_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus extra SQL settings, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in (inherited_settings | settings).items():
        session.conf.set(name, value)
    return session


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a SQL setting within a ``with`` block, for DataFrames already bound to the session.

    Blocks that set the same value may overlap, as in parallel jobs; the last one to exit restores the setting.
    """
    with _settings_lock:
        ref_count, original_value = _active_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _active_overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_value = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors share and which survives their loss."""
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SCRATCH_SETTING} to a folder that the whole cluster shares."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/strata/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back, computing them once and truncating their lineage."""
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame from local rows. Uses Arrow, so no Python workers are needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = PARALLEL_TABLES,
) -> list[Result]:
    """Apply ``work``, which submits Spark jobs, to each item in a thread pool and return results in input order.

    Threads inherit the caller's job group, so cancelling the group cancels their jobs too.
    """
    pool = ThreadPoolExecutor(max_workers=workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
