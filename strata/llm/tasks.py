"""Helpers for running vectorised code on size-bounded blocks inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from strata.llm.arrays import bounded_slices, run_offsets
from strata.llm.texts import Texts

BLOCK_BYTES = 1 << 20

Columns = dict[str, pa.Array | pa.ChunkedArray | np.ndarray | list]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to the workers' ``PYTHONPATH`` so they can import it even from an uninstalled checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_block_slices(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``block_bytes`` bytes. A text that exceeds the limit gets its own slice."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each block of ``Texts`` and the corresponding rows of ``extra_cols``."""
    add_package_to_worker_path(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for rows in iter_block_slices(texts, block_bytes):
                yield func(
                    Texts.of(texts[rows]), *(column[rows] for column in extra_arrays)
                ).cast(arrow_type)

    inputs = F.struct(
        *(
            column.alias(f"input_{index}")
            for index, column in enumerate((text, *extra_cols))
        )
    )
    # Marked nondeterministic only to stop the optimiser evaluating the UDF for both a filter and the projection.
    return F.arrow_udf(process_blocks, spark_type).asNondeterministic()(inputs)


def struct_array(fields: Columns) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the offsets and values of a ragged array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns, casting them to the declared schema."""
    add_package_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_batches, spark_schema)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, at_least_bytes: int = 0
) -> Iterator[pa.Table]:
    """Regroup batches sorted by a numeric ``key`` so that all rows with the same key are in one table."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        completes_group = last_group_start or (
            buffer and buffer[-1][key][-1] != batch[key][0]
        )
        if (
            completes_group
            and sum(part.nbytes for part in (*buffer, batch)) >= at_least_bytes
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = [batch[last_group_start:]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
