"""Replay a stored table as a stream to backfill a streaming table from existing data."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.columns import LOADED_AT
from strata.functions.times import timestamp_literal
from strata.session import scratch_folder
from strata.sources.folders import Folder
from strata.streaming.feeds import ANY_FILE_AGE


def replay(
    df: DataFrame,
    batch_boundaries: Sequence[datetime],
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Split ``df`` at ``batch_boundaries`` and replay the batches in load-time order via a scratch folder.

    After each batch is delivered, ``start_query`` starts the stream, which runs until it has caught up.
    Every batch after the first is therefore processed by a stream restarted from its checkpoint.
    """
    work_dir = Folder(df.sparkSession, scratch_folder(df.sparkSession, "replay"))
    batch_index_expr = sum(
        (
            (F.col(LOADED_AT) >= timestamp_literal(boundary)).cast("int")
            for boundary in batch_boundaries
        ),
        F.lit(0),
    )
    df.withColumn("delivery", batch_index_expr).write.partitionBy("delivery").parquet(
        f"{work_dir.path}/waiting"
    )

    inbox = Folder(df.sparkSession, f"{work_dir.path}/inbox")
    inbox.create()
    stream = df.sparkSession.readStream.load(
        inbox.path,
        format="parquet",
        schema=df.schema,
        recursiveFileLookup=True,
        **ANY_FILE_AGE,
    )
    for batch_index in range(len(batch_boundaries) + 1):
        if work_dir.has(f"waiting/delivery={batch_index}"):
            work_dir.move(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
        else:
            df.limit(0).write.parquet(f"{inbox.path}/{batch_index}")
        start_query(stream).awaitTermination()
