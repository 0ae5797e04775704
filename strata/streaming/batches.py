"""Apply streaming micro-batches to a table with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.sources.tables import (
    Patch,
    StagedWrite,
    Table,
    TableVersion,
    retry_on_conflict,
)

# Spark sets this property on the micro-batch thread. Its value is stable across restarts from the same checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query keeps running; otherwise it stops once it has caught up.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def beside(cls, table: Table, interval: str | None = None) -> "Progress":
        """Create settings that checkpoint in the table's folder. Use only when a single stream writes to ``table``."""
        return cls(f"{table.path}/stream", interval)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Create a writer for ``stream_df`` with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


@dataclass(frozen=True)
class BatchResult:
    """The output of a micro-batch: staged data, an optional patch, parts to retain and table properties to set."""

    staged: StagedWrite
    patch: Patch | None = None
    keep: Sequence[str] = ()
    properties: dict = field(default_factory=dict)


def merge_batches(
    stream_df: DataFrame,
    table: Table,
    stream_config: Progress,
    merge_fn: Callable[[DataFrame, TableVersion | None], BatchResult | None],
) -> StreamingQuery:
    """Start a stream that commits ``merge_fn(batch_df, current_version)`` for each micro-batch.

    The batch ID is committed atomically with the data, which makes the write idempotent. If the query
    stops before Spark updates its checkpoint, the replayed batch is detected and not applied again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"stream:{batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"

        def try_commit() -> None:
            base = table.latest()
            if base and base.properties.get(last_batch_key, -1) >= batch_id:
                # Upstream stateful operators commit their state only when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            if result := merge_fn(batch_df, base):
                properties = result.properties | {last_batch_key: batch_id}
                table.publish(
                    base,
                    result.staged,
                    keep=result.keep,
                    patch=result.patch,
                    properties=properties,
                )

        retry_on_conflict(try_commit)

    return (
        stream_config.writer(stream_df)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
