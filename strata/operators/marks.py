"""High watermarks that track a history table's load progress and identify pending source rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.columns import LOADED_AT, quote_identifiers
from strata.functions.rows import is_active
from strata.functions.times import (
    OPEN_END,
    null_if_after,
    timestamp_literal,
    null_if_open_ended,
)
from strata.operators.spec import HistorySpec

# Delete watermark for a history with no deletes yet.
INITIAL_DELETE_WATERMARK = datetime(1900, 1, 1)
DELETE_TIME = "_delete_time"


@dataclass(frozen=True)
class Marks:
    """Load watermark, delete watermark and row counts of a history table."""

    loaded_at: datetime | None = None
    deleted_at: datetime = INITIAL_DELETE_WATERMARK
    active_rows: int = 0
    closed_rows: int = 0

    @classmethod
    def parse(cls, values: Mapping) -> "Marks":
        """Parse watermarks from the results of ``watermark_aggregates`` or ``as_json``."""
        loaded_at = values.get("loaded_at")
        deleted_at = values.get("deleted_at")
        return cls(
            loaded_at=datetime.fromisoformat(loaded_at) if loaded_at else None,
            deleted_at=(
                datetime.fromisoformat(deleted_at)
                if deleted_at
                else INITIAL_DELETE_WATERMARK
            ),
            active_rows=values.get("active_rows", 0),
            closed_rows=values.get("closed_rows", 0),
        )

    def as_json(self) -> dict:
        """Return a JSON-serializable dict with timestamps as strings."""
        return {
            name: str(value) if isinstance(value, datetime) else value
            for name, value in vars(self).items()
        }

    def raised_to(self, other: "Marks") -> "Marks":
        """Return a copy with each watermark advanced to its value in ``other``, if that is later."""
        loaded_at = max(filter(None, [self.loaded_at, other.loaded_at]), default=None)
        return replace(
            self, loaded_at=loaded_at, deleted_at=max(self.deleted_at, other.deleted_at)
        )

    def is_pending(self) -> Column:
        """Return a predicate matching source rows loaded after the watermark, or all rows if the history is empty."""
        return (
            F.lit(True)
            if self.loaded_at is None
            else F.col(LOADED_AT) > timestamp_literal(self.loaded_at)
        )

    def is_pending_delete(self, delete_time: Column, run_time: datetime) -> Column:
        """Return a predicate matching deletes after the watermark and due by ``run_time``, regardless of load time."""
        return (delete_time > timestamp_literal(self.deleted_at)) & (
            delete_time <= timestamp_literal(run_time)
        )


@dataclass(frozen=True)
class Feed:
    """A source split by one history's watermarks. ``Staging.feed`` returns the feed used to load a stored history.

    Attributes:
        rows: all source rows.
        delivered, pending: the rows covered by earlier loads, and the rows the next load will process.
        marks: watermarks up to which the source has been read.
        stored_marks: watermarks of the rows stored in the history.
        late_deletes: late-arriving pending rows whose deletes the previous load would have applied.
    """

    rows: DataFrame
    delivered: DataFrame
    pending: DataFrame
    marks: Marks
    stored_marks: Marks
    late_deletes: DataFrame

    @classmethod
    def at(cls, source: DataFrame, watermarks: Marks) -> "Feed":
        """Create a feed by splitting the source at the load watermark."""
        is_pending = watermarks.is_pending()
        return cls(
            source,
            source.where(~is_pending),
            source.where(is_pending),
            watermarks,
            watermarks,
            source.limit(0),
        )

    def deletes(self, spec: HistorySpec, run_time: datetime) -> DataFrame:
        """Return the key and ``DELETE_TIME`` of each row with a pending delete."""
        delete_time = spec.delete_time(self.rows)
        pending_deletes = self.rows.where(
            self.marks.is_pending_delete(delete_time, run_time)
        )
        late_deletes = self.late_deletes.where(
            delete_time <= timestamp_literal(run_time)
        )
        return pending_deletes.union(late_deletes).select(
            *quote_identifiers(spec.keys), delete_time.alias(DELETE_TIME)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Return a copy of the feed with a projection or filter applied to each of its DataFrames."""
        return replace(
            self,
            **{
                name: func(value)
                for name, value in vars(self).items()
                if isinstance(value, DataFrame)
            }
        )


def max_load_time() -> Column:
    """Return the aggregate expression that ``Marks.parse`` reads as the load watermark."""
    return F.max(LOADED_AT).cast("string").alias("loaded_at")


def watermark_aggregates(delete_time: Column) -> list[Column]:
    """Return the aggregate expressions over history rows that ``Marks.parse`` reads."""
    return [
        max_load_time(),
        F.max(delete_time).cast("string").alias("deleted_at"),
        F.count(F.when(is_active(), 1)).alias("active_rows"),
        F.count(F.when(~is_active(), 1)).alias("closed_rows"),
    ]


def read_watermarks(
    history: DataFrame, spec: HistorySpec, last_run: datetime | None = None
) -> Marks:
    """Compute the watermarks in one pass over three columns, for use as literals that prune the source scan.

    If ``last_run`` is given, later delete times are ignored because those deletes were only scheduled.
    """
    delete_time = (
        null_if_after(spec.delete_time(history), last_run)
        if last_run
        else null_if_open_ended(spec.delete_time(history))
    )
    return Marks.parse(history.agg(*watermark_aggregates(delete_time)).first().asDict())


def source_as_of(source: DataFrame, spec: HistorySpec, run_time: datetime) -> DataFrame:
    """Return the source as of ``run_time``, dropping rows loaded later and clearing later deletes."""
    loaded_rows = source.where(F.col(LOADED_AT) <= timestamp_literal(run_time))
    if spec.delete_column is None:
        return loaded_rows
    return spec.with_delete_time(
        loaded_rows,
        F.when(
            spec.delete_time(loaded_rows) > timestamp_literal(run_time),
            timestamp_literal(OPEN_END),
        ),
    )
