"""The history table configuration shared by the operators."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.columns import get_business_columns, quote_identifier
from strata.functions.times import VERSION_GAP, interval_literal, column_as_timestamp


@dataclass(frozen=True)
class HistorySpec:
    """Configuration for converting source rows into SCD Type 2 versions.

    Attributes:
        keys: the business key columns; empty for a table without a key.
        incremental_column: the column that holds a record's change time.
        delete_column: the column that holds the time of a hard delete, if the source has one.
        start_offset: the offset from a change time to the start of its version.
        gap: the interval between a version's end and the next version's start.
    """

    keys: tuple[str, ...]
    incremental_column: str
    delete_column: str | None = None
    start_offset: timedelta = timedelta(0)
    gap: timedelta = VERSION_GAP

    def tracked(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` whose changes create a new version, including the key."""
        return get_business_columns(columns, self.delete_column)

    def change_time(self, df: DataFrame) -> Column:
        """Return the time at which each row changed in the source."""
        return column_as_timestamp(df, self.incremental_column)

    def start_time(self, df: DataFrame) -> Column:
        """Return each row's version start time. A merge moves it forward if a preceding version starts later."""
        changed_at = self.change_time(df)
        return (
            changed_at + interval_literal(self.start_offset)
            if self.start_offset
            else changed_at
        )

    def delete_time(self, df: DataFrame) -> Column:
        """Return each row's delete time, or a null literal if the source has no hard deletes."""
        if self.delete_column is None:
            return F.lit(None).cast("timestamp_ntz")
        return column_as_timestamp(df, self.delete_column)

    def with_delete_time(self, df: DataFrame, deleted_at: Column) -> DataFrame:
        """Overwrite the delete column with the non-null values of ``deleted_at``, cast to that column's type."""
        if self.delete_column is None:
            return df
        data_type = df.schema[self.delete_column].dataType
        return df.withColumn(
            self.delete_column,
            F.coalesce(
                deleted_at.cast(data_type), quote_identifier(self.delete_column)
            ),
        )
