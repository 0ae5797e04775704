"""Prepare raw records for staging: normalize column names, add ingest columns and parse typed values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.columns import (
    ENTITY_NAME,
    LOADED_AT,
    SOURCE_NAME,
    quote_identifier,
    quote_identifiers,
    without,
)
from strata.functions.rows import packed
from strata.functions.times import timestamp_literal

REASON = "reason"
ORIGINAL = "original"


@dataclass(frozen=True)
class FieldRule:
    """A rule for parsing string column ``source`` into typed column ``name``. ``parse`` returns null for invalid input."""

    source: str
    name: str
    parse: Callable[[Column], Column]
    required: bool = False


def add_ingest_columns(
    df: DataFrame, source_name: str, entity_name: str, loaded_at: datetime
) -> DataFrame:
    """Add the load time, source name and entity name as literal columns."""
    return df.withColumns(
        {
            LOADED_AT: timestamp_literal(loaded_at),
            SOURCE_NAME: F.lit(source_name),
            ENTITY_NAME: F.lit(entity_name),
        }
    )


def validate_records(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Replace the string columns covered by ``rules`` with typed columns, keeping every record.

    Values are trimmed, and blanks become null. ``REASON`` names the first rule that a record fails, or
    is null if it passes them all. ``ORIGINAL`` is a struct of the raw values of the source columns.
    """
    typed_columns, failure_reasons = [], []
    for rule in rules:
        trimmed = F.nullif(F.trim(quote_identifier(rule.source)), F.lit(""))
        parsed = rule.parse(trimmed)
        typed_columns.append(parsed.alias(rule.name))
        failure_reasons.append(
            F.when(
                parsed.isNull() & (trimmed.isNotNull() | F.lit(rule.required)),
                rule.name,
            )
        )
    source_columns = [rule.source for rule in rules]
    return df.select(
        *typed_columns,
        *quote_identifiers(without(df.columns, source_columns)),
        F.coalesce(*failure_reasons, F.lit(None).cast("string")).alias(REASON),
        packed(source_columns).alias(ORIGINAL),
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records from ``validate_records`` that pass every rule, without the diagnostic columns."""
    return validated.where(F.col(REASON).isNull()).drop(REASON, ORIGINAL)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records from ``validate_records`` that fail a rule."""
    return validated.where(F.col(REASON).isNotNull())
