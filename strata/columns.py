"""Metadata column names and helpers for working with lists of column names."""

from collections.abc import Iterable, Sequence

# Ingestion metadata: load timestamp, source system and entity name.
LOADED_AT = "__data_loaded_at"
SOURCE_NAME = "__source_name"
ENTITY_NAME = "__entity_name"
INGEST_COLUMNS = (LOADED_AT, SOURCE_NAME, ENTITY_NAME)

# SCD2 metadata: a version's validity interval and whether it is current for its key (1) or not (0).
EFFECTIVE_FROM = "__effective_from_date"
EFFECTIVE_TO = "__effective_to_date"
IS_ACTIVE = "__is_active"
VALIDITY_COLUMNS = (EFFECTIVE_FROM, EFFECTIVE_TO, IS_ACTIVE)

# Delete flag and timestamp provided by sources that use soft deletes.
SOFT_DELETE_FLAG = "__is_deleted"
SOFT_DELETE_TIME = "__deleted_at"


def is_metadata_column(name: str) -> bool:
    """Return whether a column holds load metadata rather than business data."""
    return name.startswith("__")


def get_business_columns(
    names: Iterable[str], delete_column: str | None = None
) -> list[str]:
    """Return the columns tracked for changes: all except the metadata columns and the delete column."""
    return [
        name for name in names if not is_metadata_column(name) and name != delete_column
    ]


def parse_column_list(text: str) -> list[str]:
    """Split a comma-separated column list, stripping whitespace around each name."""
    return [name.strip() for name in text.split(",")]


def parse_key_columns(setting: str | None) -> tuple[str, ...]:
    """Split a pipe-delimited key setting such as ``site|bin``. Return an empty tuple if it is unset."""
    return tuple(setting.split("|")) if setting else ()


def unique(names: Iterable[str]) -> list[str]:
    """Deduplicate names, preserving first-occurrence order."""
    return list(dict.fromkeys(names))


def without(names: Iterable[str], exclude: Iterable[str | None]) -> list[str]:
    """Return the distinct names that are not in ``exclude``, preserving order."""
    excluded_names = set(exclude)
    return unique(name for name in names if name not in excluded_names)


def columns_through_last(names: Sequence[str], required: Iterable[str]) -> list[str]:
    """Return the distinct names up to and including the last ``required`` one.

    Rows that tie on these columns have the same required values, so ranking can skip the remaining columns.
    """
    ranking_columns = unique(names)
    return ranking_columns[: max(map(ranking_columns.index, required)) + 1]


def quote_identifier(name: str) -> str:
    """Quote a name with backticks so that Spark does not treat dots as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name with backticks."""
    return [quote_identifier(name) for name in names]


def merge_column_order(existing: Sequence[str], incoming: Sequence[str]) -> list[str]:
    """Return the existing columns with each new column inserted before its successor in ``incoming``."""
    merged = list(existing)
    position = len(merged)
    for name in reversed(incoming):
        if name in merged:
            position = merged.index(name)
        else:
            merged.insert(position, name)
    return merged
