"""Strict parsers for raw strings. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z because $ would also accept a trailing line break.
_ID_PATTERN = r"^[0-9]{1,18}\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Possessive quantifiers prevent backtracking, keeping CSV matching linear in the input length.
QUOTED_TEXT_PATTERN = '"[^"]*+"'
_FIRST_RECORD_PATTERN = f'^(?:{QUOTED_TEXT_PATTERN}|[^"\r\n]++)*+'
_FIELD_AND_COMMA_PATTERN = f'((?:{QUOTED_TEXT_PATTERN}|[^",]++)*+),'


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint."""
    return _cast_if_matches(text, _ID_PATTERN, "bigint")


def parse_amount(text: Column) -> Column:
    """Parse a decimal(12,2) with an optional minus sign, up to 10 integer digits and up to 2 decimal places."""
    return _cast_if_matches(text, _AMOUNT_PATTERN, "decimal(12,2)")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_first_csv_record(text: Column) -> Column:
    """Parse the first CSV record into an array of fields with quoting removed."""
    record = F.concat(F.regexp_extract(text, _FIRST_RECORD_PATTERN, 0), F.lit(","))
    fields = F.regexp_extract_all(record, F.lit(_FIELD_AND_COMMA_PATTERN))
    return F.transform(
        fields,
        lambda field: F.regexp_replace(
            F.regexp_replace(field, r'^"|"\z', ""), '""', '"'
        ),
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))
