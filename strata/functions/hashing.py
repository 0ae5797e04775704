"""Row checksums and key hashes for systems that need a single comparison column or join key.

Loads compare the underlying columns directly, so a hash collision cannot hide a change.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.columns import quote_identifier, parse_key_columns


def row_checksum(columns: Sequence[str]) -> Column:
    """Return the conventional row checksum: MD5 of the non-null values joined by ``|``.

    Checksums collide when a null moves between columns or a ``|`` moves between values.
    """
    return F.md5(F.concat_ws("|", *_cast_to_strings(columns)))


def collision_safe_checksum(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of an unambiguous encoding: values are length-prefixed and nulls become ``-``."""
    encoded_values = [
        F.coalesce(
            F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-")
        )
        for value in _cast_to_strings(columns)
    ]
    return F.sha2(F.concat(*encoded_values), 256)


def concat_key_hash(setting: str) -> Column:
    """Return the conventional hash key for a setting such as ``site|bin``: MD5 of the concatenated columns.

    The hash is null if any column is null, and (W1, 23) collides with (W12, 3). A single-column key is not hashed.
    """
    key_columns = parse_key_columns(setting)
    return (
        F.col(quote_identifier(key_columns[0]))
        if len(key_columns) == 1
        else F.md5(F.concat(*_cast_to_strings(key_columns)))
    )


def safe_key(setting: str) -> Column:
    """Return a collision-resistant hash key. A single-column key is not hashed."""
    key_columns = parse_key_columns(setting)
    return (
        F.col(quote_identifier(key_columns[0]))
        if len(key_columns) == 1
        else collision_safe_checksum(key_columns)
    )


def _cast_to_strings(columns: Sequence[str]) -> list[Column]:
    return [F.col(quote_identifier(name)).cast("string") for name in columns]
