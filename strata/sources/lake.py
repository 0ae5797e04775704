"""Access tables by lakehouse, schema and name under a common root folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from strata.columns import quote_identifiers, parse_column_list
from strata.sources.catalog import NamedTable
from strata.sources.tables import Table, TableError

# Names are used as path segments, so reject path traversal and glob characters.
_INVALID_NAME_PATTERN = re.compile(r"^\.*$|[/\\:*?\[\]{}]")


class Lake:
    """A collection of tables stored at ``<root>/<lakehouse>/Tables/<schema>/<name>``.

    Writing a table in the ``published`` lakehouse also makes it queryable in SQL as ``schema.name``.
    """

    def __init__(self, spark: SparkSession, root: str, published: str | None = None):
        _require_strings(root=root)
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = published

    def path(self, lakehouse: str, schema: str, name: str) -> str:
        """Return the table's storage path."""
        _require_strings(lakehouse=lakehouse, schema=schema, name=name)
        for identifier in (lakehouse, schema, name):
            if not is_valid_name(identifier):
                raise ValueError(
                    f"{identifier!r} cannot name a lakehouse, schema or table."
                )
        return f"{self.root}/{lakehouse}/Tables/{schema}/{name}"

    def table(self, lakehouse: str, schema: str, name: str) -> Table:
        """Return a handle to the table, which may not exist yet."""
        path = self.path(lakehouse, schema, name)
        if lakehouse != self.published:
            return Table(self.spark, path)
        return NamedTable(
            self.spark, path, schema, name, f"{self.root}/{lakehouse}/Views/{schema}"
        )

    def exists(self, lakehouse: str, schema: str, name: str) -> bool:
        """Return whether a committed table, native or external, exists under this name."""
        table = self.table(lakehouse, schema, name)
        return table.exists() or table.foreign_format() is not None

    def read(
        self, lakehouse: str, schema: str, name: str, columns: str = "*"
    ) -> DataFrame:
        """Read the comma-separated ``columns`` in the order given, or all columns for ``*``."""
        _require_strings(columns=columns)
        df = self.table(lakehouse, schema, name).find_rows()
        if df is None:
            raise TableError(
                f"There is no table {lakehouse}.{schema}.{name} in {self.root}."
            )
        requested_columns = parse_column_list(columns)
        if requested_columns == ["*"]:
            return df
        available_columns = {column.lower() for column in df.columns}
        if missing_columns := [
            column
            for column in requested_columns
            if column.lower() not in available_columns
        ]:
            raise ValueError(
                f"The column list {columns!r} names {missing_columns}, which {name} does not have."
            )
        return df.select(*quote_identifiers(requested_columns))

    def write(
        self, rows: DataFrame, lakehouse: str, schema: str, name: str, mode: str
    ) -> None:
        """Write a table in mode ``overwrite``, ``append``, ``error`` or ``ignore``."""
        if not isinstance(rows, DataFrame):
            raise TypeError(f"rows must be a DataFrame, not {type(rows).__name__}.")
        _require_strings(mode=mode)
        self.table(lakehouse, schema, name).write(rows, mode)


def is_valid_name(name: str | None) -> bool:
    """Return whether ``name`` is a valid lakehouse, schema or table name."""
    return name is not None and not _INVALID_NAME_PATTERN.search(name)


def preview(
    df: DataFrame, view_name: str, newest_by: str, count: int = 10
) -> DataFrame:
    """Register ``df`` as a temp view and return its latest ``count`` rows, breaking ties by all columns ascending."""
    df.createOrReplaceTempView(view_name)
    view, sort_column = quote_identifiers([view_name, newest_by])
    tiebreakers = ", ".join(quote_identifiers(df.columns))
    return df.sparkSession.sql(
        f"SELECT * FROM {view} ORDER BY {sort_column} DESC, {tiebreakers} LIMIT {count:d}"
    )


def _require_strings(**arguments: object) -> None:
    invalid = [
        f"{name} ({type(value).__name__})"
        for name, value in arguments.items()
        if not isinstance(value, str)
    ]
    if invalid:
        raise TypeError(f"These arguments must be text: {', '.join(invalid)}.")
